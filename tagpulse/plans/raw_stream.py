"""Jobs over the raw lines of the filtered post stream: the producer that
publishes flat tweets, the capture job, and rule and cashtag selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.text import code_points
from tagpulse.operators import rules, selection
from tagpulse.operators.mentions import watched_tags
from tagpulse.schemas import TWEET_COLUMNS
from tagpulse.session import run_folder
from tagpulse.sources import raw
from tagpulse.sources.tables import read_table
from tagpulse.sources.wire import encode_message
from tagpulse.streaming.source import publish_to_kafka


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_tweets")


def flatten_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its flat tweet fields and reject reason."""
    return raw.flatten(raw.parse_lines(lines))


def publish(flat: DataFrame, topic_path: str, rejects_path: str,
            kafka: tuple[str, str] | None = None) -> None:
    """Write rejected lines with their reason, and each tweet as wire JSON,
    unkeyed: to Kafka when ``kafka`` is (bootstrap servers, topic), else one
    message per line to the topic folder."""
    bad = flat.where(F.col("reject_reason").isNotNull() & (F.col("reject_reason") != raw.BLANK))
    bad.select("line_id", "received_at", "line", "reject_reason").write.mode("append").parquet(rejects_path)
    good = flat.where(F.col("reject_reason").isNull())
    messages = good.select(encode_message(good).alias("value"))
    if kafka:
        publish_to_kafka(messages, *kafka)
    else:
        messages.write.mode("append").text(topic_path)


def publish_raw_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer job: flatten every usable raw line into a tweet, publish it
    to a topic folder, set rejects aside, and return the published tweets."""
    folder = run_folder(spark, "producer")
    # Parse once into a staging table: filters on the reject reason would
    # otherwise re-parse each (possibly long) document for every condition.
    (flatten_lines(_lines(spark, tables_dir))
     .select("line_id", "received_at", "line", "reject_reason", *TWEET_COLUMNS)
     .write.parquet(f"{folder}/parsed"))
    flat = spark.read.parquet(f"{folder}/parsed")
    publish(flat, f"{folder}/topic", f"{folder}/rejects")
    return flat.where(F.col("reject_reason").isNull()).select("line_id", *TWEET_COLUMNS)


def captured(lines: DataFrame) -> DataFrame:
    """Documents that are not retweets, each with its line exactly as received."""
    docs = raw.documents(raw.parse_lines(lines))
    return docs.where(raw.not_retweet()).select(
        "line_id", F.col("doc.data.id").alias("tweet_id"),
        raw.first_reference_type().alias("first_reference_type"), F.col("line").alias("document"))


def append_capture(kept: DataFrame, path: str) -> None:
    """Append captured documents to a JSON-lines folder, one per line."""
    kept.select("document").write.mode("append").text(path)


def capture_raw_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture job: append documents that are not retweets to a JSON-lines
    folder, each line exactly as received."""
    kept = captured(_lines(spark, tables_dir))
    append_capture(kept, run_folder(spark, "capture"))
    return kept


def filter_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English non-retweets carrying a watched ticker hashtag."""
    w = watched_tags(read_table(spark, tables_dir, "watchlist"))
    return selection.by_rule(raw.documents(raw.parse_lines(_lines(spark, tables_dir))), w)


def rule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filter-rule labels each raw document matched."""
    return selection.rule_labels(raw.documents(raw.parse_lines(_lines(spark, tables_dir))))


def match_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels of the watchlist's own filter rules that each raw document meets."""
    built = rules.coin_rules(read_table(spark, tables_dir, "watchlist"))
    return rules.matching_rules(raw.documents(raw.parse_lines(_lines(spark, tables_dir))), built)


def track_cashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw documents naming a watched coin by cashtag."""
    w = watched_tags(read_table(spark, tables_dir, "watchlist"))
    return selection.by_cashtag(raw.documents(raw.parse_lines(_lines(spark, tables_dir))), w)


def text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each raw line in code points."""
    return _lines(spark, tables_dir).select("line_id", code_points("line").cast("int").alias("length"))


TEXT_LENGTHS_SQL = "SELECT line_id, length(line)::INTEGER AS length FROM raw_tweets"


# --- DuckDB reference SQL ----------------------------------------------------------

_DOCS = """
SELECT line_id, line, j, j->'data' AS d,
       (CAST(j->'data'->'referenced_tweets' AS JSON[]))[1]->>'type' AS first_type
FROM (SELECT line_id, line, try_cast(line AS JSON) AS j FROM raw_tweets)
WHERE json_type(j) = 'OBJECT' AND json_type(j->'data') = 'OBJECT'
"""

FILTER_BY_RULE_SQL = f"""
WITH docs AS ({_DOCS}),
m AS (SELECT line_id, d->>'id' AS tweet_id,
             unnest(list_transform(coalesce(CAST(d->'entities'->'hashtags' AS JSON[]), []),
                                   lambda h: lower(h->>'tag'))) AS tag
      FROM docs WHERE d->>'lang' = 'en' AND coalesce(first_type, '') <> 'retweeted')
SELECT line_id, any_value(tweet_id) AS tweet_id, list_sort(list_distinct(list(tag))) AS matched
FROM m WHERE tag IN (SELECT lower(trim(ticker)) FROM watchlist) GROUP BY line_id
"""

TRACK_CASHTAGS_SQL = f"""
WITH docs AS ({_DOCS}),
m AS (SELECT line_id, d->>'id' AS tweet_id,
             unnest(list_transform(coalesce(CAST(d->'entities'->'cashtags' AS JSON[]), []),
                                   lambda h: lower(h->>'tag'))) AS tag
      FROM docs)
SELECT line_id, any_value(tweet_id) AS tweet_id, list_sort(list_distinct(list(tag))) AS symbols
FROM m WHERE tag IN (SELECT lower(trim(ticker)) FROM watchlist) GROUP BY line_id
"""

RULE_LABELS_SQL = f"""
SELECT line_id, d->>'id' AS tweet_id,
       list_sort(list_distinct(list_transform(coalesce(CAST(j->'matching_rules' AS JSON[]), []),
                                              lambda r: r->>'tag'))) AS rule_tags
FROM ({_DOCS})
"""

_CONDITIONS = f") {rules.COIN_CONDITIONS}"
MATCH_RULES_SQL = f"""
WITH RECURSIVE tickers AS (
  SELECT row_number() OVER (ORDER BY market_cap_rank, coin_id) AS i, trim(ticker) AS ticker FROM watchlist),
filled AS (
  SELECT i, ticker, 0 AS rule, length('(#' || ticker || '{_CONDITIONS}') AS chars FROM tickers WHERE i = 1
  UNION ALL
  SELECT t.i, t.ticker, f.rule + (f.chars + length(' OR #' || t.ticker) > {rules.MOST_CHARS})::INTEGER,
         CASE WHEN f.chars + length(' OR #' || t.ticker) > {rules.MOST_CHARS} THEN length('(#' || t.ticker || '{_CONDITIONS}')
              ELSE f.chars + length(' OR #' || t.ticker) END
  FROM filled f JOIN tickers t ON t.i = f.i + 1),
docs AS ({_DOCS}),
tags AS (SELECT line_id, lower(unnest(CAST(d->'entities'->'hashtags' AS JSON[]))->>'tag') AS tag
         FROM docs WHERE d->>'lang' = 'en' AND coalesce(first_type, '') <> 'retweeted'),
met AS (SELECT line_id, list_sort(list(DISTINCT 'coin ' || rule)) AS labels
        FROM tags JOIN filled ON tag = lower(ticker) GROUP BY line_id)
SELECT line_id, d->>'id' AS tweet_id, coalesce(labels, []) AS labels FROM docs LEFT JOIN met USING (line_id)
"""

CAPTURE_RAW_TWEETS_SQL = f"""
SELECT line_id, d->>'id' AS tweet_id, first_type AS first_reference_type, line AS document
FROM ({_DOCS}) WHERE coalesce(first_type, '') <> 'retweeted'
"""

PUBLISH_RAW_TWEETS_SQL = f"""
SELECT line_id, d->>'id' AS tweet_id, d->>'text' AS text,
       coalesce(CAST(d->'edit_history_tweet_ids' AS VARCHAR[]), []) AS edit_tweet_ids,
       list_transform(coalesce(CAST(d->'entities'->'hashtags' AS JSON[]), []), lambda h: h->>'tag') AS hashtags,
       d->>'lang' AS language,
       coalesce(try_cast(d->'public_metrics'->>'retweet_count' AS BIGINT), 0) AS retweet_count,
       coalesce(try_cast(d->'public_metrics'->>'reply_count' AS BIGINT), 0) AS reply_count,
       coalesce(try_cast(d->'public_metrics'->>'like_count' AS BIGINT), 0) AS like_count,
       coalesce(try_cast(d->'public_metrics'->>'quote_count' AS BIGINT), 0) AS quote_count,
       try_cast(d->>'created_at' AS TIMESTAMPTZ) AS created_at, d->>'author_id' AS author_id
FROM ({_DOCS})
WHERE coalesce(d->>'id', '') <> '' AND try_cast(d->>'created_at' AS TIMESTAMPTZ) IS NOT NULL
"""
