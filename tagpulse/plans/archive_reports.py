"""Reports over the tweet archive: totals per watched tag, by day and hour,
deduplication, sentiment labels, searches and approximate statistics.

The archive is read as given unless a report says otherwise: a repeated row
counts again. Mentions and the watched set are defined in
:mod:`tagpulse.operators.mentions`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.calendar import day_text
from tagpulse.functions.keys import ticker_key
from tagpulse.functions.lexicon import label_of, sentiment_hits, sentiment_value
from tagpulse.operators import dedupe, mentions, sketches, trends
from tagpulse.operators.coins import with_market
from tagpulse.operators.selection import carries_tag
from tagpulse.plans.sql import (ENGAGEMENT_SUMS, FIRST_COPIES, NEGATIVE_HITS, POSITIVE_HITS,
                                SENTIMENT_COUNTS, SENTIMENT_VALUE, WATCHED)
from tagpulse.schemas import TWEET_COLUMNS
from tagpulse.sources.archive import calendar_predicate
from tagpulse.sources.tables import read_table
from tagpulse.sources.wire import accepted, decode_messages

MEASURES = ["like_count", "retweet_count", "reply_count", "quote_count"]


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweet_archive")


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


def with_sentiment(tweets: DataFrame) -> DataFrame:
    """Add the tweet's word-list sentiment as ``sentiment_value`` (1, -1, 0)."""
    return tweets.withColumn("sentiment_value", sentiment_value("text"))


# --- totals -----------------------------------------------------------------

def engagement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions and summed engagement per watched tag over the whole archive."""
    m = mentions.watched_mentions(archive(spark, tables_dir), watchlist(spark, tables_dir), *MEASURES)
    return trends.engagement_totals(m)


ENGAGEMENT_TOTALS_SQL = f"""
WITH m AS (SELECT lower(unnest(hashtags)) AS hashtag, like_count, retweet_count, reply_count, quote_count
           FROM tweet_archive)
SELECT hashtag, {ENGAGEMENT_SUMS} FROM m WHERE hashtag IN ({WATCHED}) GROUP BY hashtag
"""


def sentiment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per sentiment class per watched tag; the label is computed once
    per tweet, before its tags fan out."""
    scored = with_sentiment(archive(spark, tables_dir))
    m = mentions.watched_mentions(scored, watchlist(spark, tables_dir), "sentiment_value")
    return trends.sentiment_totals(m)


SENTIMENT_TOTALS_SQL = f"""
WITH s AS (SELECT hashtags, {SENTIMENT_VALUE} AS sv FROM tweet_archive),
m AS (SELECT lower(unnest(hashtags)) AS hashtag, sv FROM s)
SELECT hashtag, {SENTIMENT_COUNTS} FROM m WHERE hashtag IN ({WATCHED}) GROUP BY hashtag
"""


def daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement per watched tag and UTC day of creation, in one grouped scan."""
    tweets = archive(spark, tables_dir).withColumn("record_date", day_text("created_at"))
    m = mentions.watched_mentions(tweets, watchlist(spark, tables_dir), "record_date", *MEASURES)
    return trends.engagement_totals(m, ["record_date", "hashtag"])


DAILY_ENGAGEMENT_SQL = f"""
WITH m AS (SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS record_date,
                  lower(unnest(hashtags)) AS hashtag, like_count, retweet_count, reply_count, quote_count
           FROM tweet_archive)
SELECT record_date, hashtag, {ENGAGEMENT_SUMS} FROM m
WHERE hashtag IN ({WATCHED}) GROUP BY record_date, hashtag
"""


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment classes per watched tag and UTC day of creation."""
    tweets = with_sentiment(archive(spark, tables_dir)).withColumn("record_date", day_text("created_at"))
    m = mentions.watched_mentions(tweets, watchlist(spark, tables_dir), "record_date", "sentiment_value")
    return trends.sentiment_totals(m, ["record_date", "hashtag"])


DAILY_SENTIMENT_SQL = f"""
WITH s AS (SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS record_date, hashtags,
                  {SENTIMENT_VALUE} AS sv FROM tweet_archive),
m AS (SELECT record_date, lower(unnest(hashtags)) AS hashtag, sv FROM s)
SELECT record_date, hashtag, {SENTIMENT_COUNTS} FROM m
WHERE hashtag IN ({WATCHED}) GROUP BY record_date, hashtag
"""


def hourly_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched mentions and likes per UTC hour of creation, to spot bursts."""
    tweets = archive(spark, tables_dir).withColumn("hour_start", F.date_trunc("hour", "created_at"))
    m = mentions.watched_mentions(tweets, watchlist(spark, tables_dir), "hour_start", "like_count")
    return m.groupBy("hour_start", "hashtag").agg(F.count(F.lit(1)).alias("total_tweets"),
                                                  F.sum("like_count").cast("bigint").alias("total_likes"))


HOURLY_MENTIONS_SQL = f"""
WITH m AS (SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
                  lower(unnest(hashtags)) AS hashtag, like_count FROM tweet_archive)
SELECT hour_start, hashtag, count(*)::BIGINT AS total_tweets, sum(like_count)::BIGINT AS total_likes
FROM m WHERE hashtag IN ({WATCHED}) GROUP BY hour_start, hashtag
"""

INTERVAL_START = dt.datetime(2026, 2, 5, tzinfo=dt.timezone.utc)
INTERVAL_END = dt.datetime(2026, 2, 8, tzinfo=dt.timezone.utc)


def engagement_between(spark: SparkSession, archive_df: DataFrame, watchlist_df: DataFrame,
                       start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Engagement per watched tag for tweets created in ``[start, end)``.

    The calendar predicate prunes archive folders (or row groups) before the
    exact filter on ``created_at``.
    """
    rows = (archive_df.where(calendar_predicate(start, end))
                      .where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end))))
    return trends.engagement_totals(mentions.watched_mentions(rows, watchlist_df, *MEASURES))


def interval_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement per watched tag for tweets created from 5 to 8 February 2026."""
    return engagement_between(spark, archive(spark, tables_dir), watchlist(spark, tables_dir),
                              INTERVAL_START, INTERVAL_END)


INTERVAL_ENGAGEMENT_SQL = f"""
WITH m AS (SELECT lower(unnest(hashtags)) AS hashtag, like_count, retweet_count, reply_count, quote_count
           FROM tweet_archive
           WHERE created_at >= TIMESTAMPTZ '2026-02-05 00:00:00+00'
             AND created_at < TIMESTAMPTZ '2026-02-08 00:00:00+00')
SELECT hashtag, {ENGAGEMENT_SUMS} FROM m WHERE hashtag IN ({WATCHED}) GROUP BY hashtag
"""


def time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest creation time and the whole days between them."""
    return trends.time_bounds(archive(spark, tables_dir).select("created_at"))


TIME_BOUNDS_SQL = """
SELECT min(created_at) AS earliest, max(created_at) AS latest,
       floor((epoch_ms(max(created_at)) - epoch_ms(min(created_at))) / 86400000)::BIGINT AS whole_days
FROM tweet_archive
"""


def latest_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset to read per topic and partition, offsets compared as numbers."""
    return trends.next_offsets(archive(spark, tables_dir))


LATEST_OFFSETS_SQL = """
SELECT topic, kafka_partition, (max(kafka_offset) + 1)::BIGINT AS next_offset
FROM tweet_archive GROUP BY topic, kafka_partition
"""


def tag_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag occurrence, normalised and flagged as watched or not."""
    carry = ["topic", "kafka_partition", "kafka_offset", "tweet_id", "created_at", *MEASURES]
    w = mentions.watched_tags(watchlist(spark, tables_dir))
    return (mentions.positioned_mentions(archive(spark, tables_dir), w, *carry)
            .select("topic", "kafka_partition", "kafka_offset", "tweet_id", "position", "tag",
                    "hashtag", "watched", "created_at", *MEASURES))


TAG_MENTIONS_SQL = f"""
WITH e AS (SELECT topic, kafka_partition, kafka_offset, tweet_id, created_at,
                  like_count, retweet_count, reply_count, quote_count,
                  unnest(range(1, len(hashtags) + 1)) AS position, unnest(hashtags) AS tag
           FROM tweet_archive)
SELECT topic, kafka_partition, kafka_offset, tweet_id, position::INTEGER AS position, tag,
       lower(tag) AS hashtag, coalesce(lower(tag) IN ({WATCHED}), false) AS watched, created_at,
       like_count, retweet_count, reply_count, quote_count
FROM e
"""


# --- deduplication and per-tweet views -----------------------------------------

def dedupe_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first copy of each tweet: lowest offset, then lowest partition."""
    return (dedupe.first_copies(archive(spark, tables_dir))
            .select(*TWEET_COLUMNS, "topic", "kafka_partition", "kafka_offset"))


DEDUPE_ARCHIVE_SQL = f"""
SELECT tweet_id, text, edit_tweet_ids, hashtags, language, retweet_count, reply_count, like_count,
       quote_count, created_at, author_id, topic, kafka_partition, kafka_offset
FROM ({FIRST_COPIES})
"""


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven tweet fields of every archive row, read by name."""
    return archive(spark, tables_dir).select(*TWEET_COLUMNS)


READ_ARCHIVE_SQL = """
SELECT tweet_id, text, edit_tweet_ids, hashtags, language, retweet_count, reply_count, like_count,
       quote_count, created_at, author_id FROM tweet_archive
"""


def tweet_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list hits and label of each deduplicated tweet."""
    # scored before deduplication: the shuffle carries two integers, not the text
    pos, neg = sentiment_hits("text")
    rows = archive(spark, tables_dir).select("tweet_id", "kafka_offset", "kafka_partition",
                                             pos.alias("positive_hits"), neg.alias("negative_hits"))
    scored = dedupe.first_copies(rows)
    return scored.select("tweet_id", "positive_hits", "negative_hits",
                         label_of(F.col("positive_hits"), F.col("negative_hits")).alias("sentiment"),
                         F.signum(F.col("positive_hits") - F.col("negative_hits")).cast("int")
                         .alias("sentiment_value"))


TWEET_SENTIMENT_SQL = f"""
WITH h AS (SELECT tweet_id, {POSITIVE_HITS}::INTEGER AS positive_hits,
                  {NEGATIVE_HITS}::INTEGER AS negative_hits FROM ({FIRST_COPIES}))
SELECT tweet_id, positive_hits, negative_hits,
       CASE WHEN positive_hits > negative_hits THEN 'positive'
            WHEN positive_hits < negative_hits THEN 'negative' ELSE 'neutral' END AS sentiment,
       sign(positive_hits - negative_hits)::INTEGER AS sentiment_value
FROM h
"""


def top_watched_tag(watchlist_df: DataFrame) -> str | None:
    """The watched tag of the best-ranked coin (ties by coin id)."""
    row = (watchlist_df.orderBy(F.col("market_cap_rank").asc_nulls_last(), F.col("coin_id").asc())
                       .select(ticker_key("ticker")).first())
    return row[0] if row else None


def newest_with_tag(archive_df: DataFrame, tag: str, n: int) -> DataFrame:
    """The ``n`` newest deduplicated tweets carrying ``tag`` (any case).

    They are found without their texts: ids with some copy carrying the tag
    are deduplicated on narrow columns, and the top ``n`` is a per-task partial
    top-n. Only those ``n`` rows then fetch their texts.
    """
    found = ["tweet_id", "kafka_offset", "kafka_partition"]
    copies = archive_df.select(*found, "created_at", "hashtags")
    ids = copies.where(carries_tag(tag)).select("tweet_id").distinct()
    first = dedupe.first_copies(copies.join(ids, "tweet_id", "left_semi")).where(carries_tag(tag))
    order = [F.col("created_at").desc(), F.col("tweet_id").try_cast("decimal(38,0)").desc()]
    w = Window.orderBy(*order)  # at most n rows reach this window
    top = first.orderBy(*order).limit(n).select(*found, F.row_number().over(w).cast("int").alias("rank"))
    rows = archive_df.select(*found, "author_id", "created_at", "text").join(F.broadcast(top), found)
    return dedupe.first_copies(rows).select("rank", "tweet_id", "author_id", "created_at", "text")


def search_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest tweets carrying the top-ranked coin's tag."""
    tag = top_watched_tag(watchlist(spark, tables_dir))
    if tag is None:
        return spark.createDataFrame([], "rank INT, tweet_id STRING, author_id STRING, "
                                         "created_at TIMESTAMP, text STRING")
    return newest_with_tag(archive(spark, tables_dir), tag, 10)


SEARCH_HASHTAG_SQL = f"""
WITH h AS (SELECT lower(trim(ticker)) AS h FROM watchlist ORDER BY market_cap_rank, coin_id LIMIT 1),
q AS (SELECT f.* FROM ({FIRST_COPIES}) f, h
      WHERE list_contains(list_transform(coalesce(f.hashtags, []), lambda t: lower(t)), h.h))
SELECT row_number() OVER (ORDER BY created_at DESC, tweet_id::HUGEINT DESC)::INTEGER AS rank,
       tweet_id, author_id, created_at, text
FROM q ORDER BY created_at DESC, tweet_id::HUGEINT DESC LIMIT 10
"""


def lookup_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated archive rows for every tweet id the tweet log carries."""
    ids = (accepted(decode_messages(read_table(spark, tables_dir, "tweet_log")))
           .select("tweet_id").distinct())
    first = dedupe.first_copies(archive(spark, tables_dir).join(ids, "tweet_id", "left_semi"))
    return first.select(*TWEET_COLUMNS)


# --- approximate statistics -------------------------------------------------------

def approx_tag_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions and estimated distinct authors per watched tag."""
    m = mentions.watched_mentions(archive(spark, tables_dir), watchlist(spark, tables_dir), "author_id")
    return sketches.approx_authors(m)


def approx_like_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions and approximate like-count quantiles per watched tag."""
    m = mentions.watched_mentions(archive(spark, tables_dir), watchlist(spark, tables_dir), "like_count")
    return sketches.approx_like_quantiles(m)


def mentions_with_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watched tag's mentions and likes next to its coins' rank and price."""
    totals = engagement_totals(spark, tables_dir)
    return with_market(totals, watchlist(spark, tables_dir), read_table(spark, tables_dir, "coin_markets"))


MENTIONS_WITH_MARKET_SQL = f"""
WITH t AS ({ENGAGEMENT_TOTALS_SQL})
SELECT t.hashtag, w.coin_id, t.total_tweets, t.total_likes, m.market_cap_rank, m.current_price
FROM t JOIN watchlist w ON lower(trim(w.ticker)) = t.hashtag
LEFT JOIN coin_markets m ON m.id = w.coin_id
"""


def most_mentioned(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned watched coins and their engagement, ties by tag."""
    return engagement_totals(spark, tables_dir).orderBy(F.col("total_tweets").desc(), "hashtag").limit(k)
