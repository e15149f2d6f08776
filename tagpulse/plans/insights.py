"""Reports that relate watched tags to authors, prices, time and each other,
and audits of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.calendar import day_text
from tagpulse.functions.keys import ticker_key
from tagpulse.functions.lexicon import sentiment_value
from tagpulse.operators import dedupe, mentions, trends
from tagpulse.operators.offsets import resume_messages
from tagpulse.operators.ranking import with_positions
from tagpulse.plans import archive_reports
from tagpulse.plans.archive_reports import (DAILY_SENTIMENT_SQL, HOURLY_MENTIONS_SQL, INTERVAL_END, INTERVAL_START,
                                            MEASURES, with_sentiment)
from tagpulse.plans.sql import FIRST_COPIES, SENTIMENT_COUNTS, SENTIMENT_VALUE, WATCHED
from tagpulse.plans.tweet_log import ACCEPTED_SQL, DECODED_SQL
from tagpulse.schemas import ENGAGEMENT_MEASURES, ORIGIN_COLUMNS
from tagpulse.session import run_folder
from tagpulse.sources.archive import calendar_predicate
from tagpulse.sources.tables import read_table
from tagpulse.sources.wire import accepted, decode_messages
from tagpulse.streaming.dedupe import arrival_changes

PRICE_LAGS = (0, 1, 2, 3)
#: Authors of one tag, or offsets of one partition, that a task orders, as a power of two.
BLOCK_BITS = 20


def _watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


def interval_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment classes per watched tag for tweets created from 5 to 8 February 2026."""
    rows = (read_table(spark, tables_dir, "tweet_archive").where(calendar_predicate(INTERVAL_START, INTERVAL_END))
            .where((F.col("created_at") >= F.lit(INTERVAL_START)) & (F.col("created_at") < F.lit(INTERVAL_END))))
    found = mentions.watched_mentions(with_sentiment(rows), _watchlist(spark, tables_dir), "sentiment_value")
    return trends.sentiment_totals(found)


INTERVAL_SENTIMENT_SQL = f"""
WITH s AS (SELECT hashtags, {SENTIMENT_VALUE} AS sv FROM tweet_archive
           WHERE created_at >= TIMESTAMPTZ '2026-02-05 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-02-08 00:00:00+00'),
m AS (SELECT lower(unnest(hashtags)) AS hashtag, sv FROM s)
SELECT hashtag, {SENTIMENT_COUNTS} FROM m WHERE hashtag IN ({WATCHED}) GROUP BY hashtag
"""


def author_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors ranked by watched mentions and engagement, with their share of each tag.

    Mentions are summed per tag and author before anything is ranked, so a bot
    that writes most of a tag is one row.
    """
    rows = read_table(spark, tables_dir, "tweet_archive").select(
        "tweet_id", "kafka_offset", "kafka_partition", "hashtags", "author_id",
        sum(F.col(c) for c in MEASURES).alias("engagement"))
    found = mentions.watched_mentions(dedupe.first_copies(rows), _watchlist(spark, tables_dir), "author_id", "engagement")
    summed = found.groupBy("hashtag", "author_id").agg(F.count(F.lit(1)).alias("mentions"),
                                                      F.sum("engagement").cast("bigint").alias("engagement"))
    in_tag = summed.groupBy("hashtag").agg(F.sum("mentions").alias("tag_mentions"))
    known = summed.where("author_id is not null")

    def best_first(prefix: str = "") -> list:
        return [F.col(f"{prefix}mentions").desc(), F.col(f"{prefix}engagement").desc(), F.col("author_id").asc()]

    authors = known.groupBy("author_id").agg(F.sum("mentions").cast("bigint").alias("author_mentions"),
                                             F.sum("engagement").cast("bigint").alias("author_engagement"))
    ranked = with_positions(authors, best_first("author_"), "author_rank")
    # authors of all tags get one numbering, so no task ranks a whole tag; sums go on from block to block of it
    placed = with_positions(known, [F.col("hashtag").asc(), *best_first()], "place").withColumn("block", F.shiftright("place", BLOCK_BITS))
    inside = Window.partitionBy("hashtag", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("hashtag").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("hashtag", "block").agg(F.sum("mentions").alias("sum"), F.min("place").alias("least"))
                    .select("hashtag", "block", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"),
                            F.min("least").over(Window.partitionBy("hashtag")).alias("first")))
    return (placed.withColumn("upto", F.sum("mentions").over(inside)).join(blocks, ["hashtag", "block"])
                  .join(in_tag, "hashtag").join(ranked, "author_id")
                  .select("hashtag", "author_id", "mentions", "engagement", (F.col("place") - F.col("first") + 1).alias("tag_rank"),
                          (F.col("mentions") / F.col("tag_mentions")).alias("share"),
                          ((F.col("before") + F.col("upto")) / F.col("tag_mentions")).alias("top_share"),
                          "author_mentions", "author_engagement", "author_rank"))


AUTHOR_LEADERBOARD_SQL = f"""
WITH m AS (SELECT lower(unnest(hashtags)) AS hashtag, author_id,
                  like_count + retweet_count + reply_count + quote_count AS e FROM ({FIRST_COPIES})),
s AS (SELECT hashtag, author_id, count(*)::BIGINT AS mentions, sum(e)::BIGINT AS engagement,
             sum(count(*)) OVER (PARTITION BY hashtag) AS total FROM m WHERE hashtag IN ({WATCHED})
      GROUP BY hashtag, author_id),
a AS (SELECT author_id, sum(mentions)::BIGINT AS author_mentions, sum(engagement)::BIGINT AS author_engagement
      FROM s WHERE author_id IS NOT NULL GROUP BY author_id),
r AS (SELECT *, row_number() OVER (ORDER BY author_mentions DESC, author_engagement DESC, author_id) AS author_rank FROM a)
SELECT hashtag, author_id, mentions, engagement,
       row_number() OVER w AS tag_rank, mentions / total AS share,
       sum(mentions) OVER (w ROWS UNBOUNDED PRECEDING) / total AS top_share,
       author_mentions, author_engagement, author_rank
FROM s JOIN r USING (author_id)
WINDOW w AS (PARTITION BY hashtag ORDER BY mentions DESC, engagement DESC, author_id)
"""


def _market_days(history: DataFrame) -> DataFrame:
    """The last market record of each coin and UTC day."""
    return history.groupBy("coin_id", F.to_date("crawled_at").alias("day")).agg(
        F.max_by("price_change_percentage_24h", "crawled_at").alias("price_change_percentage_24h"))


def sentiment_vs_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions and net sentiment per watched coin and day, next to that day's price change."""
    coins = _watchlist(spark, tables_dir).select("coin_id", ticker_key("ticker").alias("hashtag"))
    prices = _market_days(read_table(spark, tables_dir, "market_history")).withColumn("record_date", day_text("day")).drop("day")
    daily = archive_reports.daily_sentiment(spark, tables_dir).join(coins, "hashtag")
    return daily.join(prices, ["coin_id", "record_date"], "left").select(
        "coin_id", "record_date", "hashtag", F.col("total_tweets").alias("mentions"),
        (F.col("total_positives") - F.col("total_negatives")).alias("net_sentiment"), "price_change_percentage_24h")


_PRICES = """SELECT coin_id, CAST(crawled_at AT TIME ZONE 'UTC' AS DATE) AS day,
                    arg_max(struct_pack(v := price_change_percentage_24h), crawled_at).v AS p
             FROM market_history GROUP BY ALL"""

SENTIMENT_VS_PRICE_SQL = f"""
SELECT w.coin_id, d.record_date, d.hashtag, d.total_tweets AS mentions,
       (d.total_positives - d.total_negatives)::BIGINT AS net_sentiment, p.p AS price_change_percentage_24h
FROM ({DAILY_SENTIMENT_SQL}) d JOIN watchlist w ON lower(trim(w.ticker)) = d.hashtag
LEFT JOIN ({_PRICES}) p ON p.coin_id = w.coin_id AND p.day = CAST(d.record_date AS DATE)
"""


def sentiment_price_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each coin's daily net sentiment with its price change up to three days later."""
    daily = sentiment_vs_price(spark, tables_dir).select(
        "coin_id", F.to_date("record_date").alias("said"), F.col("net_sentiment").cast("double").alias("sentiment"),
        F.explode(F.array(*[F.lit(n) for n in PRICE_LAGS])).alias("lag_days"))
    prices = _market_days(read_table(spark, tables_dir, "market_history")).where("price_change_percentage_24h is not null")
    pairs = daily.withColumn("day", F.date_add("said", F.col("lag_days"))).join(prices, ["coin_id", "day"])
    price = F.col("price_change_percentage_24h")
    varied = (F.min("sentiment") < F.max("sentiment")) & (F.min(price) < F.max(price)) & (F.count(F.lit(1)) >= 3)
    correlation = F.try_divide(F.covar_pop("sentiment", price), F.stddev_pop("sentiment") * F.stddev_pop(price))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return pairs.groupBy("coin_id", "lag_days").agg(F.count(F.lit(1)).alias("pairs"),
                                                    F.when(varied, bounded).alias("correlation"))


SENTIMENT_PRICE_LAG_SQL = f"""
SELECT s.coin_id, l AS lag_days, count(*)::BIGINT AS pairs,
       CASE WHEN count(*) >= 3 AND min(net_sentiment) < max(net_sentiment) AND min(p) < max(p)
            THEN corr(net_sentiment, p) END AS correlation
FROM (SELECT *, unnest([0, 1, 2, 3]) AS l FROM ({SENTIMENT_VS_PRICE_SQL})) s
JOIN ({_PRICES}) p ON p.coin_id = s.coin_id AND p.day = CAST(s.record_date AS DATE) + l
WHERE p IS NOT NULL GROUP BY ALL
"""


def trending_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched tags ranked in each hour by how far their mentions exceed the day before."""
    hours = archive_reports.hourly_mentions(spark, tables_dir).withColumn("at", F.unix_seconds("hour_start"))
    day_before = Window.partitionBy("hashtag").orderBy("at").rangeBetween(-24 * 3600, -1)
    mentioned = F.col("total_tweets")
    counted = hours.select("hour_start", "hashtag", mentioned.alias("mentions"),
                           F.coalesce(F.sum(mentioned).over(day_before), F.lit(0)).cast("bigint").alias("previous_24h"))
    by_surge = Window.partitionBy("hour_start").orderBy(F.col("surge").desc(), "hashtag")
    return counted.withColumn("surge", 24 * F.col("mentions") - F.col("previous_24h")).withColumn(
        "hour_rank", F.row_number().over(by_surge))


TRENDING_TAGS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY surge DESC, hashtag)::INTEGER AS hour_rank
FROM (SELECT *, 24 * mentions - previous_24h AS surge
      FROM (SELECT hour_start, hashtag, total_tweets AS mentions,
                   coalesce(sum(total_tweets) OVER (PARTITION BY hashtag ORDER BY hour_start
                            RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)::BIGINT AS previous_24h
            FROM ({HOURLY_MENTIONS_SQL})))
"""


def co_mentioned_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of watched tags that tweets name together, and how far the two overlap.

    Each tweet gives the pairs of its own few tags, so tweets are never joined
    with each other.
    """
    rows = read_table(spark, tables_dir, "tweet_archive").select("tweet_id", "kafka_offset", "kafka_partition", "hashtags")
    named = (mentions.watched_mentions(dedupe.first_copies(rows), _watchlist(spark, tables_dir), "tweet_id")
             .groupBy("tweet_id").agg(F.sort_array(F.collect_set("hashtag")).alias("tags")))
    # a tag stands for itself in the pair (tag, tag), so one aggregate counts tags and pairs
    pairs = named.select(F.explode("tags").alias("tag_a"), "tags").select("tag_a", F.explode("tags").alias("tag_b"))
    counts = pairs.where("tag_a <= tag_b").groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("both_tweets"))
    alone = counts.where("tag_a = tag_b")
    return (counts.where("tag_a < tag_b")
            .join(alone.select("tag_a", F.col("both_tweets").alias("tweets_a")), "tag_a")
            .join(alone.select("tag_b", F.col("both_tweets").alias("tweets_b")), "tag_b")
            .select("tag_a", "tag_b", "both_tweets", "tweets_a", "tweets_b",
                    (F.col("both_tweets") / (F.col("tweets_a") + F.col("tweets_b") - F.col("both_tweets"))).alias("overlap")))


CO_MENTIONED_TAGS_SQL = f"""
WITH n AS (SELECT DISTINCT tweet_id, hashtag FROM (SELECT tweet_id, lower(unnest(hashtags)) AS hashtag FROM ({FIRST_COPIES}))
           WHERE hashtag IN ({WATCHED})),
t AS (SELECT hashtag, count(*)::BIGINT AS n FROM n GROUP BY hashtag),
b AS (SELECT x.hashtag AS tag_a, y.hashtag AS tag_b, count(*)::BIGINT AS both_tweets
      FROM n x JOIN n y ON x.tweet_id = y.tweet_id AND x.hashtag < y.hashtag GROUP BY ALL)
SELECT tag_a, tag_b, both_tweets, ta.n AS tweets_a, tb.n AS tweets_b, both_tweets / (ta.n + tb.n - both_tweets) AS overlap
FROM b JOIN t ta ON ta.hashtag = tag_a JOIN t tb ON tb.hashtag = tag_b
"""


def archive_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets missing from the archive, told apart by what the topic still holds.

    Offsets are compared with the next archived one, so a run of any length is
    one row; only logged messages that lie in a gap are looked at one by one.
    """
    part = ["topic", "kafka_partition"]
    block = F.shiftright("kafka_offset", BLOCK_BITS).alias("block")
    held = read_table(spark, tables_dir, "tweet_archive").select(*part, "kafka_offset", block).distinct()
    log = decode_messages(read_table(spark, tables_dir, "tweet_log")).select(
        *part, "kafka_offset", block, F.col("reject_reason").isNotNull().alias("bad"))
    marks = held.withColumn("archived", F.col("kafka_offset")).unionByName(log, allowMissingColumns=True)
    # ranges of offsets are ordered side by side; each needs only the archived offsets next to it from the others
    ranges = Window.partitionBy(*part).orderBy("block")
    edges = marks.groupBy(*part, "block").agg(F.min("archived").alias("low"), F.max("archived").alias("high")).select(
        *part, "block", F.last("high", True).over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("last_before"),
        F.min("low").over(ranges.rowsBetween(1, Window.unboundedFollowing)).alias("next_after"))
    inside = Window.partitionBy(*part, "block").orderBy("kafka_offset")
    gaps = (held.withColumn("next", F.lead("kafka_offset").over(inside)).join(edges, [*part, "block"])
                .withColumn("last_offset", F.coalesce("next", "next_after") - 1).where("last_offset > kafka_offset")
                .select(*part, (F.col("kafka_offset") + 1).alias("first_offset"), "last_offset"))
    # a missing message belongs to the gap after the last archived offset before it
    before = F.last("archived", True).over(inside.rangeBetween(Window.unboundedPreceding, 0))
    logged = (marks.withColumn("last", before).join(edges, [*part, "block"])
                   .withColumn("first_offset", F.coalesce("last", "last_before") + 1)
                   .where("archived is null and kafka_offset >= first_offset")
                   .groupBy(*part, "first_offset").agg(F.count_if("bad").alias("rejected"), F.count_if(~F.col("bad")).alias("lost")))
    return (gaps.join(logged, [*part, "first_offset"], "left").fillna(0, ["rejected", "lost"])
                .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1)
                .select(*part, "first_offset", "last_offset", "missing", "rejected", "lost",
                        (F.col("missing") - F.col("rejected") - F.col("lost")).alias("expired")))


ARCHIVE_GAPS_SQL = f"""
WITH h AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM tweet_archive),
g AS (SELECT topic, kafka_partition, kafka_offset + 1 AS first_offset,
             lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) - 1 AS last_offset FROM h),
d AS ({DECODED_SQL})
SELECT g.topic, g.kafka_partition, first_offset, last_offset, last_offset - first_offset + 1 AS missing,
       count(d.topic) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS rejected,
       count(d.topic) FILTER (WHERE reject_reason IS NULL)::BIGINT AS lost,
       (last_offset - first_offset + 1 - count(d.topic))::BIGINT AS expired
FROM g LEFT JOIN d ON d.topic = g.topic AND d.kafka_partition = g.kafka_partition
                  AND d.kafka_offset BETWEEN first_offset AND last_offset
WHERE last_offset >= first_offset GROUP BY g.topic, g.kafka_partition, first_offset, last_offset
"""


def merged_totals(archive: DataFrame, log: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Totals per watched tag over archived tweets and the log's messages after them, each tweet once."""
    columns = ["tweet_id", "hashtags", *MEASURES, "sentiment_value"]
    batch = dedupe.first_copies(archive.select(*columns[:-1], "kafka_offset", "kafka_partition",
                                               sentiment_value("text").alias("sentiment_value"))).select(*columns)
    later = (accepted(decode_messages(resume_messages(log, archive)))
             .select(*columns[:-1], sentiment_value("text").alias("sentiment_value"), "log_time", "kafka_partition", "kafka_offset")
             .join(archive.select("tweet_id").distinct(), "tweet_id", "left_anti"))
    first = Window.partitionBy("tweet_id").orderBy("log_time", "kafka_partition", "kafka_offset")
    stream = later.withColumn("copy", F.row_number().over(first)).where("copy = 1").select(*columns)
    both = batch.withColumn("live", F.lit(False)).unionByName(stream.withColumn("live", F.lit(True)))
    found = mentions.watched_mentions(both, watchlist, "live", *columns[2:])
    return found.groupBy("hashtag").agg(*trends.engagement_aggs(), *trends.sentiment_aggs()[1:],
                                        F.count_if(~F.col("live")).alias("batch_tweets"), F.count_if("live").alias("stream_tweets"))


def serve_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving job: write each watched tag's totals over its full history to a serving table."""
    table = run_folder(spark, "serving-totals")
    totals = merged_totals(read_table(spark, tables_dir, "tweet_archive"), read_table(spark, tables_dir, "tweet_log"),
                           _watchlist(spark, tables_dir))
    totals.write.mode("overwrite").parquet(table)
    return spark.read.schema(totals.schema).parquet(table)


SERVE_TOTALS_SQL = f"""
WITH n AS (SELECT topic, kafka_partition, max(kafka_offset) AS o FROM tweet_archive GROUP BY ALL),
s AS (SELECT a.* FROM ({ACCEPTED_SQL}) a LEFT JOIN n USING (topic, kafka_partition)
      WHERE (n.o IS NULL OR kafka_offset > n.o) AND tweet_id NOT IN (SELECT tweet_id FROM tweet_archive)
      QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY log_time, kafka_partition, kafka_offset) = 1),
t AS (SELECT text, hashtags, like_count, retweet_count, reply_count, quote_count, 0 AS live FROM ({FIRST_COPIES})
      UNION ALL SELECT text, hashtags, like_count, retweet_count, reply_count, quote_count, 1 FROM s),
m AS (SELECT *, lower(unnest(hashtags)) AS hashtag, {SENTIMENT_VALUE} AS sv FROM t)
SELECT hashtag, count(*)::BIGINT AS total_tweets, sum(like_count)::BIGINT AS total_likes,
       sum(retweet_count)::BIGINT AS total_retweets, sum(reply_count)::BIGINT AS total_replies,
       sum(quote_count)::BIGINT AS total_quotes, count(*) FILTER (WHERE sv = 1)::BIGINT AS total_positives,
       count(*) FILTER (WHERE sv = -1)::BIGINT AS total_negatives, count(*) FILTER (WHERE sv = 0)::BIGINT AS total_neutrals,
       count(*) FILTER (WHERE live = 0)::BIGINT AS batch_tweets, count(*) FILTER (WHERE live = 1)::BIGINT AS stream_tweets
FROM m WHERE hashtag IN ({WATCHED}) GROUP BY hashtag
"""


def compare_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per watched tag of the live and of the batch job, over the messages that both have seen.

    The two count copies of a post by different rules: the live job forgets a
    post after an idle hour, so ``recounted_tweets`` tells how much of a
    difference comes from posts that it counted again.
    """
    stored = read_table(spark, tables_dir, "tweet_archive")
    log = accepted(decode_messages(read_table(spark, tables_dir, "tweet_log"))).select(
        *ORIGIN_COLUMNS, "log_time", "tweet_id", "hashtags", *MEASURES)
    shared = log.join(stored.select(*ORIGIN_COLUMNS).distinct(), ORIGIN_COLUMNS, "left_semi")
    passed = arrival_changes(shared, shared.limit(0))
    again = F.row_number().over(Window.partitionBy("tweet_id").orderBy("log_time", "kafka_partition", "kafka_offset")) > 1
    batch = dedupe.first_copies(stored.join(shared.select(*ORIGIN_COLUMNS), ORIGIN_COLUMNS, "left_semi"))
    watchlist = _watchlist(spark, tables_dir)

    def totals(rows: DataFrame, side: str, *more: str) -> DataFrame:
        found = mentions.watched_mentions(rows, watchlist, *MEASURES, *more)
        recounted = [F.count_if(name).alias("recounted_tweets") for name in more]
        summed = found.groupBy("hashtag").agg(*trends.engagement_aggs(), *recounted)
        return summed.withColumnsRenamed({name: name.replace("total", side) for name in ENGAGEMENT_MEASURES})
    both = totals(passed.withColumn("again", again), "live", "again").join(totals(batch, "batch"), "hashtag", "full")
    sides = [name.replace("total", side) for side in ("live", "batch") for name in ENGAGEMENT_MEASURES]
    return both.fillna(0).select("hashtag", *sides, "recounted_tweets")


_LAYER = "count(*)::BIGINT AS {0}_tweets, " + ", ".join(f"sum({c}_count)::BIGINT AS {{0}}_{n}" for c, n in (
    ("like", "likes"), ("retweet", "retweets"), ("reply", "replies"), ("quote", "quotes")))
COMPARE_LAYERS_SQL = f"""
WITH s AS (SELECT * FROM ({ACCEPTED_SQL}) SEMI JOIN tweet_archive USING (topic, kafka_partition, kafka_offset)),
p AS (SELECT * FROM (SELECT *, lag(log_time) OVER (PARTITION BY tweet_id ORDER BY log_time, kafka_partition, kafka_offset) AS prev FROM s)
      WHERE prev IS NULL OR epoch_us(log_time) - epoch_us(prev) > 3600000000),
l AS (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY log_time, kafka_partition, kafka_offset) > 1 AS again FROM p),
b AS (SELECT a.* FROM tweet_archive a SEMI JOIN s USING (topic, kafka_partition, kafka_offset)
      QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY kafka_offset, kafka_partition) = 1),
lt AS (SELECT hashtag, {_LAYER.format("live")}, count(*) FILTER (WHERE again)::BIGINT AS recounted_tweets
       FROM (SELECT lower(unnest(hashtags)) AS hashtag, * EXCLUDE (hashtags) FROM l) WHERE hashtag IN ({WATCHED}) GROUP BY hashtag),
bt AS (SELECT hashtag, {_LAYER.format("batch")}
       FROM (SELECT lower(unnest(hashtags)) AS hashtag, * EXCLUDE (hashtags) FROM b) WHERE hashtag IN ({WATCHED}) GROUP BY hashtag)
SELECT hashtag, {", ".join(f"coalesce({side}_{n}, 0) AS {side}_{n}" for side in ("live", "batch")
                           for n in ("tweets", "likes", "retweets", "replies", "quotes"))},
       coalesce(recounted_tweets, 0) AS recounted_tweets
FROM lt FULL JOIN bt USING (hashtag)
"""
