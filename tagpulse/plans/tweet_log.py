"""Batch jobs over the messages of the tweet topic: decoding, arrival lag,
restart positions and the recent-tweets store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.calendar import seconds_between
from tagpulse.operators.feed import RECENT_KEY, RECENT_TTL_SECONDS, recent_order, recent_rows, resolve_recent, visible
from tagpulse.operators.offsets import READ_ERRORS, after_offsets
from tagpulse.operators.trends import next_offsets
from tagpulse.schemas import RECENT_STORE, TWEET_COLUMNS
from tagpulse.session import run_folder
from tagpulse.sources import store
from tagpulse.sources.tables import read_table
from tagpulse.sources.wire import decode_messages, encode_message

LATE_SECONDS = 3600


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweet_log")


def decoded_log(log: DataFrame) -> DataFrame:
    """Every message with its origin, decoded tweet fields and reject reason."""
    return decode_messages(log)


def decode_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every message; rejected ones are also kept, with their raw
    value, in a rejects table."""
    decoded = decoded_log(_log(spark, tables_dir))
    quarantine(decoded, run_folder(spark, "rejects"))
    return decoded.select("topic", "kafka_partition", "kafka_offset", *TWEET_COLUMNS, "reject_reason")


def quarantine(decoded: DataFrame, path: str) -> None:
    """Append the messages that did not decode, raw value and reason, to ``path``."""
    (decoded.where(F.col("reject_reason").isNotNull())
            .select("topic", "kafka_partition", "kafka_offset", "log_time", "value", "reject_reason")
            .write.mode("append").parquet(path))


def arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of arrival: messages, rejects, accepted, late and largest lag."""
    d = decoded_log(_log(spark, tables_dir)).select("log_time", "created_at", "reject_reason")
    ok = F.col("reject_reason").isNull()
    lag = F.when(ok, seconds_between("created_at", "log_time"))
    late = ok & ((F.unix_micros("log_time") - F.unix_micros("created_at")) > LATE_SECONDS * 1_000_000)
    return (d.groupBy(F.to_date("log_time").alias("log_date"))
             .agg(F.count(F.lit(1)).alias("messages"),
                  F.count_if(~ok).alias("rejected"),
                  F.count_if(ok).alias("accepted"),
                  F.count_if(late).alias("late"),
                  F.max(lag).alias("max_lag_seconds")))


def resume_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tweet-log messages the live job must process after a stop."""
    folder = run_folder(spark, "next-offsets")
    try:
        next_offsets(read_table(spark, tables_dir, "tweet_archive")).write.parquet(folder)
    except READ_ERRORS:  # without a readable archive everything is processed again
        return _log(spark, tables_dir)
    return after_offsets(_log(spark, tables_dir), spark.read.parquet(folder))


RESUME_FROM_ARCHIVE_SQL = """
WITH n AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS next_offset
           FROM tweet_archive GROUP BY topic, kafka_partition)
SELECT l.* FROM tweet_log l LEFT JOIN n USING (topic, kafka_partition)
WHERE n.next_offset IS NULL OR l.kafka_offset >= n.next_offset
"""


# --- recent tweets --------------------------------------------------------------


def compact_recent(spark: SparkSession, store_path: str, target_path: str, as_of: dt.datetime,
                   ttl_seconds: int = RECENT_TTL_SECONDS) -> DataFrame:
    """Write the still-visible newest rows of the recent-tweets store to a new
    location, dropping superseded and expired rows."""
    rows = store.read_store(spark, store_path, RECENT_STORE)
    live = visible(store.latest(rows, RECENT_KEY, recent_order()), as_of, ttl_seconds)
    store.compact(live, store_path, target_path)
    return spark.read.parquet(target_path)


def _recent_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions in a recent-tweets store after upserting the log's tagged tweets."""
    path = run_folder(spark, "recent-tweets")
    store.upsert(recent_rows(decoded_log(_log(spark, tables_dir))), path, 0)
    return store.read_store(spark, path, RECENT_STORE)


def write_recent_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert tagged tweets into the recent-tweets store and read it back
    resolved: one row per key, the newest copy winning."""
    return resolve_recent(_recent_store(spark, tables_dir))


def recent_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recent-tweets feed as of the last message: rows written within the
    previous 120 seconds.

    Only those rows are read from the store and resolved; a key's newest copy is
    among them if any is, as nothing was written later.
    """
    as_of = _log(spark, tables_dir).agg(F.max("log_time")).first()[0]
    rows = _recent_store(spark, tables_dir)
    return resolve_recent(rows.limit(0) if as_of is None else visible(rows, as_of))


def recent_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many recent tweets there are and the largest of each count among them."""
    rows = recent_tweets(spark, tables_dir)
    zero = F.lit(0).cast("bigint")
    return rows.agg(F.count(F.lit(1)).alias("recent_count"),
                    F.coalesce(F.max("like_count"), zero).alias("max_likes"),
                    F.coalesce(F.max("retweet_count"), zero).alias("max_retweets"),
                    F.coalesce(F.max("reply_count"), zero).alias("max_replies"),
                    F.coalesce(F.max("quote_count"), zero).alias("max_quotes"))


def encode_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived tweets as wire JSON messages, published to a topic folder."""
    archive = read_table(spark, tables_dir, "tweet_archive")
    out = archive.select("topic", "kafka_partition", "kafka_offset", "tweet_id",
                         encode_message(archive).alias("message"))
    out.select(F.col("message").alias("value")).write.mode("append").text(run_folder(spark, "encoded"))
    return out


# --- DuckDB reference SQL ----------------------------------------------------------

DECODED_SQL = """
SELECT topic, kafka_partition, kafka_offset, log_time, value, j,
  CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
       WHEN coalesce(j->>'tweetId', '') = '' THEN 'no_id'
       WHEN coalesce(json_type(j->'createdAt') NOT IN ('UBIGINT', 'BIGINT'), true) THEN 'no_time'
  END AS reject_reason
FROM (SELECT *, try_cast(value AS JSON) AS j FROM tweet_log)
"""

ACCEPTED_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, log_time,
       j->>'tweetId' AS tweet_id, j->>'text' AS text,
       coalesce(CAST(j->'editTweetIds' AS VARCHAR[]), []) AS edit_tweet_ids,
       coalesce(CAST(j->'hashtags' AS VARCHAR[]), []) AS hashtags,
       j->>'language' AS language,
       coalesce(try_cast(j->>'retweetCount' AS BIGINT), 0) AS retweet_count,
       coalesce(try_cast(j->>'replyCount' AS BIGINT), 0) AS reply_count,
       coalesce(try_cast(j->>'likeCount' AS BIGINT), 0) AS like_count,
       coalesce(try_cast(j->>'quoteCount' AS BIGINT), 0) AS quote_count,
       make_timestamptz(CAST(j->>'createdAt' AS BIGINT) * 1000) AS created_at,
       j->>'authorId' AS author_id
FROM ({DECODED_SQL}) WHERE reject_reason IS NULL
"""

DECODE_TWEETS_SQL = """
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN reject_reason IS NULL THEN j->>'tweetId' END AS tweet_id,
       CASE WHEN reject_reason IS NULL THEN j->>'text' END AS text,
       CASE WHEN reject_reason IS NULL THEN coalesce(CAST(j->'editTweetIds' AS VARCHAR[]), []) END AS edit_tweet_ids,
       CASE WHEN reject_reason IS NULL THEN coalesce(CAST(j->'hashtags' AS VARCHAR[]), []) END AS hashtags,
       CASE WHEN reject_reason IS NULL THEN j->>'language' END AS language,
       CASE WHEN reject_reason IS NULL THEN coalesce(try_cast(j->>'retweetCount' AS BIGINT), 0) END AS retweet_count,
       CASE WHEN reject_reason IS NULL THEN coalesce(try_cast(j->>'replyCount' AS BIGINT), 0) END AS reply_count,
       CASE WHEN reject_reason IS NULL THEN coalesce(try_cast(j->>'likeCount' AS BIGINT), 0) END AS like_count,
       CASE WHEN reject_reason IS NULL THEN coalesce(try_cast(j->>'quoteCount' AS BIGINT), 0) END AS quote_count,
       CASE WHEN reject_reason IS NULL THEN make_timestamptz(CAST(j->>'createdAt' AS BIGINT) * 1000) END AS created_at,
       CASE WHEN reject_reason IS NULL THEN j->>'authorId' END AS author_id,
       reject_reason
FROM (""" + DECODED_SQL + ")"

ARRIVAL_LAG_REPORT_SQL = """
SELECT CAST(log_time AT TIME ZONE 'UTC' AS DATE) AS log_date, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS rejected,
       count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS accepted,
       count(*) FILTER (WHERE reject_reason IS NULL
                        AND epoch_us(log_time) - try_cast(j->>'createdAt' AS BIGINT) * 1000 > 3600000000)::BIGINT AS late,
       max(CASE WHEN reject_reason IS NULL
                THEN trunc((epoch_us(log_time) - try_cast(j->>'createdAt' AS BIGINT) * 1000) / 1000000) END)::BIGINT
         AS max_lag_seconds
FROM (""" + DECODED_SQL + """) GROUP BY 1
"""

WRITE_RECENT_TWEETS_SQL = """
SELECT tweet_id, author_id AS user_id, created_at, text AS tweet_text, like_count, retweet_count,
       reply_count, quote_count, hashtags, log_time AS written_at
FROM (""" + ACCEPTED_SQL + """) WHERE len(hashtags) > 0
QUALIFY row_number() OVER (PARTITION BY tweet_id, author_id, created_at
                           ORDER BY log_time DESC, kafka_partition DESC, kafka_offset DESC) = 1
"""

RECENT_TWEETS_SQL = """
SELECT * FROM (""" + WRITE_RECENT_TWEETS_SQL + """)
WHERE written_at > (SELECT max(log_time) FROM tweet_log) - INTERVAL 120 SECOND
  AND written_at <= (SELECT max(log_time) FROM tweet_log)
"""

RECENT_PEAKS_SQL = """
SELECT count(*)::BIGINT AS recent_count, coalesce(max(like_count), 0)::BIGINT AS max_likes,
       coalesce(max(retweet_count), 0)::BIGINT AS max_retweets,
       coalesce(max(reply_count), 0)::BIGINT AS max_replies,
       coalesce(max(quote_count), 0)::BIGINT AS max_quotes
FROM (""" + RECENT_TWEETS_SQL + ")"

LOOKUP_TWEETS_SQL = """
SELECT tweet_id, text, edit_tweet_ids, hashtags, language, retweet_count, reply_count, like_count,
       quote_count, created_at, author_id
FROM tweet_archive WHERE tweet_id IN (SELECT tweet_id FROM (""" + ACCEPTED_SQL + """))
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY kafka_offset, kafka_partition) = 1
"""
