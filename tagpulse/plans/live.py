"""The live job's reports, each produced by draining the tweet log through
the streaming queries it needs and reading their stores back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.feed import RECENT_TTL_SECONDS
from tagpulse.schemas import ENGAGEMENT_MEASURES, SENTIMENT_MEASURES
from tagpulse.session import run_folder
from tagpulse.sources.store import latest
from tagpulse.sources.tables import read_table
from tagpulse.streaming.live import LiveJob
from tagpulse.streaming.source import file_tweet_log
from tagpulse.plans.tweet_log import ACCEPTED_SQL

WINDOW_COLUMNS = ["window_start", "window_end", "hashtag"]


def live_job(spark: SparkSession, tables_dir: str, label: str) -> tuple[LiveJob, Callable[[], DataFrame]]:
    """A live job in a fresh folder, and a factory for its tweet-log source."""
    job = LiveJob(spark, run_folder(spark, label), read_table(spark, tables_dir, "watchlist"))
    return job, (lambda: file_tweet_log(spark, f"{tables_dir.rstrip('/')}/tweet_log.parquet"))


def processed(spark: SparkSession, tables_dir: str, label: str) -> LiveJob:
    """A live job that has drained the tweet log, without its archive."""
    job, source = live_job(spark, tables_dir, label)
    job.finish([job.process(source())])
    return job


def process_tweet_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: archive, quarantine, recent tweets, deduplication, running
    totals and sliding windows; returns each watched tag's running engagement."""
    job, source = live_job(spark, tables_dir, "live")
    job.run(source)
    return job.totals().select("hashtag", *ENGAGEMENT_MEASURES)


def running_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mentions per sentiment class per watched tag over the stream."""
    return processed(spark, tables_dir, "running").totals().select("hashtag", *SENTIMENT_MEASURES)


def dedupe_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrivals of each tweet id, forgetting ids idle for an hour."""
    return processed(spark, tables_dir, "dedupe").first_arrivals()


def sliding_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement per watched tag over 30 s windows sliding every 10 s."""
    return processed(spark, tables_dir, "windows").windows().select(*WINDOW_COLUMNS, *ENGAGEMENT_MEASURES)


def sliding_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment classes per watched tag over 30 s windows sliding every 10 s."""
    return processed(spark, tables_dir, "windows").windows().select(*WINDOW_COLUMNS, *SENTIMENT_MEASURES)


def latest_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watched tag's most recent non-empty sliding window."""
    return latest(sliding_engagement(spark, tables_dir), ["hashtag"], [F.col("window_start").desc()])


def expiring_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of engagement per watched tag, restarting after an idle hour."""
    return processed(spark, tables_dir, "runs").runs().select("hashtag", "run_start", "run_end", *ENGAGEMENT_MEASURES)


def restate_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far a lagging partition changes the dashboard: totals per watched tag
    before and after its messages, for each partition of the topic in turn."""
    return processed(spark, tables_dir, "restated").restatements()


def live_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recent-tweets feed as a running job serves it: minutes nobody can see any
    more are dropped, and a reading as of the last message lists only the last ones."""
    job, source = live_job(spark, tables_dir, "feed")
    job.feed_seconds = 5 * RECENT_TTL_SECONDS
    job.finish([job.process(source())])
    as_of = read_table(spark, tables_dir, "tweet_log").agg(F.max("log_time")).first()[0]
    return job.feed.read(as_of or dt.datetime.now())


def tumbling_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per 30 s window of arrival over all accepted messages."""
    job, source = live_job(spark, tables_dir, "words")
    job.finish([job.tumbling_words(source())])
    return job.word_windows()


def frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent words of every hour of arrival, kept by the live job in bounded space."""
    job, source = live_job(spark, tables_dir, "frequent")
    job.finish([job.sketch_words(source())])
    return job.frequent_words()


def with_ingest_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages with the offset range of the micro-batch that read them."""
    job, source = live_job(spark, tables_dir, "metadata")
    job.finish([job.ingest_metadata(source())])
    return job.read("ingest_metadata")


def archive_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every accepted message of the tweet log and read it back."""
    job, source = live_job(spark, tables_dir, "archive")
    job.finish([job.archive(source())])
    return job.read("archive").select(
        "tweet_id", "text", "edit_tweet_ids", "hashtags", "language", "retweet_count", "reply_count",
        "like_count", "quote_count", "created_at", "author_id", "topic", "kafka_partition", "kafka_offset",
        "year", "month", "day_of_month", "hour")


# --- DuckDB reference SQL ----------------------------------------------------------
# Decoding, arrival-order deduplication and the aggregates, stated over the
# whole tweet log at once; the streaming results must not depend on how the
# log was split into micro-batches.

DEDUPE_TWEETS_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, log_time, tweet_id, text, edit_tweet_ids, hashtags,
       language, retweet_count, reply_count, like_count, quote_count, created_at, author_id
FROM (SELECT *, lag(log_time) OVER (PARTITION BY tweet_id
                                    ORDER BY log_time, kafka_partition, kafka_offset) AS prev
      FROM ({ACCEPTED_SQL}))
WHERE prev IS NULL OR epoch_us(log_time) - epoch_us(prev) > 3600000000
"""

_WATCHED_MENTIONS = f"""
SELECT * FROM (SELECT d.*, lower(unnest(d.hashtags)) AS hashtag FROM ({DEDUPE_TWEETS_SQL}) d)
WHERE hashtag IN (SELECT DISTINCT lower(trim(ticker)) FROM watchlist)
"""

PROCESS_TWEET_STREAM_SQL = f"""
SELECT hashtag, count(*)::BIGINT AS total_tweets, sum(like_count)::BIGINT AS total_likes,
       sum(retweet_count)::BIGINT AS total_retweets, sum(reply_count)::BIGINT AS total_replies,
       sum(quote_count)::BIGINT AS total_quotes
FROM ({_WATCHED_MENTIONS}) GROUP BY hashtag
"""


def _sentiment_sql() -> str:
    from tagpulse.plans.sql import SENTIMENT_VALUE
    return SENTIMENT_VALUE


RUNNING_SENTIMENT_SQL = f"""
SELECT hashtag, count(*)::BIGINT AS total_tweets,
       count(*) FILTER (WHERE sv = 1)::BIGINT AS total_positives,
       count(*) FILTER (WHERE sv = -1)::BIGINT AS total_negatives,
       count(*) FILTER (WHERE sv = 0)::BIGINT AS total_neutrals
FROM (SELECT *, {_sentiment_sql()} AS sv FROM ({_WATCHED_MENTIONS})) GROUP BY hashtag
"""

_WINDOWED = f"""
SELECT *, make_timestamptz(((epoch_us(log_time) // 10000000) * 10000000 - k * 10000000)::BIGINT) AS window_start
FROM (SELECT *, {_sentiment_sql()} AS sv, unnest([0, 1, 2]) AS k FROM ({_WATCHED_MENTIONS}))
"""

_WINDOWS = f"""
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, hashtag,
       count(*)::BIGINT AS total_tweets, sum(like_count)::BIGINT AS total_likes,
       sum(retweet_count)::BIGINT AS total_retweets, sum(reply_count)::BIGINT AS total_replies,
       sum(quote_count)::BIGINT AS total_quotes,
       count(*) FILTER (WHERE sv = 1)::BIGINT AS total_positives,
       count(*) FILTER (WHERE sv = -1)::BIGINT AS total_negatives,
       count(*) FILTER (WHERE sv = 0)::BIGINT AS total_neutrals
FROM ({_WINDOWED}) GROUP BY window_start, hashtag
"""

SLIDING_ENGAGEMENT_SQL = f"""
SELECT window_start, window_end, hashtag, total_tweets, total_likes, total_retweets, total_replies,
       total_quotes FROM ({_WINDOWS})
"""

SLIDING_SENTIMENT_SQL = f"""
SELECT window_start, window_end, hashtag, total_tweets, total_positives, total_negatives, total_neutrals
FROM ({_WINDOWS})
"""

LATEST_WINDOWS_SQL = f"""
SELECT * FROM ({SLIDING_ENGAGEMENT_SQL})
QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY window_start DESC) = 1
"""

EXPIRING_TOTALS_SQL = f"""
WITH m AS (SELECT *, lag(log_time) OVER (PARTITION BY hashtag
                                         ORDER BY log_time, kafka_partition, kafka_offset) AS prev
           FROM ({_WATCHED_MENTIONS})),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(log_time) - epoch_us(prev) > 3600000000
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY hashtag ORDER BY log_time, kafka_partition, kafka_offset
                        ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT hashtag, min(log_time) AS run_start, max(log_time) AS run_end, count(*)::BIGINT AS total_tweets,
       sum(like_count)::BIGINT AS total_likes, sum(retweet_count)::BIGINT AS total_retweets,
       sum(reply_count)::BIGINT AS total_replies, sum(quote_count)::BIGINT AS total_quotes
FROM r GROUP BY hashtag, run
"""

_COUNTED = """SELECT late_topic, late_partition, topic, kafka_partition, kafka_offset, like_count, retweet_count, reply_count,
       quote_count, lower(unnest(hashtags)) AS hashtag
FROM (SELECT *, lag(log_time) OVER (PARTITION BY late_topic, late_partition, tweet_id
                                    ORDER BY log_time, kafka_partition, kafka_offset) AS prev
      FROM p JOIN a ON {0})
WHERE prev IS NULL OR epoch_us(log_time) - epoch_us(prev) > 3600000000"""
_RESTATED = ("tweets", "likes", "retweets", "replies", "quotes")
_SUMMED = "count(*)::BIGINT AS {0}_tweets, " + ", ".join(
    f"sum({count}_count)::BIGINT AS {{0}}_{name}" for count, name in zip(("like", "retweet", "reply", "quote"), _RESTATED[1:]))
#: Deduplicates the log once per partition without it, and once with it.
RESTATE_TOTALS_SQL = f"""
WITH a AS MATERIALIZED ({ACCEPTED_SQL}),
p AS (SELECT DISTINCT topic AS late_topic, kafka_partition AS late_partition FROM tweet_log),
w AS (SELECT DISTINCT lower(trim(ticker)) AS hashtag FROM watchlist),
b AS (SELECT * FROM ({_COUNTED.format("topic <> late_topic OR kafka_partition <> late_partition")}) SEMI JOIN w USING (hashtag)),
c AS (SELECT * FROM ({_COUNTED.format("true")}) SEMI JOIN w USING (hashtag)),
k AS (SELECT late_topic, late_partition, hashtag, {_SUMMED.format("before")}, count(*) FILTER (
             (late_topic, late_partition, topic, kafka_partition, kafka_offset) NOT IN (
                 SELECT (late_topic, late_partition, topic, kafka_partition, kafka_offset) FROM c))::BIGINT AS withdrawn_tweets
      FROM b GROUP BY ALL),
l AS (SELECT late_topic, late_partition, hashtag, {_SUMMED.format("after")}, count(*) FILTER (
             (late_topic, late_partition, topic, kafka_partition, kafka_offset) NOT IN (
                 SELECT (late_topic, late_partition, topic, kafka_partition, kafka_offset) FROM b))::BIGINT AS added_tweets
      FROM c GROUP BY ALL)
SELECT late_topic AS topic, late_partition AS kafka_partition, hashtag,
       {", ".join(f"coalesce({side}_{name}, 0) AS {side}_{name}" for side in ("before", "after") for name in _RESTATED)},
       coalesce(withdrawn_tweets, 0) AS withdrawn_tweets, coalesce(added_tweets, 0) AS added_tweets
FROM k FULL JOIN l USING (late_topic, late_partition, hashtag)
"""

TUMBLING_WORD_COUNTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, word, count(*)::BIGINT AS count
FROM (SELECT make_timestamptz(((epoch_us(log_time) // 30000000) * 30000000)::BIGINT) AS window_start,
             unnest(string_split(rtrim(text, ' '), ' ')) AS word
      FROM ({ACCEPTED_SQL}) WHERE text IS NOT NULL)
GROUP BY window_start, word
"""

#: Exact counts, which the sketches give while an hour has fewer words than they remember.
FREQUENT_WORDS_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word)::INTEGER AS position, word, count(*)::BIGINT AS count
FROM (SELECT make_timestamptz(((epoch_us(log_time) // 3600000000) * 3600000000)::BIGINT) AS window_start,
             unnest(string_split(rtrim(text, ' '), ' ')) AS word
      FROM ({ACCEPTED_SQL}) WHERE text IS NOT NULL)
GROUP BY window_start, word
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word) <= 100
"""

ARCHIVE_TWEETS_SQL = f"""
SELECT tweet_id, text, edit_tweet_ids, hashtags, language, retweet_count, reply_count, like_count,
       quote_count, created_at, author_id, topic, kafka_partition, kafka_offset,
       year(created_at AT TIME ZONE 'UTC')::INTEGER AS year,
       upper(monthname(created_at AT TIME ZONE 'UTC')) AS month,
       day(created_at AT TIME ZONE 'UTC')::INTEGER AS day_of_month,
       hour(created_at AT TIME ZONE 'UTC')::INTEGER AS hour
FROM ({ACCEPTED_SQL})
"""
