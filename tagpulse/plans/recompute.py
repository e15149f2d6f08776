"""Batch recomputation of the per-tag totals from the archive.

The job reads the whole archive, keeps each tweet's first copy (unless told
not to), scores every tweet once and computes engagement and sentiment in a
single aggregate. It writes the all-time totals stamped with the run date and
the daily totals keyed by the UTC day of creation; each table is written by
replacing its run-date or day partitions, so running the job again leaves
one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.calendar import day_text
from tagpulse.functions.lexicon import sentiment_value
from tagpulse.operators import dedupe, mentions, snapshots, trends
from tagpulse.plans.sql import ENGAGEMENT_SUMS, FIRST_COPIES, SENTIMENT_VALUE, WATCHED
from tagpulse.schemas import ENGAGEMENT_MEASURES, SENTIMENT_MEASURES
from tagpulse.session import run_folder
from tagpulse.sources.tables import read_table

ARCHIVE_NEEDS = ["tweet_id", "hashtags", "like_count", "retweet_count", "reply_count", "quote_count",
                 "kafka_offset", "kafka_partition"]


def scored_mentions(archive: DataFrame, watchlist: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Watched mentions of (first copies of) archived tweets with their
    sentiment and UTC creation day.

    Each row is scored and dated before deduplication, so the shuffle that
    picks first copies carries two small columns instead of the text.
    """
    rows = archive.select(*ARCHIVE_NEEDS, sentiment_value("text").alias("sentiment_value"),
                          day_text("created_at").alias("day"))
    if deduplicate:
        rows = dedupe.first_copies(rows)
    return mentions.watched_mentions(rows, watchlist, "day", "sentiment_value",
                                     "like_count", "retweet_count", "reply_count", "quote_count")


BATCH_ENGAGEMENT = ("hashtag STRING, total_tweets BIGINT, total_likes BIGINT, total_retweets BIGINT, "
                    "total_replies BIGINT, total_quotes BIGINT, timestamp TIMESTAMP, record_date STRING")
BATCH_SENTIMENT = ("hashtag STRING, total_tweets BIGINT, total_positives BIGINT, total_negatives BIGINT, "
                   "total_neutrals BIGINT, timestamp TIMESTAMP, record_date STRING")


def _write(table: DataFrame, path: str, partition: str) -> None:
    (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy(partition).parquet(path))


def recompute(spark: SparkSession, archive: DataFrame, watchlist: DataFrame, out_dir: str,
              run_time: dt.datetime | None = None, deduplicate: bool = True) -> DataFrame:
    """Write the four batch tables below ``out_dir`` and return the totals.

    Rows are stamped with ``run_time`` (now by default): a rerun for the same
    time leaves the tables unchanged.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    run_date, stamp = run_time.date(), F.lit(run_time)
    # One pass over the archive: daily totals are small (tags x days), and the
    # all-time totals are their sums, so only the daily rows are kept in memory.
    daily = trends.combined_totals(scored_mentions(archive, watchlist, deduplicate), ["day", "hashtag"]).cache()
    try:
        stamped = snapshots.stamp(daily, stamp, F.col("day")).drop("day")
        _write(stamped.select("hashtag", *ENGAGEMENT_MEASURES, "timestamp", "record_date"),
               f"{out_dir}/total_tweets_windows_batch", "record_date")
        _write(stamped.select("hashtag", *SENTIMENT_MEASURES, "timestamp", "record_date"),
               f"{out_dir}/total_sentiment_windows_batch", "record_date")
        measures = [*ENGAGEMENT_MEASURES, *SENTIMENT_MEASURES[1:]]
        totals = snapshots.stamp(
            daily.groupBy("hashtag").agg(*[F.sum(c).cast("bigint").alias(c) for c in measures]),
            stamp, F.lit(run_date.isoformat()))
        _write(totals.select("hashtag", *ENGAGEMENT_MEASURES, "timestamp", "record_date"),
               f"{out_dir}/total_tweets_batch", "record_date")
        _write(totals.select("hashtag", *SENTIMENT_MEASURES, "timestamp", "record_date"),
               f"{out_dir}/total_sentiment_batch", "record_date")
    finally:
        daily.unpersist()
    day = F.col("record_date") == run_date.isoformat()
    # declared schemas: a run without watched mentions writes no files
    eng = spark.read.schema(BATCH_ENGAGEMENT).parquet(f"{out_dir}/total_tweets_batch").where(day)
    sen = spark.read.schema(BATCH_SENTIMENT).parquet(f"{out_dir}/total_sentiment_batch").where(day)
    return (eng.select("hashtag", *ENGAGEMENT_MEASURES)
               .join(sen.select("hashtag", *SENTIMENT_MEASURES[1:]), "hashtag"))


def recompute_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: recompute per-tag engagement and sentiment from the first
    copies of archived tweets and write the batch snapshot tables."""
    return recompute(spark, read_table(spark, tables_dir, "tweet_archive"),
                     read_table(spark, tables_dir, "watchlist"), run_folder(spark, "batch-totals"))


RECOMPUTE_FROM_ARCHIVE_SQL = f"""
WITH f AS ({FIRST_COPIES}),
m AS (SELECT lower(unnest(hashtags)) AS hashtag, like_count, retweet_count, reply_count, quote_count,
             {SENTIMENT_VALUE} AS sv FROM f)
SELECT hashtag, {ENGAGEMENT_SUMS},
       count(*) FILTER (WHERE sv = 1)::BIGINT AS total_positives,
       count(*) FILTER (WHERE sv = -1)::BIGINT AS total_negatives,
       count(*) FILTER (WHERE sv = 0)::BIGINT AS total_neutrals
FROM m WHERE hashtag IN ({WATCHED}) GROUP BY hashtag
"""
