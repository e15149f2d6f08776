"""Upkeep of the stores that the running jobs append to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.plans import dashboard, tweet_log
from tagpulse.plans.dashboard import LATEST_ENGAGEMENT_SNAPSHOTS_SQL, LATEST_SENTIMENT_SNAPSHOTS_SQL
from tagpulse.plans.tweet_log import RECENT_TWEETS_SQL, WRITE_RECENT_TWEETS_SQL
from tagpulse.schemas import ARCHIVE_PARTITIONS, ORIGIN_COLUMNS
from tagpulse.session import run_folder
from tagpulse.sources.tables import read_table


def compact_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every store without rows that no reader needs, and count what that saves.

    Dropped are expired recent tweets, superseded snapshots and replayed archive
    rows. The compacted stores go to a new folder, so a run that stops midway
    leaves the stores in use as they were.
    """
    folder = run_folder(spark, "compacted")
    archive = read_table(spark, tables_dir, "tweet_archive")
    stores = {
        "engagement_snapshots": (read_table(spark, tables_dir, "engagement_snapshots"),
                                 dashboard.latest_engagement_snapshots(spark, tables_dir)),
        "sentiment_snapshots": (read_table(spark, tables_dir, "sentiment_snapshots"),
                                dashboard.latest_sentiment_snapshots(spark, tables_dir)),
        "tweet_archive": (archive, archive.dropDuplicates(ORIGIN_COLUMNS)),
        "recent_tweets": (tweet_log.write_recent_tweets(spark, tables_dir), tweet_log.recent_tweets(spark, tables_dir)),
    }
    counts = []
    for name, (before, after) in stores.items():
        writer = after.repartition(*ARCHIVE_PARTITIONS).write.partitionBy(*ARCHIVE_PARTITIONS) if name == "tweet_archive" else after.write
        writer.parquet(f"{folder}/{name}")
        counts.append((name, before.count(), spark.read.schema(after.schema).parquet(f"{folder}/{name}").count()))
    return spark.createDataFrame(counts, "store STRING, rows_before BIGINT, rows_after BIGINT")


COMPACT_STORES_SQL = f"""
SELECT 'engagement_snapshots' AS store, (SELECT count(*) FROM engagement_snapshots)::BIGINT AS rows_before,
       (SELECT count(*) FROM ({LATEST_ENGAGEMENT_SNAPSHOTS_SQL}))::BIGINT AS rows_after
UNION ALL SELECT 'sentiment_snapshots', (SELECT count(*) FROM sentiment_snapshots),
       (SELECT count(*) FROM ({LATEST_SENTIMENT_SNAPSHOTS_SQL}))
UNION ALL SELECT 'tweet_archive', (SELECT count(*) FROM tweet_archive),
       (SELECT count(*) FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM tweet_archive))
UNION ALL SELECT 'recent_tweets', (SELECT count(*) FROM ({WRITE_RECENT_TWEETS_SQL})),
       (SELECT count(*) FROM ({RECENT_TWEETS_SQL}))
"""
