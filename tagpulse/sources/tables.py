"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.schemas import ARCHIVE, TWEET_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Days, hours and calendar parts are defined in UTC, so the session's time
    zone is pinned to UTC before any report is planned.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_archive_path(spark: SparkSession, path: str) -> DataFrame:
    """Scan an archive (a file or a partitioned folder), all columns by name."""
    return spark.read.schema(ARCHIVE).parquet(path)


def archive_tweets(archive: DataFrame) -> DataFrame:
    """The eleven tweet fields of archive rows, read by name."""
    return archive.select(*TWEET_COLUMNS)
