"""The partitioned tweet archive.

Every decoded message is appended, before deduplication, with its origin on
the topic and the UTC calendar parts of ``created_at``. Folders are
``topic=/kafka_partition=/year=/month=/day_of_month=/hour=``, so a time range
prunes to the folders it can touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.calendar import calendar_parts
from tagpulse.schemas import ARCHIVE_PARTITIONS, ORIGIN_COLUMNS, TWEET_COLUMNS
from tagpulse.sources.tables import read_archive_path

ARCHIVE_COLUMNS = [*TWEET_COLUMNS, *ORIGIN_COLUMNS, "year", "month", "day_of_month", "hour"]


def archive_rows(decoded: DataFrame) -> DataFrame:
    """Accepted messages in archive form: tweet, origin and calendar parts."""
    return (decoded.where(F.col("reject_reason").isNull())
                   .withColumns(calendar_parts("created_at"))
                   .select(*ARCHIVE_COLUMNS))


def write_archive(rows: DataFrame, path: str) -> None:
    """Append archive rows to ``path``, partitioned by origin and hour."""
    (rows.repartition(*ARCHIVE_PARTITIONS)
         .write.mode("append").partitionBy(*ARCHIVE_PARTITIONS).parquet(path))


def utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def calendar_predicate(start: dt.datetime, end: dt.datetime) -> Column:
    """A predicate on the archive's calendar columns that keeps every folder
    whose day can hold an instant in ``[start, end)``.

    It names each (year, month) once with its list of days, so it stays short
    for long ranges and prunes partitions (or Parquet row groups) before any
    row is read. The exact time filter is still applied on ``created_at``.
    """
    start, end = utc(start), utc(end)
    if end <= start:
        return F.lit(False)
    days: dict[tuple[int, str], list[int]] = {}
    day = start.date()
    last = (end - dt.timedelta(microseconds=1)).date()
    while day <= last:
        days.setdefault((day.year, day.strftime("%B").upper()), []).append(day.day)
        day += dt.timedelta(days=1)
    pred = F.lit(False)
    for (year, month), dom in days.items():
        pred = pred | ((F.col("year") == year) & (F.col("month") == month)
                       & F.col("day_of_month").isin(*dom))
    return pred


def compact_archive(spark, source_path: str, target_path: str) -> None:
    """Rewrite an archive into a new location with one file per folder.

    A streaming archive gains a small file per hour folder and micro-batch;
    compaction gathers each folder's rows into one task. The source is only
    read, and an existing target is refused.
    """
    if target_path.rstrip("/") == source_path.rstrip("/"):
        raise ValueError("compaction must write to a new location, not the one it reads")
    rows = read_archive_path(spark, source_path).select(*ARCHIVE_COLUMNS)
    (rows.repartition(*ARCHIVE_PARTITIONS)
         .write.mode("errorifexists").partitionBy(*ARCHIVE_PARTITIONS).parquet(target_path))
