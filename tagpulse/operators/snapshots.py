"""Versioned snapshot tables and the dashboard reports over them.

A snapshot row holds a tag's running totals as written at ``timestamp`` by
micro-batch ``batch_id``. The newest write per (hashtag, record_date) is the
current value of that date; a tag's current row is its newest write over all
dates. Totals are cumulative, so snapshots are never added across dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.sources.store import latest

def newest_first() -> list[F.Column]:
    """Write order, newest first: timestamp, then batch id."""
    return [F.col("timestamp").desc(), F.col("batch_id").desc()]


def stamp(totals: DataFrame, written_at: F.Column | None = None, record_date: F.Column | None = None) -> DataFrame:
    """Add the write time (``timestamp``) and its UTC day (``record_date``)
    to rows of totals about to be written as snapshots."""
    written_at = F.current_timestamp() if written_at is None else written_at
    stamped = totals.withColumn("timestamp", written_at)
    day = F.date_format("timestamp", "yyyy-MM-dd") if record_date is None else record_date
    return stamped.withColumn("record_date", day)


def resolve(store: DataFrame) -> DataFrame:
    """Last write wins per (hashtag, record_date); exact repeats count once."""
    return latest(store, ["hashtag", "record_date"], newest_first())


def current_per_tag(store: DataFrame) -> DataFrame:
    """Each tag's newest write over all record dates."""
    return latest(store, ["hashtag"], newest_first())


def leaderboard(current: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Current rows numbered by mentions descending, ties by hashtag.

    The input holds one row per tag and tags are the watched tickers, so the
    final numbering is a single small sort.
    """
    w = Window.orderBy(F.col("total_tweets").desc(), F.col("hashtag").asc())
    return current.select(F.row_number().over(w).cast("bigint").alias("position"),
                          "hashtag", *measures, "record_date")


def top(board: DataFrame, k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` positions of a leaderboard."""
    return board.where(F.col("position") <= k).select("position", *columns)


def leaders(current: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per measure: its largest current value, the tag holding it (ties go to
    the smallest hashtag) and the number of current rows."""
    long = current.unpivot(["hashtag"], list(measures), "metric", "value")
    best = F.min(F.struct((-F.col("value")).alias("neg"), F.col("hashtag").alias("hashtag")))
    return (long.groupBy("metric")
                .agg(F.max("value").cast("bigint").alias("max_value"),
                     best["hashtag"].alias("hashtag"),
                     F.count(F.lit(1)).alias("tag_count")))


def percent(part: str, total: F.Column) -> F.Column:
    """100 * part / total rounded to two decimals, halves up; null when total is 0."""
    return F.when(total != 0, F.round(F.lit(100.0) * F.col(part) / total, 2))


def share_of_total(current: DataFrame) -> DataFrame:
    """Each tag's class counts as percentages of their sum."""
    s = F.col("total_positives") + F.col("total_negatives") + F.col("total_neutrals")
    return current.select("hashtag",
                          percent("total_positives", s).alias("positive_pct"),
                          percent("total_negatives", s).alias("negative_pct"),
                          percent("total_neutrals", s).alias("neutral_pct"))


def breakdown(current: DataFrame) -> DataFrame:
    """(label, count) rows of each tag's positive, negative and neutral counts."""
    return current.select(
        "hashtag", "record_date",
        F.explode(F.array(
            F.struct(F.lit("positive").alias("label"), F.col("total_positives").alias("count")),
            F.struct(F.lit("negative").alias("label"), F.col("total_negatives").alias("count")),
            F.struct(F.lit("neutral").alias("label"), F.col("total_neutrals").alias("count")),
        )).alias("_b")).select("hashtag", "record_date", "_b.label", "_b.count")


def top_per_date(resolved: DataFrame, k: int) -> DataFrame:
    """Per record date, the ``k`` most mentioned tags, ties by hashtag."""
    w = Window.partitionBy("record_date").orderBy(F.col("total_tweets").desc(), F.col("hashtag").asc())
    return (resolved.withColumn("position", F.row_number().over(w))
                    .where(F.col("position") <= k)
                    .select("record_date", F.col("position").cast("int"), "hashtag", "total_tweets"))
