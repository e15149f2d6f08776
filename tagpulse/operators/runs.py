"""Runs of activity split by idle gaps, computed without gathering a key's rows.

Two instants in the same ``gap``-wide time bucket are less than ``gap``
apart, so a run never splits inside a bucket. Mentions are first reduced to
one row per (key, bucket) with partial aggregation; only those rows, whose
number per key is bounded by the time span and not by the data volume, are
ordered per key to find where runs split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.schemas import ENGAGEMENT_MEASURES


def idle_gap_runs(mentions: DataFrame, time_col: str, gap_seconds: int,
                  keys: Sequence[str] = ("hashtag",)) -> DataFrame:
    """One row per (keys, run): run_start, run_end and the summed engagement measures.

    ``mentions`` has those measures per row, for one mention or for many of one instant.

    A new run starts at a key's first mention and whenever the gap to the
    previous mention is strictly more than ``gap_seconds``.
    """
    gap_us = gap_seconds * 1_000_000
    t = F.unix_micros(F.col(time_col))
    buckets = (mentions.withColumn("_bucket", F.floor(t / F.lit(gap_us)))
                       .groupBy(*keys, "_bucket")
                       .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
                            *[F.sum(name).alias(name) for name in ENGAGEMENT_MEASURES]))
    w = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(w)
    starts = F.when(prev_last.isNull()
                    | ((F.unix_micros(F.col("_first")) - F.unix_micros(prev_last)) > gap_us), 1).otherwise(0)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = buckets.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(running))
    return (numbered.groupBy(*keys, "_run")
                    .agg(F.min("_first").alias("run_start"), F.max("_last").alias("run_end"),
                         *[F.sum(name).cast("bigint").alias(name) for name in ENGAGEMENT_MEASURES])
                    .drop("_run"))
