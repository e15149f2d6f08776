"""Batch deduplication of tweets by id: the first copy wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.store import latest


def first_copies(archive: DataFrame) -> DataFrame:
    """One row per tweet_id: the copy with the lowest offset, then partition.

    Later copies are dropped even when their counts are newer.
    """
    return latest(archive, ["tweet_id"], [F.col("kafka_offset").asc(), F.col("kafka_partition").asc()])
