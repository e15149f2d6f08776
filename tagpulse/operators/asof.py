"""Joining rows with the record that was valid at their time, or that came next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def with_nearest(rows: DataFrame, records: DataFrame, key: str, time: str, record_time: str, value: str, name: str,
                 after: bool = False) -> DataFrame:
    """Add ``name``: the ``value`` of the last record of the same ``key`` at or before ``time``.

    With ``after``, of the first record at or after it. Rows without one are
    left out. Every record is valid for a span of time and is copied to each day
    of it, so rows meet the records of their key and day. A key with many rows is
    spread over its days, and no task sorts all rows of a key.
    """
    at = F.unix_micros(F.col(time))
    least, most = rows.agg(F.min(at), F.max(at)).first()
    order = Window.partitionBy("_key").orderBy("_at")
    spans = records.select(F.col(key).alias("_key"), F.unix_micros(F.col(record_time)).alias("_at"), F.col(value).alias(name))
    if after:
        low, high = F.coalesce(F.lag("_at").over(order) + 1, F.lit(least)), F.col("_at")
    else:
        low, high = F.col("_at"), F.coalesce(F.lead("_at").over(order) - 1, F.lit(most))
    spans = spans.withColumns({"_low": low, "_high": high})
    inside = spans.select("_key", name, F.greatest("_low", F.lit(least)).alias("_low"), F.least("_high", F.lit(most)).alias("_high"))
    dealt = inside.where("_low <= _high").withColumn("_day", F.explode(F.sequence(F.floor(F.col("_low") / DAY), F.floor(F.col("_high") / DAY))))
    placed = rows.withColumns({"_time": at, "_on": F.floor(at / DAY)})
    near = (F.col(key) == F.col("_key")) & (F.col("_on") == F.col("_day")) & F.col("_time").between(F.col("_low"), F.col("_high"))
    return placed.join(dealt, near).drop("_key", "_low", "_high", "_day", "_time", "_on")
