"""Numbering rows in a total order without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order.

    Rows are range-partitioned on the order and sorted within each range;
    only the per-range row counts (one row per range) are brought together
    to turn local row numbers into global positions. The ranged rows are
    checkpointed to the shared checkpoint folder first: range bounds come
    from sampling, so both uses must read the same materialised ranges, and
    the checkpoint also cuts the lineage a lost executor would replay.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_rid", F.monotonically_increasing_id())
                .withColumn("_range", F.shiftright("_rid", _LOCAL_BITS))
                .checkpoint(eager=True))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # one row per range: the broadcast side is bounded by the partition count
    return (ranged.join(F.broadcast(offsets), "_range")
                  .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
                  .drop("_rid", "_range", "_offset"))
