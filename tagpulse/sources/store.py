"""Keyed tables on plain Parquet with last-write-wins upserts.

Each write lands in its own ``batch_id=`` folder and replaces that folder if
the same batch is written again, so a replayed micro-batch is harmless.
Readers resolve the newest row per key; compaction writes only those rows to
a new location and never touches the folder it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def upsert(rows: DataFrame, path: str, batch_id: int, partitions: Sequence[str] = ()) -> None:
    """Write ``rows`` as version ``batch_id`` of the store at ``path``, below folders of ``partitions``."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions, "batch_id").parquet(path))


def read_store(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All versions of every row in the store."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest(rows: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``newest_first`` order.

    Spark plans the ``row_number() = 1`` filter as a per-partition group
    limit before the shuffle, so only candidate rows cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def compact(resolved: DataFrame, source_path: str, target_path: str) -> None:
    """Write resolved rows to a new location; an existing target is refused."""
    if target_path.rstrip("/") == source_path.rstrip("/"):
        raise ValueError("compaction must write to a new location, not the one it reads")
    resolved.write.mode("errorifexists").parquet(target_path)
