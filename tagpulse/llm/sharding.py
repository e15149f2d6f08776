"""Shards that each hold the corpus mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.common import group_key


def _running_total(counts: DataFrame, by: str, within: list[str]) -> DataFrame:
    """Rows before each bucket ``by``, from one row per bucket."""
    before = Window.partitionBy(*within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))


def interleave(docs: DataFrame, shards: int, source: str = "source", key: str = "doc_id", text: str = "text",
               seed: int = 42, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Deal ``docs`` to ``shards`` shards so that each holds every source in proportion.

    Rows are shuffled within their source by a seeded hash and ranked. The
    r-th of n rows of a source stands at (r - 1/2) / n; sorting all rows by
    this fraction interleaves the sources evenly, and cutting the sorted rows
    into equal runs gives shards whose row counts differ by one at most.

    No task ever sorts a whole source: rows are ranked in hash buckets and then
    in fraction buckets of about ``rows_per_bucket`` rows or fewer, and the
    number of rows before each bucket comes from one small row per bucket.

    Adds ``shard`` (from 0) and ``slot`` (position in the shard, from 0), and
    replaces columns of those names. Nulls in ``source`` form a source of their
    own; null keys and texts are ranked like others. Rows equal in key and text
    may swap places. An empty table gives an empty table.
    """
    total = docs.count()
    buckets = max(64, -(-total // rows_per_bucket))
    rows = (docs.select(F.struct(*[docs[c] for c in docs.columns if c not in ("shard", "slot")]).alias("row"),
                        group_key(docs[source]).alias("stratum"), docs[key].alias("key"),
                        F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[key], docs[text]), 1).alias("draw"))
                .withColumn("bucket", F.shiftright(F.shiftright("draw", 32) * buckets, 31)))

    sizes = rows.groupBy("stratum", "bucket").agg(F.count(F.lit(1)).alias("n"))
    totals = Window.partitionBy("stratum")
    starts = (_running_total(sizes, "bucket", ["stratum"])
              .select("stratum", "bucket", "before", F.sum("n").over(totals).alias("in_stratum")))
    in_bucket = Window.partitionBy("stratum", "bucket").orderBy("draw", "key")
    rank = F.col("before") + F.col("at")
    ranked = (rows.withColumn("at", F.row_number().over(in_bucket)).join(starts, ["stratum", "bucket"])
                  .withColumn("fraction", (2 * rank - 1) / (2 * F.col("in_stratum")))
                  .withColumn("run", F.floor(F.col("fraction") * buckets)))

    runs = _running_total(ranked.groupBy("run").agg(F.count(F.lit(1)).alias("n")), "run", [])
    in_run = Window.partitionBy("run").orderBy("fraction", F.xxhash64("stratum"), "stratum")
    placed = (ranked.drop("before").withColumn("in_run", F.row_number().over(in_run))
                    .join(runs.select("run", "before"), "run"))
    position = F.col("before") + F.col("in_run") - 1
    return (placed.withColumn("position", position.cast("bigint"))
                  .withColumn("shard", F.expr(f"position * {shards} div {max(total, 1)}"))
                  .select("row.*", F.col("shard").cast("int").alias("shard"),
                          F.expr(f"position - (shard * {total} + {shards - 1}) div {shards}").alias("slot")))
