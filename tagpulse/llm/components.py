"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import staged


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    ``links`` has columns ``a`` and ``b``. Large-star and small-star steps
    alternate: the first hangs a node's larger neighbours on its smallest one,
    the second its smaller neighbours and itself. Both are an aggregate and a
    join over one row per link, so no node's neighbours meet in one value, and
    the number of rounds grows with the logarithm of the longest chain. Every
    round is written to the checkpoint folder. Self-links are ignored.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        both = _both_ways(links)
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .where("a <> b").distinct())
        large = staged(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(lowest.select("a", F.col("low").alias("b"))).distinct())
        links = staged(small, "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
