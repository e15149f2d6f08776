"""First arrivals of each tweet id, in whatever order messages are read.

A copy passes when the previous copy of the same id, in arrival order
(log_time, partition, offset), arrived more than ``idle_seconds`` earlier, or
there is none. Dropped copies count as previous copies, so a steady trickle of
resends keeps an id remembered.

A lagging partition can deliver a copy that belongs before one already counted.
Then the later copy may have to be taken back. So a micro-batch gives changes:
+1 for a copy that passes, -1 for one that no longer does. Summed, they are the
same however the log was split and ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDLE_SECONDS = 3600
ARRIVAL_ORDER = ("log_time", "kafka_partition", "kafka_offset")


def _passes(previous: Column, idle_seconds: int) -> Column:
    """Whether a copy counts, given when the copy before it arrived."""
    return previous.isNull() | (F.unix_micros("log_time") - F.unix_micros(previous) > idle_seconds * 1_000_000)


def arrival_changes(new: DataFrame, remembered: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """The copies whose standing changes when ``new`` messages join the ``remembered`` ones,
    with ``change`` 1 or -1. Both have the same columns.

    Of earlier messages only those that arrived within ``idle_seconds`` of some
    new message matter, before or after; others may be left out.
    """
    seen = remembered.join(new.select("tweet_id").distinct(), "tweet_id", "left_semi")
    rows = seen.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    order = Window.partitionBy("tweet_id").orderBy(*ARRIVAL_ORDER)
    known = F.last(F.when(~F.col("is_new"), F.col("log_time")), ignorenulls=True)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("previous", F.lag("log_time").over(order)).withColumn("known", known.over(before))
                .withColumn("change", _passes(F.col("previous"), idle_seconds).cast("int")
                            - (~F.col("is_new") & _passes(F.col("known"), idle_seconds)).cast("int"))
                .where("change <> 0").drop("is_new", "previous", "known"))


def changes_by_late_partition(messages: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """The copies whose standing would change if one partition were read after all others.

    ``late`` (topic and partition) names the lagging partition, ``change`` is 1 for
    a copy that it adds and -1 for one that it makes the job take back. One pass
    serves all partitions: a copy can only be added by its own, and only be taken
    back by the one that holds the copy before it.
    """
    order = Window.partitionBy("tweet_id").orderBy(*ARRIVAL_ORDER)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (messages.withColumn("own", F.struct("topic", "kafka_partition"))
                    .withColumn("previous", F.lag("log_time").over(order)).withColumn("before", F.lag("own").over(order)))
    # when the last copy from another partition than the row's own arrived
    elsewhere = F.last(F.when(F.col("before") != F.col("own"), F.col("previous")), ignorenulls=True)
    rows = rows.withColumn("elsewhere", elsewhere.over(so_far)).withColumn("without", F.lag("elsewhere").over(order))
    counts = _passes(F.col("previous"), idle_seconds)
    taken_back = ~counts & (F.col("before") != F.col("own")) & _passes(F.col("without"), idle_seconds)
    return (rows.withColumn("change", F.when(counts, 1).when(taken_back, -1)).where("change IS NOT NULL")
                .withColumn("late", F.when(F.col("change") == 1, F.col("own")).otherwise(F.col("before")))
                .drop("own", "previous", "before", "elsewhere", "without"))
