"""Stream positions: where a restarted job picks up the tweet topic."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.trends import next_offsets

#: What reading a missing or damaged archive raises: Spark passes some failures on unchanged.
READ_ERRORS = (PySparkException, Py4JJavaError)
EARLIEST = -2  # how Kafka's starting positions name a partition's first message


def after_offsets(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages at or after their partition's ``next_offset``, and all of partitions without one."""
    return (log.join(offsets, ["topic", "kafka_partition"], "left")
               .where(F.col("next_offset").isNull() | (F.col("kafka_offset") >= F.col("next_offset")))
               .select(*log.columns))


def resume_messages(log: DataFrame, archive: DataFrame | None) -> DataFrame:
    """Messages to process after a stop: those at or after each partition's
    next offset, and all of any partition the archive has never seen."""
    return log if archive is None else after_offsets(log, next_offsets(archive))


def starting_offsets(archive: DataFrame, partitions: dict[str, int]) -> dict[str, dict[str, int]]:
    """Kafka ``startingOffsets`` from the archive: {topic: {partition: offset}}.

    ``partitions`` gives the number of partitions per topic. Kafka wants every
    one of them in the map, so those absent from the archive start at their
    earliest message. The map has one entry per partition.
    """
    out = {topic: {str(i): EARLIEST for i in range(n)} for topic, n in partitions.items()}
    for r in next_offsets(archive).where(F.col("topic").isin(*partitions)).collect():
        out[r["topic"]][str(r["kafka_partition"])] = int(r["next_offset"])
    return out
