"""The producer as a stream: raw lines landed by the post-stream client are
flattened into tweets and published to the tweet topic continuously.

Rejected lines go to their own exactly-once file sink with a reason; blank
keep-alive lines are skipped. Without a broker the topic is a folder of
JSON-lines files, one wire message per line.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.sources import raw
from tagpulse.sources.wire import encode_message
from tagpulse.streaming.source import stream_to_kafka


@dataclass
class ProducerJob:
    """Streaming queries that publish flat tweets from landed raw lines."""

    spark: SparkSession
    folder: str
    trigger: dict = field(default_factory=lambda: {"availableNow": True})

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def _start(self, writer, name: str) -> StreamingQuery:
        return (writer.option("checkpointLocation", self.path(f"_checkpoints/{name}"))
                      .trigger(**self.trigger).start())

    def flat(self, landing: str) -> DataFrame:
        return raw.flatten(raw.parse_lines(raw.stream_landed_lines(self.spark, landing)))

    def rejects(self, landing: str) -> StreamingQuery:
        bad = self.flat(landing).where(F.col("reject_reason").isNotNull() & (F.col("reject_reason") != raw.BLANK))
        writer = (bad.select("source_file", "received_at", "line", "reject_reason").writeStream
                     .format("parquet").option("path", self.path("rejects")))
        return self._start(writer, "rejects")

    def publish(self, landing: str, kafka: tuple[str, str] | None = None) -> StreamingQuery:
        """Publish each usable line as wire JSON: to Kafka when ``kafka`` is
        (bootstrap servers, topic), else to the ``topic`` folder."""
        good = self.flat(landing).where(F.col("reject_reason").isNull())
        messages = good.select(encode_message(good).alias("value"))
        if kafka:
            return stream_to_kafka(messages, kafka[0], kafka[1], self.path("_checkpoints/topic"), self.trigger)
        writer = messages.writeStream.format("text").option("path", self.path("topic"))
        return self._start(writer, "topic")

    def run(self, landing: str, kafka: tuple[str, str] | None = None) -> list[StreamingQuery]:
        queries = [self.rejects(landing), self.publish(landing, kafka)]
        if "availableNow" in self.trigger:
            for q in queries:
                q.awaitTermination()
                if q.exception() is not None:
                    raise q.exception()
        return queries
