"""Stream sources for the tweet topic."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.schemas import TWEET_LOG


def file_tweet_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files with the tweet-log columns.

    ``path`` is a folder of files or a single file; each new file is picked
    up once.
    """
    reader = spark.readStream.schema(TWEET_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        # a glob naming just this file: the stream source lists folders
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def kafka_tweet_log(spark: SparkSession, bootstrap_servers: str, topic: str,
                    starting_offsets: dict[str, dict[str, int]] | None = None,
                    max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = True) -> DataFrame:
    """Messages of the tweet topic read from Kafka, in tweet-log columns.

    ``starting_offsets`` applies only when the query has no checkpoint yet;
    see :func:`tagpulse.operators.offsets.starting_offsets`. The query fails
    when messages have expired before they were read, unless
    ``fail_on_data_loss`` is off.
    """
    reader = (spark.readStream.format("kafka")
                   .option("kafka.bootstrap.servers", bootstrap_servers)
                   .option("subscribe", topic)
                   .option("startingOffsets", json.dumps(starting_offsets) if starting_offsets else "earliest")
                   .option("failOnDataLoss", fail_on_data_loss))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("log_time"), F.col("value").cast("string").alias("value"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish each row's ``value`` (wire JSON) to a Kafka topic, unkeyed."""
    (messages.select(F.col("value").cast("string").alias("value"))
             .write.format("kafka")
             .option("kafka.bootstrap.servers", bootstrap_servers)
             .option("topic", topic).save())


def stream_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                    trigger: dict | None = None):
    """Continuously publish a stream's ``value`` column to a Kafka topic."""
    writer = (messages.select(F.col("value").cast("string").alias("value"))
                      .writeStream.format("kafka")
                      .option("kafka.bootstrap.servers", bootstrap_servers)
                      .option("topic", topic)
                      .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
