"""The live job: tweet-topic messages to archive, feed, first arrivals and totals.

Two streaming queries read the topic. ``archive`` appends every accepted message
to the partitioned archive; ``process`` does everything else, decoding each
micro-batch once. Its stores get one ``batch_id=`` folder per micro-batch, which
a replay replaces, and hold partial sums that readers add up. Nothing is dropped
for being late, and no result depends on how the log was split or ordered.

All output lives below one job folder; checkpoints sit in
``<folder>/_checkpoints/<query>``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.functions.calendar import calendar_parts
from tagpulse.functions.lexicon import sentiment_value
from tagpulse.operators import mentions, snapshots
from tagpulse.operators.feed import recent_rows
from tagpulse.operators.offsets import READ_ERRORS, after_offsets
from tagpulse.operators.runs import idle_gap_runs
from tagpulse.operators.sketches import frequent_words, word_sketches
from tagpulse.operators.trends import ENGAGEMENT_SUMS, next_offsets
from tagpulse.operators.words import tokens
from tagpulse.schemas import (ARCHIVE, ARCHIVE_PARTITIONS, ENGAGEMENT_MEASURES, ENGAGEMENT_SNAPSHOT, ORIGIN_COLUMNS,
                              RECENT_STORE, REJECTS, SENTIMENT_MEASURES, SENTIMENT_SNAPSHOT, TWEET, TWEET_COLUMNS)
from tagpulse.sources import store
from tagpulse.sources.archive import archive_rows
from tagpulse.sources.wire import accepted, decode_messages, rejected
from tagpulse.streaming.dedupe import IDLE_SECONDS, arrival_changes, changes_by_late_partition
from tagpulse.streaming.feed import FEED_SCHEMA, MinuteFeed
from tagpulse.streaming.runs import ENDED_RUNS, ended_runs

ORIGIN = "topic STRING, kafka_partition INT, kafka_offset BIGINT"
ARRIVAL_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "log_time", *TWEET_COLUMNS]
ARRIVAL_SCHEMA = f"{ORIGIN}, log_time TIMESTAMP, {TWEET}"
COUNTS = list(ENGAGEMENT_SUMS.values())
MEASURES = [*ENGAGEMENT_MEASURES, *SENTIMENT_MEASURES[1:]]
SUMS = ", ".join(f"{name} BIGINT" for name in MEASURES)
#: What deduplication and the totals need of every accepted message.
MEMORY = ["topic", "kafka_partition", "kafka_offset", "log_time", "tweet_id", "hashtags", *COUNTS, "sentiment_value"]
MEMORY_SCHEMA = (f"{ORIGIN}, log_time TIMESTAMP, tweet_id STRING, hashtags ARRAY<STRING>, "
                 + ", ".join(f"{c} BIGINT" for c in COUNTS) + ", sentiment_value INT, log_hour BIGINT, batch_id BIGINT")
STORE_SCHEMAS = {
    "archive": ARCHIVE, "rejects": REJECTS, "recent_tweets": RECENT_STORE, "feed": FEED_SCHEMA, "messages": MEMORY_SCHEMA,
    "arrivals": ARRIVAL_SCHEMA, "retractions": ORIGIN, "engagement_snapshots": ENGAGEMENT_SNAPSHOT,
    "sentiment_snapshots": SENTIMENT_SNAPSHOT, "totals": f"hashtag STRING, {SUMS}, batch_id BIGINT",
    "mention_sums": f"hashtag STRING, log_time TIMESTAMP, {SUMS}, batch_id BIGINT",
    "pane_sums": f"pane_start TIMESTAMP, hashtag STRING, {SUMS}, batch_id BIGINT",
    "word_sums": "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT, batch_id BIGINT",
    "word_sketches": ("window_start TIMESTAMP, window_end TIMESTAMP, words STRUCT<sketch: BINARY, maxItemsTracked: INT, "
                      "itemDataType: STRING, itemDataTypeDDL: STRING>, batch_id BIGINT"),
    "ended_runs": ENDED_RUNS,
    "ingest_metadata": (f"{ARRIVAL_SCHEMA}, reject_reason STRING, from_offset BIGINT, until_offset BIGINT, "
                        "year INT, month STRING, day_of_month INT, hour INT, batch_id BIGINT"),
}
#: Folders above ``batch_id=`` in a store.
STORE_PARTITIONS = {"messages": ["log_hour"], "feed": ["minute"]}
#: Stores of partial sums, and what they are summed by.
SUM_KEYS = {"mention_sums": ("hashtag", "log_time"), "pane_sums": ("pane_start", "hashtag")}
OFFSETS = "topic STRING, kafka_partition INT, next_offset BIGINT"


def _added(rows: DataFrame, *keys: str, keep: str = "false", **others: Column) -> DataFrame:
    """Partial sums added up per key, and ``others`` by name. Keys without tweets go unless ``keep`` holds: they were
    taken back if all parts are here; among some parts, they may still change the other sums."""
    return (rows.groupBy(*keys).agg(*[F.sum(name).cast("bigint").alias(name) for name in MEASURES],
                                    *[column.alias(name) for name, column in others.items()])
                .where(f"total_tweets <> 0 or {keep}"))


@dataclass
class LiveJob:
    """Streaming queries of the live job, all writing below ``folder``.

    ``trigger`` is passed to every query: ``{"processingTime": "5 seconds"}``
    for a running service, ``{"availableNow": True}`` to drain what is there.
    Sliding windows are put together from panes, so ``pane`` must divide both
    ``window`` and ``slide``. With ``feed_seconds``, tagged tweets go to ``feed``,
    which drops them after that time; without it, ``recent_tweets`` keeps them all.
    """

    spark: SparkSession
    folder: str
    watchlist: DataFrame
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    idle_seconds: int = IDLE_SECONDS
    window: str = "30 seconds"
    slide: str = "10 seconds"
    pane: str = "10 seconds"
    tumble: str = "30 seconds"
    archive_files_per_hour: int = 1
    message_files_per_hour: int = 2
    merge_batches: int = 30
    feed_seconds: int | None = None

    # --- locations -------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")

    @cached_property
    def feed(self) -> MinuteFeed:
        return MinuteFeed(self.spark, self.path("feed"), *([] if self.feed_seconds is None else [self.feed_seconds]))

    def _matches(self, pattern: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return [found.getPath().toString() for found in files or ()]

    def _found(self, pattern: str) -> bool:
        return len(self._matches(pattern)) > 0

    # --- plumbing ----------------------------------------------------------------
    def _start(self, writer, name: str) -> StreamingQuery:
        return (writer.queryName(f"{name}-{abs(hash(self.folder)) % 10**8}")
                      .option("checkpointLocation", self.checkpoint(name))
                      .trigger(**self.trigger).start())

    def _each_batch(self, source: DataFrame, name: str, write: Callable[[DataFrame, int], None]) -> StreamingQuery:
        return self._start(source.writeStream.foreachBatch(write), name)

    @staticmethod
    def finish(queries: list[StreamingQuery]) -> None:
        """Wait for drained queries and surface any failure."""
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()

    # --- starting positions -------------------------------------------------------
    def has_started(self) -> bool:
        """True once some query of this job has finished a micro-batch."""
        return self._found(self.checkpoint("*/commits/[0-9]*"))

    def start_after(self, archive: DataFrame | None) -> None:
        """Fix where a new job starts: after the offsets of ``archive``.

        They are worked out once and kept in the job folder, so that all
        queries, and all later runs, start at the same messages. A job that has
        finished a micro-batch keeps its positions. Without an archive, or if
        it can't be read, everything is processed.
        """
        if self._found(self.path("_start/_SUCCESS")):
            return
        nothing = self.spark.createDataFrame([], OFFSETS)
        offsets = nothing if archive is None or self.has_started() else next_offsets(archive)
        try:
            offsets.write.mode("overwrite").parquet(self.path("_start"))
        except READ_ERRORS:
            nothing.write.mode("overwrite").parquet(self.path("_start"))

    def positioned(self, source: DataFrame) -> DataFrame:
        """The messages of ``source`` from the job's starting positions on."""
        return after_offsets(source, self.spark.read.schema(OFFSETS).parquet(self.path("_start")))

    # --- queries --------------------------------------------------------------------
    def archive(self, source: DataFrame) -> StreamingQuery:
        """Every accepted message, before deduplication, partitioned by origin and hour.

        Each micro-batch writes up to ``archive_files_per_hour`` files per hour
        folder, so that a burst hour can be spread over several tasks. The file
        sink commits each micro-batch once.
        """
        rows = archive_rows(decode_messages(source))
        part = F.pmod(F.col("kafka_offset"), F.lit(self.archive_files_per_hour))
        writer = rows.repartition(*ARCHIVE_PARTITIONS, part).writeStream.format("parquet").outputMode("append")
        return self._start(writer.option("path", self.path("archive")).partitionBy(*ARCHIVE_PARTITIONS), "archive")

    def process(self, source: DataFrame) -> StreamingQuery:
        """Rejects, recent tweets, first arrivals, totals and windows from one decoding."""
        def write(batch: DataFrame, batch_id: int) -> None:
            with ExitStack() as stack:
                def reused(rows: DataFrame) -> DataFrame:
                    stack.callback(rows.unpersist)
                    return rows.persist()

                decoded = reused(decode_messages(batch).withColumn("sentiment_value", sentiment_value("text")))
                new = accepted(decoded)
                second = F.unix_seconds("log_time")
                oldest, newest = new.agg(F.min(second), F.max(second)).first()
                earlier = self._remembered(oldest, newest, batch_id, batch.sparkSession)
                changes = reused(arrival_changes(new.select(*MEMORY), earlier, self.idle_seconds))
                sums = reused(self._mention_sums(changes))
                totals = reused(self._running_totals(sums, batch_id))
                snapshot = snapshots.stamp(totals.where("touched"))
                recent = recent_rows(decoded)
                expiring = self.feed_seconds is not None
                self._keep({
                    "rejects": rejected(decoded).select("topic", "kafka_partition", "kafka_offset", "log_time", "value",
                                                        "reject_reason"),
                    **({"feed": self.feed.unexpired(recent, newest or 0)} if expiring else {"recent_tweets": recent}),
                    "messages": new.select(*MEMORY, F.floor(F.unix_seconds("log_time") / 3600).alias("log_hour"))
                                   .repartition("log_hour", F.pmod("kafka_offset", F.lit(self.message_files_per_hour))),
                    "arrivals": new.select(*ARRIVAL_COLUMNS).join(
                        changes.where("change = 1").select(*ORIGIN_COLUMNS), ORIGIN_COLUMNS, "left_semi"),
                    "retractions": changes.where("change = -1").select(*ORIGIN_COLUMNS),
                    "mention_sums": sums,
                    "pane_sums": self._pane_sums(sums),
                    "totals": totals.drop("touched"),
                    "engagement_snapshots": snapshot.select("hashtag", "record_date", *ENGAGEMENT_MEASURES, "timestamp"),
                    "sentiment_snapshots": snapshot.select("hashtag", "record_date", *SENTIMENT_MEASURES, "timestamp"),
                }, batch_id)
                if expiring:
                    self.feed.expire()
                if batch_id % self.merge_batches == 0:
                    for name, keys in SUM_KEYS.items():
                        self._merged(name, batch_id, STORE_SCHEMAS[name], lambda rows: _added(rows, *keys, keep="true"))
        return self._each_batch(source, "process", write)

    def _keep(self, outputs: dict[str, DataFrame], batch_id: int) -> None:
        """Write each output as version ``batch_id`` of its store.

        The writes run side by side: with small micro-batches most of their
        time is planning and committing, not work for the executors.
        """
        def write(name: str) -> None:
            store.upsert(outputs[name], self.path(name), batch_id, STORE_PARTITIONS.get(name, ()))

        with ThreadPoolExecutor(len(outputs)) as pool:
            for written in [pool.submit(inheritable_thread_target(self.spark)(write), name) for name in outputs]:
                written.result()

    def _remembered(self, oldest: int | None, newest: int | None, batch_id: int, spark: SparkSession) -> DataFrame:
        """Messages of earlier micro-batches that arrived within the idle time of new ones,
        whose first and last second are given.

        Only the hour folders in question are listed and read. ``spark`` is the micro-batch's own
        session: results joined to rows of another one would not find what the micro-batch has persisted.
        """
        hours = [] if oldest is None else range((oldest - self.idle_seconds) // 3600, (newest + self.idle_seconds) // 3600 + 1)
        spread = [self.message_files_per_hour, "kafka_offset"]
        found = [folder for hour in hours
                 for folder in self._merged(f"messages/log_hour={hour}", batch_id, MEMORY_SCHEMA,
                                            lambda rows: rows.select(*MEMORY).repartition(*spread))]
        return self._in_folders(found, MEMORY_SCHEMA, spark).select(*MEMORY)

    def _in_folders(self, folders: list[str], schema: str, spark: SparkSession | None = None) -> DataFrame:
        spark = spark or self.spark
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def _parts(self, name: str, before: int) -> tuple[dict[int, str], dict[int, str]]:
        """Folders that together hold what micro-batches earlier than ``before`` wrote to ``name``.

        First those of ``merged_<name>``, by the last micro-batch in them, then
        those of the micro-batches after them.
        """
        def by_batch(pattern: str, after: int = -1) -> dict[int, str]:
            folders = [path.removesuffix("/_SUCCESS") for path in self._matches(self.path(pattern))]
            found = {int(folder.rsplit("batch_id=", 1)[1]): folder for folder in folders}
            return {batch: folder for batch, folder in found.items() if after < batch < before}

        merged = by_batch(f"merged_{name}/batch_id=*/_SUCCESS")
        return merged, by_batch(f"{name}/batch_id=*", max(merged, default=-1))

    def _merged(self, name: str, before: int, schema: str, combine: Callable[[DataFrame], DataFrame]) -> list[str]:
        """The folders of ``_parts``, after those of ``merge_batches`` or more micro-batches were combined into one.

        So the files to read stay few, however many micro-batches there are.
        """
        merged, single = self._parts(name, before)
        if len(single) < self.merge_batches:
            return [*merged.values(), *single.values()]
        target = self.path(f"merged_{name}/batch_id={max(single)}")
        combine(self._in_folders(list(single.values()), schema)).write.mode("overwrite").parquet(target)
        return [*merged.values(), target]

    def _sums(self, name: str) -> DataFrame:
        """Partial sums of all finished micro-batches, some of them already added up."""
        merged, single = self._parts(name, self.last_batch() + 1)
        return self._in_folders([*merged.values(), *single.values()], STORE_SCHEMAS[name])

    def _mention_sums(self, changes: DataFrame) -> DataFrame:
        """Partial sums of watched mentions per tag and instant."""
        watched = mentions.watched_mentions(changes, self.watchlist, "log_time", "change", "sentiment_value", *COUNTS)
        change = F.col("change")
        classes = {"total_positives": 1, "total_negatives": -1, "total_neutrals": 0}
        return watched.groupBy("hashtag", "log_time").agg(
            F.sum(change).alias("total_tweets"),
            *[F.sum(change * F.col(count)).alias(name) for name, count in ENGAGEMENT_SUMS.items()],
            *[F.sum(F.when(F.col("sentiment_value") == value, change).otherwise(0)).alias(name)
              for name, value in classes.items()])

    def _pane_sums(self, sums: DataFrame) -> DataFrame:
        """Partial sums per tag and pane, which all sliding windows over that time share."""
        panes = sums.withColumn("pane_start", F.window("log_time", self.pane)["start"])
        return _added(panes, "pane_start", "hashtag", keep="true")

    def _running_totals(self, sums: DataFrame, batch_id: int) -> DataFrame:
        """Totals after this micro-batch, and whether it ``touched`` them.

        Each version holds all tags, so the next one reads no other, by its
        path; there are no more tags than watched coins. A tag whose mentions were
        all taken back now stays with zeros, so that its snapshot is corrected.
        """
        before = self.path(f"totals/batch_id={batch_id - 1}")
        schema = STORE_SCHEMAS["totals"].removesuffix(", batch_id BIGINT")
        spark = sums.sparkSession
        earlier = spark.read.schema(schema).parquet(before) if self._found(before) else spark.createDataFrame([], schema)
        return _added(earlier.withColumn("touched", F.lit(False)).unionByName(
            sums.drop("log_time").withColumn("touched", F.lit(True))), "hashtag", keep="touched", touched=F.max("touched"))

    def ingest_metadata(self, source: DataFrame) -> StreamingQuery:
        """Decoded messages with the half-open offset range their micro-batch
        read from each partition."""
        def write(batch: DataFrame, batch_id: int) -> None:
            ranges = batch.groupBy("topic", "kafka_partition").agg(
                F.min("kafka_offset").alias("from_offset"), (F.max("kafka_offset") + 1).alias("until_offset"))
            rows = (decode_messages(batch).join(ranges, ["topic", "kafka_partition"])
                                          .withColumns(calendar_parts("created_at")))
            self._keep({"ingest_metadata": rows.drop("value")}, batch_id)
        return self._each_batch(source, "ingest_metadata", write)

    def tumbling_words(self, source: DataFrame) -> StreamingQuery:
        """Token counts per non-overlapping window of arrival time."""
        def write(batch: DataFrame, batch_id: int) -> None:
            words = tokens(accepted(decode_messages(batch)), "text", "log_time")
            counted = words.groupBy(F.window("log_time", self.tumble), "word").agg(F.count(F.lit(1)).alias("count"))
            self._keep({"word_sums": counted.select(F.col("window.start").alias("window_start"),
                                                    F.col("window.end").alias("window_end"), "word", "count")}, batch_id)
        return self._each_batch(source, "word_sums", write)

    def sketch_words(self, source: DataFrame, window: str = "1 hour") -> StreamingQuery:
        """Which words are frequent per window of arrival time, in bounded space whatever people write."""
        def write(batch: DataFrame, batch_id: int) -> None:
            words = tokens(accepted(decode_messages(batch)), "text", "log_time")
            kept = word_sketches(words, F.window("log_time", window).alias("window"))
            self._keep({"word_sketches": kept.select(F.col("window.start").alias("window_start"),
                                                     F.col("window.end").alias("window_end"), "words")}, batch_id)
        return self._each_batch(source, "word_sketches", write)

    def end_runs(self, lateness: str = "1 hour") -> StreamingQuery:
        """Runs of activity, each written once to ``ended_runs`` when no mention can extend it any more.

        Reads the mention sums that ``process`` writes. RocksDB keeps the open
        runs, so their number isn't bounded by memory.
        """
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        sums = self.spark.readStream.schema(STORE_SCHEMAS["mention_sums"]).parquet(self.path("mention_sums"))
        writer = ended_runs(sums, self.idle_seconds, lateness).writeStream.format("parquet").outputMode("append")
        return self._start(writer.option("path", self.path("ended_runs")), "ended_runs")

    # --- whole job ---------------------------------------------------------------------
    def run(self, source: Callable[[], DataFrame], resume_archive: DataFrame | None = None) -> list[StreamingQuery]:
        """Start the live job; with an ``availableNow`` trigger, wait until it has drained.

        A new job given ``resume_archive`` starts after its offsets. Returns the
        queries, which keep running under a processing-time trigger until stopped.
        """
        self.start_after(resume_archive)
        queries = [self.archive(self.positioned(source())), self.process(self.positioned(source()))]
        if "availableNow" in self.trigger or "once" in self.trigger:
            self.finish(queries)
        return queries

    # --- reading results ---------------------------------------------------------------
    def last_batch(self, query: str = "process") -> int:
        """The newest micro-batch that a query has finished; -1 if there is none."""
        return max((int(path.rsplit("/", 1)[1]) for path in self._matches(self.checkpoint(f"{query}/commits/[0-9]*"))), default=-1)

    def read(self, name: str, until: int | None = None) -> DataFrame:
        """An output of the job; stores that received no rows read as empty.

        What a micro-batch writes shows up once all its stores are written. To
        combine stores of a running job, read them ``until`` the same micro-batch.
        """
        if not self._found(self.path(name)):
            return self.spark.createDataFrame([], STORE_SCHEMAS[name])
        rows = self.spark.read.schema(STORE_SCHEMAS[name]).parquet(self.path(name))
        if "batch_id" not in rows.columns:
            return rows
        if until is None:
            until = self.last_batch(name if self._found(self.checkpoint(name)) else "process")
        return rows.where(F.col("batch_id") <= until)

    def first_arrivals(self) -> DataFrame:
        """The copies that count: those that passed and were not taken back."""
        last = self.last_batch()
        return self.read("arrivals", last).select(*ARRIVAL_COLUMNS).join(
            self.read("retractions", last).select(*ORIGIN_COLUMNS), ORIGIN_COLUMNS, "left_anti").select(*ARRIVAL_COLUMNS)

    def totals(self) -> DataFrame:
        """Running engagement and sentiment per watched tag, as the last finished micro-batch wrote them."""
        newest = self._matches(self.path(f"totals/batch_id={self.last_batch()}"))
        return self._in_folders(newest, STORE_SCHEMAS["totals"]).where("total_tweets <> 0").select("hashtag", *MEASURES)

    def windows(self) -> DataFrame:
        """Engagement and sentiment per watched tag and sliding window of arrival time."""
        panes = _added(self._sums("pane_sums"), "pane_start", "hashtag")
        windows = panes.withColumn("window", F.window("pane_start", self.window, self.slide))
        return _added(windows, "window", "hashtag").select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "hashtag", *MEASURES)

    def restatements(self) -> DataFrame:
        """Engagement per watched tag before and after each partition of the topic, had it been read last.

        One row per partition and tag with a mention before or after, with the
        mentions that its copies took back (``withdrawn_tweets``) and added.
        """
        last = self.last_batch()
        messages = self.read("messages", last)
        changes = changes_by_late_partition(messages.select(*MEMORY), self.idle_seconds)
        found = mentions.watched_mentions(changes, self.watchlist, "late", "change", *COUNTS)
        names = {name: name.removeprefix("total_") for name in ENGAGEMENT_MEASURES}
        amounts = {"tweets": F.lit(1)} | {names[name]: F.col(count) for name, count in ENGAGEMENT_SUMS.items()}
        moved = found.groupBy("hashtag", "late").agg(*[
            F.coalesce(F.sum(F.when(F.col("change") == change, amount)), F.lit(0)).cast("bigint").alias(f"{side}_{name}")
            for side, change in (("added", 1), ("withdrawn", -1)) for name, amount in amounts.items()])
        # every counted copy is one that its own partition adds
        after = moved.groupBy("hashtag").agg(*[F.sum(f"added_{name}").alias(f"after_{name}") for name in amounts])
        origins = messages.select("topic", "kafka_partition").union(
            self.read("rejects", last).select("topic", "kafka_partition")).distinct()
        # as many as the topic has partitions
        partitions = origins.agg(F.collect_list(F.struct("topic", "kafka_partition"))).scalar()
        rows = after.withColumn("late", F.explode(partitions)).join(moved, ["hashtag", "late"], "left").fillna(0)
        before = [(F.col(f"after_{name}") - F.col(f"added_{name}") + F.col(f"withdrawn_{name}")).alias(f"before_{name}")
                  for name in amounts]
        return rows.select("late.*", "hashtag", *before, *[f"after_{name}" for name in amounts], "withdrawn_tweets",
                           "added_tweets").where("before_tweets > 0 OR after_tweets > 0")

    def runs(self) -> DataFrame:
        """Engagement per watched tag and run of activity, which ends after an idle gap."""
        return idle_gap_runs(_added(self._sums("mention_sums"), "hashtag", "log_time"), "log_time", self.idle_seconds)

    def frequent_words(self, k: int = 100) -> DataFrame:
        """The ``k`` most frequent words per window of ``sketch_words``."""
        return frequent_words(self.read("word_sketches"), "window_start", "window_end", k=k)

    def word_windows(self) -> DataFrame:
        """Token counts per non-overlapping window of arrival time."""
        return (self.read("word_sums").groupBy("window_start", "window_end", "word")
                    .agg(F.sum("count").cast("bigint").alias("count")))
