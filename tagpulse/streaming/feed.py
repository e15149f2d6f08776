"""The recent-tweets feed of a running job: one folder per minute, dropped whole once it has expired."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.feed import RECENT_TTL_SECONDS, resolve_recent, visible
from tagpulse.schemas import RECENT_STORE

FEED_SCHEMA = RECENT_STORE + ", minute BIGINT"


class MinuteFeed:
    """Rows of the recent-tweets store below ``folder/minute=<minutes since 1970>``.

    They stay for ``keep_seconds`` after the newest message, which must cover the
    longest lifetime that a reader asks for and the time that a reading takes.
    Expired minutes are removed without touching later ones, but only those whose
    folder this object saw appear: what an earlier run of a job left stays, and
    readers never list it.
    """

    def __init__(self, spark: SparkSession, folder: str, keep_seconds: int = 5 * RECENT_TTL_SECONDS):
        self.spark, self.folder, self.keep_seconds = spark, folder.rstrip("/"), keep_seconds
        self._newest = 0
        self._before: set[int] = set()
        self._made: set[int] = set()

    def _path(self, minute: int | str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/minute={minute}")

    def _files(self):
        return self._path("*").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def minutes(self) -> set[int]:
        """The minutes that have a folder."""
        return {int(found.getPath().getName().split("=")[1]) for found in self._files().globStatus(self._path("*")) or ()}

    def unexpired(self, rows: DataFrame, newest: int) -> DataFrame:
        """What a micro-batch adds to the feed, given its ``newest`` message in seconds since 1970.

        Rows that expired before they were read are left out. The result is to be
        written by ``minute``, after which ``expire`` may be called.
        """
        self._newest = max(self._newest, newest)
        self._before = self.minutes()
        second = F.unix_seconds("written_at")
        return (rows.where(second >= self._newest - self.keep_seconds)
                    .withColumn("minute", F.floor(second / 60)).repartition("minute"))

    def expire(self) -> None:
        """Remove the minutes written since this object was made that no reader may ask for any more."""
        self._made |= self.minutes() - self._before
        for minute in [m for m in self._made if (m + 1) * 60 <= self._newest - self.keep_seconds]:
            self._files().delete(self._path(minute), True)
            self._made.remove(minute)

    def read(self, as_of: dt.datetime, ttl_seconds: int = RECENT_TTL_SECONDS) -> DataFrame:
        """The newest copy of each tweet written within ``ttl_seconds`` before ``as_of``.

        Only the folders of these minutes are listed and read.
        """
        end = as_of.timestamp()
        wanted = range(int((end - ttl_seconds) // 60), int(end // 60) + 1)
        found = [f"{self.folder}/minute={m}" for m in wanted if self._files().exists(self._path(m))]
        rows = (self.spark.read.schema(FEED_SCHEMA).option("basePath", self.folder).parquet(*found) if found
                else self.spark.createDataFrame([], FEED_SCHEMA))
        return resolve_recent(visible(rows, as_of, ttl_seconds))
