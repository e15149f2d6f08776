"""Side tables of the archive, from which frequent questions are answered without reading it whole.

* a tag index, sorted by tag and time: a search reads the entries of its tag;
* an archive copy with Bloom filters on ``tweet_id``: a lookup skips row groups
  that hold none of the ids;
* hourly totals: an interval reads raw rows for its two broken hours only;
* daily author sketches: distinct authors of any days by merging theirs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.calendar import day_text
from tagpulse.functions.keys import tag_key
from tagpulse.operators import dedupe, mentions, trends
from tagpulse.schemas import ARCHIVE_PARTITIONS, ENGAGEMENT_MEASURES
from tagpulse.sources.archive import ARCHIVE_COLUMNS, calendar_predicate, utc

#: Folders that tags are dealt to, by a hash.
TAG_FOLDERS = 64
#: Sketches of 2^14 cells are within 2.5 % for 99.7 % of sets.
SKETCH_BITS = 14
HOUR = dt.timedelta(hours=1)
COUNTS = list(trends.ENGAGEMENT_SUMS.values())


# --- tweets by tag -------------------------------------------------------------

def _folder_of(tag: Column) -> Column:
    return F.pmod(F.xxhash64(tag), F.lit(TAG_FOLDERS)).cast("int")


def write_tag_index(archive: DataFrame, path: str) -> None:
    """Write ``hashtag``, ``created_at`` and ``tweet_id`` of every deduplicated tweet and tag.

    Files are sorted by tag and time, so each holds few tags, and a frequent
    tag fills several of them.
    """
    first = dedupe.first_copies(archive.select("tweet_id", "kafka_offset", "kafka_partition", "created_at", "hashtags"))
    tags = F.array_distinct(F.array_compact(F.transform("hashtags", tag_key)))
    entries = first.select(F.explode(tags).alias("hashtag"), "created_at", "tweet_id").withColumn("tag_folder", _folder_of(F.col("hashtag")))
    order = ["tag_folder", "hashtag", F.col("created_at").desc()]
    entries.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("tag_folder").parquet(path)


def newest_entries(index: DataFrame, tag: str, n: int) -> DataFrame:
    """The ``n`` newest entries of ``tag``, in any case: one folder is listed, and the rest pruned by its sorting."""
    wanted = F.lit(tag.lower())
    found = index.where((F.col("tag_folder") == _folder_of(wanted)) & (F.col("hashtag") == wanted))
    return found.orderBy(F.col("created_at").desc(), F.col("tweet_id").try_cast("decimal(38,0)").desc()).limit(n)


# --- tweets by id ----------------------------------------------------------------

def write_lookup_archive(archive: DataFrame, path: str) -> None:
    """Write the archive with a Bloom filter on ``tweet_id`` in every row group, as large as its ids need."""
    (archive.select(*ARCHIVE_COLUMNS).repartition(*ARCHIVE_PARTITIONS).write
            .option("parquet.bloom.filter.enabled#tweet_id", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
            .partitionBy(*ARCHIVE_PARTITIONS).parquet(path))


def find_tweets(archive: DataFrame, ids: list[str]) -> DataFrame:
    """The first copy of each tweet in a short list of ids. They are part of the scan's filter, so Bloom filters apply."""
    return dedupe.first_copies(archive.where(F.col("tweet_id").isin(ids)))


# --- totals by hour ----------------------------------------------------------------

def write_hourly_totals(archive: DataFrame, path: str) -> None:
    """Write engagement per hour of creation and tag, of all tags, so that the watchlist can change."""
    rows = archive.select("hashtags", *COUNTS, F.date_trunc("hour", "created_at").alias("hour_start"))
    totals = trends.engagement_totals(mentions.explode_mentions(rows, "hour_start", *COUNTS), ["hour_start", "hashtag"])
    totals.withColumn("record_date", day_text("hour_start")).repartition("record_date").write.partitionBy("record_date").parquet(path)


def engagement_from_hours(hours: DataFrame, archive: DataFrame, watchlist: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Engagement per watched tag for tweets created in ``[start, end)``: whole hours from ``hours``, the rest from ``archive``."""
    start, end = utc(start), utc(end)
    first = start.replace(minute=0, second=0, microsecond=0)
    first += HOUR if first < start else dt.timedelta(0)
    last = max(end.replace(minute=0, second=0, microsecond=0), first)
    watched = mentions.watched_tags(watchlist)
    days = (F.col("record_date") >= first.strftime("%Y-%m-%d")) & (F.col("record_date") <= last.strftime("%Y-%m-%d"))
    parts = mentions.keep_watched(hours.where(days & (F.col("hour_start") >= F.lit(first)) & (F.col("hour_start") < F.lit(last)))
                                       .select("hashtag", *ENGAGEMENT_MEASURES), watched)
    for begin, until in ((start, min(first, end)), (last, end)):
        if begin < until:
            rows = archive.where(calendar_predicate(begin, until) & (F.col("created_at") >= F.lit(begin)) & (F.col("created_at") < F.lit(until)))
            parts = parts.unionByName(trends.engagement_totals(mentions.keep_watched(mentions.explode_mentions(rows, *COUNTS), watched)))
    return parts.groupBy("hashtag").agg(*[F.sum(name).cast("bigint").alias(name) for name in ENGAGEMENT_MEASURES])


# --- authors by day -------------------------------------------------------------------

def write_daily_authors(found: DataFrame, path: str) -> None:
    """Write mentions and a mergeable sketch of their authors per tag and day, from mentions with ``author_id`` and ``created_at``."""
    (found.groupBy("hashtag", day_text("created_at").alias("record_date"))
          .agg(F.count(F.lit(1)).alias("mentions"), F.hll_sketch_agg("author_id", F.lit(SKETCH_BITS)).alias("authors"))
          .write.parquet(path))


def trailing_authors(daily: DataFrame, days: int) -> DataFrame:
    """``mentions`` of each tag and day, and about how many authors the tag had on that day and those before, ``days`` in all."""
    day = F.to_date("record_date")
    counted_on = F.explode(F.sequence(day, F.date_add(day, days - 1))).alias("day")
    merged = daily.select("hashtag", "authors", "mentions", day.alias("from"), counted_on)
    return (merged.groupBy("hashtag", F.date_format("day", "yyyy-MM-dd").alias("record_date"))
                  .agg(F.sum(F.when(F.col("from") == F.col("day"), F.col("mentions"))).alias("mentions"),
                       F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"))
                  .where("mentions is not null"))
