"""The recent-tweets feed: tagged tweets keyed by (tweet, author, creation
time), the newest copy winning, visible for a lifetime after their write."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.sources import store

RECENT_TTL_SECONDS = 120

def recent_order() -> list[F.Column]:
    """Newest copy first: write time, then partition and offset."""
    return [F.col("written_at").desc(), F.col("kafka_partition").desc(), F.col("kafka_offset").desc()]

RECENT_KEY = ["tweet_id", "user_id", "created_at"]
RECENT_COLUMNS = ["tweet_id", "user_id", "created_at", "tweet_text", "like_count", "retweet_count",
                  "reply_count", "quote_count", "hashtags", "written_at"]


def recent_rows(decoded: DataFrame) -> DataFrame:
    """Store rows for tagged tweets (watched or not), before deduplication."""
    return (decoded.where(F.col("reject_reason").isNull() & (F.size("hashtags") > 0))
                   .select("tweet_id", F.col("author_id").alias("user_id"), "created_at",
                           F.col("text").alias("tweet_text"), "like_count", "retweet_count",
                           "reply_count", "quote_count", "hashtags",
                           F.col("log_time").alias("written_at"), "kafka_partition", "kafka_offset"))


def resolve_recent(store_rows: DataFrame) -> DataFrame:
    """The newest copy per (tweet, author, creation time)."""
    return store.latest(store_rows, RECENT_KEY, recent_order()).select(*RECENT_COLUMNS)


def visible(rows: DataFrame, as_of: dt.datetime | F.Column, ttl_seconds: int = RECENT_TTL_SECONDS) -> DataFrame:
    """Rows written in ``(as_of - ttl, as_of]``."""
    as_of_col = as_of if isinstance(as_of, F.Column) else F.lit(as_of)
    start = as_of_col - F.make_interval(secs=F.lit(ttl_seconds))
    return rows.where((F.col("written_at") > start) & (F.col("written_at") <= as_of_col))
