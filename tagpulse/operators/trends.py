"""Engagement and sentiment totals over mentions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.calendar import whole_days_between

# Output measure -> tweet count it sums.
ENGAGEMENT_SUMS = {
    "total_likes": "like_count", "total_retweets": "retweet_count",
    "total_replies": "reply_count", "total_quotes": "quote_count",
}


def engagement_aggs() -> list[Column]:
    """Mention count and the four summed engagement counts."""
    return [F.count(F.lit(1)).alias("total_tweets"),
            *[F.sum(src).cast("bigint").alias(name) for name, src in ENGAGEMENT_SUMS.items()]]


def sentiment_aggs(value_col: str = "sentiment_value") -> list[Column]:
    """Mention count and the mentions per sentiment class."""
    v = F.col(value_col)
    return [F.count(F.lit(1)).alias("total_tweets"),
            F.count_if(v == 1).alias("total_positives"),
            F.count_if(v == -1).alias("total_negatives"),
            F.count_if(v == 0).alias("total_neutrals")]


def engagement_totals(mentions: DataFrame, keys: Sequence[str | Column] = ("hashtag",)) -> DataFrame:
    """Per key: mentions and summed likes, retweets, replies and quotes.

    Partial aggregation runs before the shuffle, so a tag that dominates the
    mentions costs one row per task, not one row per mention.
    """
    return mentions.groupBy(*keys).agg(*engagement_aggs())


def sentiment_totals(mentions: DataFrame, keys: Sequence[str | Column] = ("hashtag",),
                     value_col: str = "sentiment_value") -> DataFrame:
    """Per key: mentions and mentions whose tweet is positive, negative, neutral."""
    return mentions.groupBy(*keys).agg(*sentiment_aggs(value_col))


def combined_totals(mentions: DataFrame, keys: Sequence[str | Column] = ("hashtag",),
                    value_col: str = "sentiment_value") -> DataFrame:
    """Engagement and sentiment measures in one aggregate (one scan, one shuffle)."""
    return mentions.groupBy(*keys).agg(*engagement_aggs(), *sentiment_aggs(value_col)[1:])


def time_bounds(tweets: DataFrame, ts: str = "created_at") -> DataFrame:
    """Earliest and latest instant and the whole 24-hour periods between them."""
    return (tweets.agg(F.min(ts).alias("earliest"), F.max(ts).alias("latest"))
                  .withColumn("whole_days", whole_days_between("earliest", "latest")))


def next_offsets(archive: DataFrame) -> DataFrame:
    """Per topic and partition: the offset after the highest archived one."""
    return (archive.groupBy("topic", "kafka_partition")
                   .agg((F.max("kafka_offset") + 1).cast("bigint").alias("next_offset")))
