"""Mentions: one row per hashtag occurrence, matched against the watchlist.

A tag repeated in a tweet is a mention each time and carries the tweet's
full counts each time. Only a coin's ticker matches, compared without case;
the watched set W is the distinct lower-cased, trimmed tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.keys import tag_key, ticker_key


def watched_tags(watchlist: DataFrame) -> DataFrame:
    """W: one row per distinct watched tag (``hashtag``)."""
    return (watchlist.select(ticker_key("ticker").alias("hashtag"))
                     .where(F.col("hashtag").isNotNull()).distinct())


def explode_mentions(tweets: DataFrame, *carry: str) -> DataFrame:
    """One row per hashtag occurrence: ``hashtag`` (lower-cased) plus ``carry``.

    Tweets with no or null hashtags give no rows.
    """
    return tweets.select(*carry, F.explode(F.transform("hashtags", tag_key)).alias("hashtag"))


def keep_watched(mentions: DataFrame, watched: DataFrame) -> DataFrame:
    """Mentions whose tag is in W.

    A semi-join: a ticker listed twice in the watchlist never multiplies a
    mention, and an empty watchlist keeps nothing. The optimizer broadcasts W
    while its bytes allow it, and shuffles partial data otherwise.
    """
    return mentions.join(watched, "hashtag", "left_semi")


def watched_mentions(tweets: DataFrame, watchlist: DataFrame, *carry: str) -> DataFrame:
    """Explode tweets into mentions and keep the watched ones."""
    return keep_watched(explode_mentions(tweets, *carry), watched_tags(watchlist))


def positioned_mentions(tweets: DataFrame, watched: DataFrame, *carry: str) -> DataFrame:
    """Every hashtag occurrence with its 1-based ``position``, the ``tag`` as
    written, ``hashtag`` lower-cased and a ``watched`` flag."""
    exploded = tweets.select(*carry, F.posexplode("hashtags").alias("position", "tag"))
    flagged = watched.select("hashtag", F.lit(True).alias("watched"))
    return (exploded.withColumn("position", (F.col("position") + 1).cast("int"))
                    .withColumn("hashtag", tag_key("tag"))
                    .join(flagged, "hashtag", "left")
                    .withColumn("watched", F.coalesce("watched", F.lit(False))))
