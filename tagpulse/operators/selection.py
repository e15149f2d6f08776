"""Selections of raw documents and archived tweets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.keys import tag_key
from tagpulse.sources.raw import cashtag_tags, hashtag_tags, not_retweet


def _with_watched(docs: DataFrame, tags: Column, watched: DataFrame, name: str) -> DataFrame:
    """Documents with at least one of their ``tags`` in ``watched``, and the distinct ones as ``name``."""
    named = docs.select("line_id", F.col("doc.data.id").alias("tweet_id"),
                        F.explode(F.array_distinct(F.transform(tags, tag_key))).alias("hashtag"))
    return (named.join(watched, "hashtag", "left_semi").groupBy("line_id")
                 .agg(F.first("tweet_id").alias("tweet_id"), F.sort_array(F.collect_set("hashtag")).alias(name)))


def by_rule(docs: DataFrame, watched: DataFrame) -> DataFrame:
    """English non-retweets with at least one watched hashtag, and the
    distinct watched tags they carry."""
    return _with_watched(docs.where((F.col("doc.data.lang") == "en") & not_retweet()), hashtag_tags(), watched, "matched")


def by_cashtag(docs: DataFrame, watched: DataFrame) -> DataFrame:
    """Documents naming a watched coin by cashtag, with the symbols named."""
    return _with_watched(docs, cashtag_tags(), watched, "symbols")


def rule_labels(docs: DataFrame) -> DataFrame:
    """The distinct tags of the filter rules each document matched."""
    tags = F.transform(F.coalesce(F.col("doc.matching_rules"),
                                  F.array().cast("array<struct<id:string,tag:string>>")),
                       lambda r: r["tag"])
    labels = F.sort_array(F.array_distinct(F.filter(tags, lambda t: t.isNotNull())))
    return docs.select("line_id", F.col("doc.data.id").alias("tweet_id"), labels.alias("rule_tags"))


def carries_tag(tag: str) -> Column:
    """True when some hashtag equals ``tag`` ignoring case."""
    wanted = tag.lower()
    return F.exists(F.coalesce(F.col("hashtags"), F.array().cast("array<string>")),
                    lambda t: F.lower(t) == F.lit(wanted))
