"""Token frequencies and the longest token over texts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import STOP_WORDS, code_points, word_tokens
from tagpulse.operators.ranking import with_positions


def tokens(texts: DataFrame, text_col: str = "text", *carry: str) -> DataFrame:
    """One row per token (``word``); null texts give none."""
    return texts.select(*carry, F.explode(word_tokens(text_col)).alias("word"))


def without_stop_words(words: DataFrame, stop: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Drop tokens equal to a stop word; case matters and '' stays."""
    return words.where(~F.col("word").isin(*sorted(set(stop))))


def counts(words: DataFrame, *keys: str) -> DataFrame:
    """Occurrences per (keys..., word)."""
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def ranked_counts(word_counts: DataFrame) -> DataFrame:
    """Word counts numbered by count descending, then word in code-point order."""
    return with_positions(word_counts, [F.col("count").desc(), F.col("word").asc()])


def longest(words: DataFrame) -> DataFrame:
    """The token with the most code points; ties go to the smallest word."""
    best = F.min(F.struct((-code_points("word")).alias("neg"), F.col("word").alias("word")))
    return (words.agg(best.alias("_b"))
                 .where(F.col("_b").isNotNull())
                 .select(F.col("_b.word").alias("word"), (-F.col("_b.neg")).cast("int").alias("length")))
