"""Approximate per-tag statistics with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_authors(mentions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Mentions and a HyperLogLog++ estimate of distinct non-null authors per tag."""
    return (mentions.groupBy("hashtag")
                    .agg(F.count(F.lit(1)).alias("mentions"),
                         F.approx_count_distinct("author_id", rsd).alias("authors_estimate")))


def approx_like_quantiles(mentions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Mentions and approximate p50, p90, p99 of like_count per tag.

    The sketch keeps a rank error of about 1/accuracy of the group size and
    returns values that occur in the data.
    """
    q = F.percentile_approx("like_count", list(QUANTILES), accuracy)
    return (mentions.groupBy("hashtag")
                    .agg(F.count(F.lit(1)).alias("mentions"), q.alias("_q"))
                    .select("hashtag", "mentions",
                            *[F.col("_q")[i].cast("bigint").alias(name)
                              for i, name in enumerate(["p50", "p90", "p99"])]))


def word_sketches(words: DataFrame, *keys: str | Column, tracked: int = 10_000) -> DataFrame:
    """A frequent-items sketch of ``word`` per ``keys``, which can be stored and merged.

    It remembers about ``tracked`` words however many there are. While there are
    fewer, counts are exact; beyond that none is too low, nor too high by more than
    3.5 / ``tracked`` of all words counted.
    """
    return words.groupBy(*keys).agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("words"))


def frequent_words(sketches: DataFrame, *keys: str, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent words per ``keys`` over merged sketches, with ``count`` and ``position``.

    Equally frequent words are in code-point order.
    """
    merged = F.expr(f"approx_top_k_estimate(approx_top_k_combine(words, {tracked}), {tracked})")
    ranked = F.array_sort(F.transform("found", lambda w: F.struct((-w["count"]).alias("order"), w["item"].alias("word"))))
    return (sketches.groupBy(*keys).agg(merged.alias("found"))
                    .select(*keys, F.posexplode(F.slice(ranked, 1, k)).alias("place", "at"))
                    .select(*keys, (F.col("place") + 1).alias("position"), "at.word", (-F.col("at.order")).alias("count")))
