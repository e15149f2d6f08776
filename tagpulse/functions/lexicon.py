"""Word-list sentiment.

Text is lower-cased and split at each space character only; every token that
equals a listed word is a hit, repeats included. A tweet is positive when it
has more positive than negative hits, negative when fewer, neutral on a tie.
Punctuation is part of a token (``good!`` is no hit) and negation is ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that count towards a positive label.
POSITIVE_WORDS = (
    "bonus", "bull", "bullish", "buy", "buying", "gained", "good", "great", "growth",
    "highs", "long", "nice", "positive", "potential", "profits", "strong", "success",
    "support", "top", "update", "upgrade", "upgraded", "well", "win", "winner", "winning",
)

# Words that count towards a negative label.
NEGATIVE_WORDS = (
    "bear", "bearish", "bears", "blowout", "down", "downgraded", "forget", "loser",
    "losses", "lost", "negative", "resistance", "sell", "sellers", "selling", "short",
    "sold", "volatile", "war",
)

POSITIVE, NEGATIVE, NEUTRAL = "positive", "negative", "neutral"
LABEL_VALUES = {POSITIVE: 1, NEGATIVE: -1, NEUTRAL: 0}


def sentiment_tokens(text: Column | str) -> Column:
    """Lower-cased tokens split at U+0020; null text gives no tokens."""
    col = F.col(text) if isinstance(text, str) else text
    return F.split(F.lower(F.coalesce(col, F.lit(""))), " ", -1)


def _hits(tokens: Column, words: Iterable[str]) -> Column:
    words = sorted(set(words))
    return F.size(F.filter(tokens, lambda t: t.isin(*words))).cast("int")


def sentiment_hits(text: Column | str, positive: Iterable[str] = POSITIVE_WORDS,
                   negative: Iterable[str] = NEGATIVE_WORDS) -> tuple[Column, Column]:
    """(positive_hits, negative_hits) of a text column.

    A word on both lists counts as positive only.
    """
    positive = set(positive)
    negative = set(negative) - positive
    tokens = sentiment_tokens(text)
    return _hits(tokens, positive), _hits(tokens, negative)


def label_of(positive_hits: Column, negative_hits: Column) -> Column:
    """'positive', 'negative' or 'neutral' from the two hit counts."""
    return (F.when(positive_hits > negative_hits, F.lit(POSITIVE))
            .when(positive_hits < negative_hits, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def value_of(positive_hits: Column, negative_hits: Column) -> Column:
    """1, -1 or 0 from the two hit counts."""
    return F.signum(positive_hits - negative_hits).cast("int")


def sentiment_value(text: Column | str, positive: Iterable[str] = POSITIVE_WORDS,
                    negative: Iterable[str] = NEGATIVE_WORDS) -> Column:
    """The sentiment of a text as 1, -1 or 0, in one expression."""
    pos, neg = sentiment_hits(text, positive, negative)
    return value_of(pos, neg)
