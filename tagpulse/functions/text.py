"""Word tokens for frequency counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words dropped before counting, matched case-sensitively.
STOP_WORDS = ("a", "an", "and", "the", "to", "of", "in", "is", "it", "for", "on", "this", "that", "with")


def word_tokens(text: Column | str) -> Column:
    """Split a text at every space after removing trailing spaces.

    Case is kept, inner and leading empty tokens are kept as '', an empty or
    all-space text gives one empty token, and null text gives null (no tokens
    once exploded).
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.split(F.rtrim(col), " ", -1)


def code_points(col: Column | str) -> Column:
    """Length in Unicode code points; characters outside the BMP count once."""
    return F.length(F.col(col) if isinstance(col, str) else col)
