"""Normalised join keys: tags, tickers and contract addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def tag_key(col: Column | str) -> Column:
    """A hashtag compared without case: the tag lower-cased."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def ticker_key(col: Column | str) -> Column:
    """A watchlist ticker as a tag: trimmed of white space and lower-cased."""
    return F.lower(strip_space(col))


def address_key(col: Column | str) -> Column:
    """A contract address compared without case or padding."""
    return F.lower(strip_space(col))
