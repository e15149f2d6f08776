"""Calendar parts and time conversions, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """year, upper-case English month name, day of month and hour of a timestamp."""
    ts = _c(ts)
    return {
        "year": F.year(ts),
        "month": F.upper(F.date_format(ts, "MMMM")),
        "day_of_month": F.dayofmonth(ts),
        "hour": F.hour(ts),
    }


def weekday_name(ts: Column | str) -> Column:
    """Upper-case English weekday name."""
    return F.upper(F.date_format(_c(ts), "EEEE"))


def day_text(ts: Column | str) -> Column:
    """The UTC calendar day as 'yyyy-MM-dd'."""
    return F.date_format(_c(ts), "yyyy-MM-dd")


def epoch_millis(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds, truncated."""
    return F.unix_millis(_c(ts))


def from_epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_c(ms))


def whole_days_between(earliest: Column | str, latest: Column | str) -> Column:
    """Whole 24-hour periods between two instants; calendar days do not matter."""
    return F.floor((F.unix_millis(_c(latest)) - F.unix_millis(_c(earliest))) / F.lit(DAY_MS)).cast("long")


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole seconds from one instant to a later one, truncated toward zero."""
    micros = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return (micros / F.lit(1_000_000)).cast("long")
