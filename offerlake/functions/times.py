"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d{2}-\d{2}"
_MINUTE = _DATE + r"[T ]\d{2}:\d{2}"
_SECOND = _MINUTE + r":\d{2}(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date or datetime, assuming UTC if it has no offset; return null for invalid input.

    Missing time fields and the offset are filled in before casting. A plain cast would default to the
    session time zone and accept partial values such as ``2024`` or ``10:30``.
    """
    text = F.trim(text)
    normalized = (
        F.when(text.rlike(rf"^{_SECOND}{_OFFSET}\z"), text)
        .when(text.rlike(rf"^{_SECOND}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"^{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(rf"^{_MINUTE}\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(rf"^{_MINUTE}{_OFFSET}\z"),
            F.regexp_replace(text, f"^{_MINUTE}", "$0:00"),
        )
    )
    return normalized.try_cast("timestamp")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(timestamp).cast("date")


def day_key(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.replace(day.cast("string"), F.lit("-"), F.lit(""))


def month_key(day: Column) -> Column:
    """Format a date as ``yyyyMM``."""
    return F.substring(day_key(day), 1, 6)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")
