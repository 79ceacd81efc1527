"""Timestamp expressions that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROSECONDS_PER_HOUR = 3_600_000_000


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamp columns, in fractional hours."""
    return (F.unix_micros(end_col) - F.unix_micros(start_col)) / MICROSECONDS_PER_HOUR
