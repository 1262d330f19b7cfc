"""Time arithmetic on UTC instants, in whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def seconds_between(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``: floor(end) - floor(start).

    This is the warehouse meaning of a difference in seconds, so 0.9 s to 1.1 s counts as 1.
    ``unix_seconds`` floors toward minus infinity, also before 1970.
    """
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` moved by a whole number of seconds, keeping its fraction of a second."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds.cast("long") * MICROS_PER_SECOND)


def utc_date(ts: Column) -> Column:
    """The calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket that holds ``ts``."""
    return F.floor(F.unix_seconds(ts) / F.lit(bucket_seconds)).cast("long")
