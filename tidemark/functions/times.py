"""Epoch-based time arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from tidemark.functions.integers import floor_div, floor_to

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_time(time: Column, width: timedelta) -> Column:
    """Round ``time`` down to the start of its epoch-aligned bucket of size ``width``."""
    return F.timestamp_micros(floor_to(F.unix_micros(time), to_micros(width)))


def bucket_number(time: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains ``time``."""
    return floor_div(F.unix_micros(time), to_micros(width))


def bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket, given its index from ``bucket_number``."""
    return F.timestamp_micros(bucket_index * to_micros(width))


def utc_date(time: Column) -> Column:
    return F.date_from_unix_date(bucket_number(time, DAY).cast("int"))


def utc_hour(time: Column) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return F.pmod(bucket_number(time, HOUR), F.lit(24))


def add_duration(time: Column, duration: timedelta) -> Column:
    """Add an exact ``duration`` to ``time``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def elapsed_micros(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def is_within(
    start: Column, end: Column, limit: timedelta, time_type: DataType | None = None
) -> Column:
    """Return whether the elapsed time from ``start`` to ``end`` is strictly less than ``limit``.

    ``timestamp_ntz`` values are compared without time zone conversion.
    """
    if isinstance(time_type, TimestampNTZType):
        return end - start < F.make_dt_interval(secs=F.lit(limit.total_seconds()))
    return elapsed_micros(start, end) < to_micros(limit)
