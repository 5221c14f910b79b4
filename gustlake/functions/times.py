"""Timestamp helpers and UTC day and hour bucketing, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Date, time with seconds, up to six fractional digits, and a UTC offset. Year 0000 is invalid.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp with a UTC offset; null for other formats or invalid times."""
    return F.when(
        F.regexp_like(text, F.lit(ISO_TIMESTAMP_PATTERN)), F.try_to_timestamp(text)
    )


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def time_slot(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the time bucket index since the Unix epoch, with `interval` in whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / int(interval.total_seconds()))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def is_on_day(timestamp_column: str, epoch_day: int) -> Column:
    """Build a range filter for a UTC day that supports Parquet predicate pushdown."""
    start, end = (
        F.timestamp_micros(F.lit(day * to_micros(DAY)))
        for day in (epoch_day, epoch_day + 1)
    )
    return (F.col(timestamp_column) >= start) & (F.col(timestamp_column) < end)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(time_slot(timestamp, HOUR) * to_micros(HOUR))
