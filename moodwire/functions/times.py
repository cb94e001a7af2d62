"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned ``interval``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    epoch_days = F.unix_seconds(floor_time(timestamp, DAY)) / DAY.total_seconds()
    return F.date_from_unix_date(epoch_days.cast("int"))


def is_later_by_more_than(
    end: Column | str, start: Column | str, duration: timedelta
) -> Column:
    """Check whether ``end`` is more than ``duration`` after ``start``; null if either is null."""
    return F.unix_micros(end) - F.unix_micros(start) > to_micros(duration)
