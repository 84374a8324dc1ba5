"""Column expressions for local dates and hourly buckets.

Hours are indexed consecutively, so gaps and spans reduce to integer arithmetic and the hour repeated
at the end of daylight saving time counts twice. The index is exact wherever a time zone's offset
changes by whole hours.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    pmod,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def local_epoch_seconds(timestamp: Column, zone: str) -> Column:
    """Return the seconds from 1970-01-01 00:00:00 to the local wall-clock time in ``zone``."""
    return unix_seconds(from_utc_timestamp(timestamp, zone))


def offset_seconds(timestamp: Column, zone: str) -> Column:
    """Return the UTC offset of ``zone`` at the timestamp, in seconds."""
    return local_epoch_seconds(timestamp, zone) - unix_seconds(timestamp)


def local_date(timestamp: Column, zone: str) -> Column:
    """Return the calendar date in ``zone``."""
    return date_from_unix_date(
        floor(local_epoch_seconds(timestamp, zone) / DAY_SECONDS).cast("int")
    )


def local_midnight(date: Column, zone: str) -> Column:
    """Return the timestamp at which ``date`` starts in ``zone``."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(date).cast("long") * DAY_SECONDS), zone
    )


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(date.cast("string"), "-", 2)


def hour_of_day(timestamp: Column, zone: str) -> Column:
    """Return the local hour of day (0 to 23) in ``zone``."""
    return (
        pmod(local_epoch_seconds(timestamp, zone), DAY_SECONDS) / HOUR_SECONDS
    ).cast("int")


def hour_number(timestamp: Column, zone: str) -> Column:
    """Return the index of the local hourly bucket containing the timestamp."""
    return floor(
        (unix_seconds(timestamp) + _sub_hour_offset(timestamp, zone)) / HOUR_SECONDS
    )


def hour_start(hour_index: Column, zone: str) -> Column:
    """Return the start timestamp of an hourly bucket, which is at :30 in UTC for zones such as India's."""
    utc_seconds = hour_index * HOUR_SECONDS
    return timestamp_seconds(
        utc_seconds - _sub_hour_offset(timestamp_seconds(utc_seconds), zone)
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / (HOUR_SECONDS * 1e6)


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add ``duration`` as elapsed time. Adding an interval would use calendar days in the session time zone."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def _sub_hour_offset(timestamp: Column, zone: str) -> Column:
    return pmod(offset_seconds(timestamp, zone), HOUR_SECONDS)
