"""Parse device timestamp strings and convert them to local times and dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, dayofmonth, lit, month, when, year

from tilth.functions.clock import local_date
from tilth.functions.time_text import (
    is_valid_timestamp,
    parse_timestamp,
    format_local_timestamp,
    try_parse_timestamp,
    raise_parse_error,
)
from tilth.operators.cleaning import deduplicate, drop_incomplete, nan_as_null
from tilth.settings import Rules


def parse_timestamps(
    readings: DataFrame, strict: bool = False, extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse ``timestamp`` into ``timestamp_dt`` at second precision and drop rows that fail to parse.

    With ``strict``, an unparsable timestamp fails the job instead.
    """
    raw_timestamp = col("timestamp")
    if extra_formats:
        parsed_timestamp = try_parse_timestamp(raw_timestamp, extra_formats)
        is_valid = parsed_timestamp.isNotNull()
    else:
        # Validating separately is cheaper, because filtering on the parsed value would parse each string twice.
        parsed_timestamp = parse_timestamp(raw_timestamp)
        is_valid = is_valid_timestamp(raw_timestamp)
    predicate = (
        when(is_valid, True).otherwise(raise_parse_error(raw_timestamp))
        if strict
        else is_valid
    )
    return readings.where(predicate).withColumn("timestamp_dt", parsed_timestamp)


def count_unparsable(readings: DataFrame) -> int:
    """Count the rows that :func:`parse_timestamps` drops when no extra formats are given."""
    return readings.where(
        ~coalesce(is_valid_timestamp(col("timestamp")), lit(False))
    ).count()


def filter_usable_readings(
    readings: DataFrame, rules: Rules | None = None
) -> DataFrame:
    """Keep complete rows with a valid timestamp and add ``timestamp_dt``. Does not deduplicate; supports streaming."""
    rules = rules or Rules()
    return parse_timestamps(
        nan_as_null(drop_incomplete(readings)),
        rules.strict_timestamps,
        rules.timestamp_formats,
    )


def distinct_usable_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate, then apply :func:`filter_usable_readings`. Equal timestamps in different formats remain distinct."""
    return filter_usable_readings(deduplicate(readings))


def with_local_date(readings: DataFrame, zone: str) -> DataFrame:
    """Add the ``date`` of ``timestamp_dt`` in ``zone``."""
    return readings.withColumn("date", local_date(col("timestamp_dt"), zone))


def localize(readings: DataFrame, zone: str) -> DataFrame:
    """Rewrite ``timestamp`` of parsed readings as local time with its UTC offset, and add the local ``date``."""
    return with_local_date(readings, zone).withColumn(
        "timestamp", format_local_timestamp(col("timestamp_dt"), zone)
    )


def with_calendar(readings: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` columns derived from the local date."""
    return readings.withColumns(
        {"year": year("date"), "month": month("date"), "day": dayofmonth("date")}
    )
