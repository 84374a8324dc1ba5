"""Data quality checks for the quality report.

:func:`series_profile` scans a transformed batch once and returns one row per series. The report's other metrics
are derived from that profile.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import NumericType

from tilth.functions.clock import hours_between
from tilth.functions.numbers import nan_to_null, percent
from tilth.functions.time_text import (
    is_malformed_local_timestamp,
    format_local_timestamp,
)
from tilth.operators.calibration import filter_out_of_range
from tilth.operators.gaps import hour_blocks, hour_coverage
from tilth.schema import MEASURE_COLUMNS
from tilth.settings import RuleSet

# Data type issue messages, keyed by column name.
TYPE_ISSUES = {
    "timestamp": "Invalid timestamp format",
    "value": "Value column is not numeric",
    "battery_level": "Battery level column is not numeric",
}


def series_profile(readings: DataFrame, zone: str) -> DataFrame:
    """Profile each series of a transformed batch: counts, value and time ranges, hourly coverage and data type errors."""
    counts, minima, maxima = _profile_aggregates(readings)
    blocks = hour_blocks(readings, zone, *_alias_aggregates(counts | minima | maxima))
    return hour_coverage(
        blocks,
        *[F.sum(name).alias(name) for name in counts],
        *[F.min(name).alias(name) for name in minima],
        *[F.max(name).alias(name) for name in maxima],
    )


def type_profile(readings: DataFrame) -> DataFrame:
    """Profile each reading type. Cheaper than :func:`series_profile` when only per-type metrics are needed."""
    counts, minima, maxima = _profile_aggregates(readings)
    return readings.groupBy("reading_type").agg(
        *_alias_aggregates(counts | minima | maxima)
    )


def overview(series_counts: DataFrame) -> DataFrame:
    """Aggregate per-series ``total_rows`` into exactly one row: record count, sensor count and sorted reading types."""
    return series_counts.agg(
        coalesce(F.sum("total_rows"), lit(0)).alias("total_records"),
        count_distinct("sensor_id").alias("unique_sensors"),
        sort_array(collect_set("reading_type")).alias("reading_types"),
    )


def type_issues(profile: DataFrame) -> DataFrame:
    """Return one row per column that contains malformed timestamps or non-numeric measures."""
    issue_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(message).alias("issue"),
            F.sum(f"bad_{name}").alias("bad_values"),
        )
        for name, message in TYPE_ISSUES.items()
    ]
    return (
        profile.agg(array(*issue_structs).alias("findings"))
        .select(inline("findings"))
        .where("bad_values > 0")
    )


def range_issues(profile: DataFrame, ranges: RuleSet) -> DataFrame:
    """Return up to two rows per type, one for each ``actual`` min or max that violates its ``expected`` bound."""
    value_ranges = profile.groupBy("reading_type").agg(
        F.min("min_value").alias("min"), F.max("max_value").alias("max")
    )
    return (
        filter_out_of_range(
            value_ranges.unpivot("reading_type", ["min", "max"], "extreme", "value"),
            ranges,
        )
        .where(col("side") == col("extreme"))
        .select("reading_type", "side", col("value").alias("actual"), "expected")
    )


def type_shares(profile: DataFrame) -> DataFrame:
    """Return each reading type's row count, with the count and percentage of missing values and anomalies."""
    total = F.sum("total_rows")
    missing = F.sum("missing_rows")
    anomalies = F.sum("anomaly_rows")
    return profile.groupBy("reading_type").agg(
        total.alias("total_rows"),
        missing.alias("missing_rows"),
        percent(missing, total).alias("missing_pct"),
        anomalies.alias("anomaly_rows"),
        percent(anomalies, total).alias("anomaly_pct"),
    )


def missing_value_rate(readings: DataFrame, *by: str) -> DataFrame:
    """Return the count and percentage of missing values in raw readings, per reading type within each ``by`` group."""
    total = count("*")
    missing = count_if(nan_to_null(col("value")).isNull())
    return (
        readings.where(col("reading_type").isNotNull())
        .groupBy(*by, "reading_type")
        .agg(
            total.alias("total_rows"),
            missing.alias("missing_rows"),
            percent(missing, total).alias("missing_pct"),
        )
    )


def time_coverage(
    df: DataFrame, zone: str, start: str = "first_reading", end: str = "last_reading"
) -> DataFrame:
    """Return each sensor's earliest ``start`` and latest ``end`` in local time, and the duration in hours."""
    first, last = col("first"), col("last")
    return (
        df.groupBy("sensor_id")
        .agg(F.min(start).alias("first"), F.max(end).alias("last"))
        .select(
            "sensor_id",
            format_local_timestamp(first, zone, offset_separator=":").alias(
                "start_time"
            ),
            format_local_timestamp(last, zone, offset_separator=":").alias("end_time"),
            hours_between(first, last).alias("duration_hours"),
        )
    )


def _profile_aggregates(
    readings: DataFrame,
) -> tuple[dict[str, Column], dict[str, Column], dict[str, Column]]:
    """Return the profile's aggregate expressions, grouped by how they roll up: counts, minima and maxima."""
    value = nan_to_null(col("value").try_cast("double"))
    counts = {
        "total_rows": count("*"),
        "missing_rows": count_if(value.isNull()),
        "anomaly_rows": count_if("anomalous_reading"),
        "bad_timestamp": count_if(is_malformed_local_timestamp(col("timestamp"))),
    }
    for name in MEASURE_COLUMNS:
        is_numeric = isinstance(readings.schema[name].dataType, NumericType)
        counts[f"bad_{name}"] = lit(0) if is_numeric else count(name)
    minima = {"min_value": F.min(value), "first_reading": F.min("timestamp_dt")}
    maxima = {"max_value": F.max(value), "last_reading": F.max("timestamp_dt")}
    return counts, minima, maxima


def _alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]
