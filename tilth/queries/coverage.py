"""Sensor coverage and gap queries. They do not use measured values, so no cleaning statistics are needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.operators import gaps, health, hourly, quality
from tilth.operators.localize import distinct_usable_readings, filter_usable_readings
from tilth.operators.partitioning import apply_per_series
from tilth.settings import DEFAULT_ZONE
from tilth.sources.archive import Archive


def hourly_counts(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count distinct readings per series and local hour."""
    raw_df = Archive(spark, data_dir).readings()
    return apply_per_series(
        raw_df,
        distinct_usable_readings,
        ["timestamp"],
        then=lambda df: hourly.hourly_counts(df, zone),
    )


def hourly_spine(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Build a time spine with one row per series and expected hour, for joining to other hourly data."""
    return gaps.hourly_spine(_load_usable_readings(spark, data_dir), zone)


def hourly_presence(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return one row per series and expected hour, flagging whether a reading is present."""
    return gaps.hourly_presence(_load_usable_readings(spark, data_dir), zone)


def time_gaps(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return series with gaps, ordered by missing hours descending."""
    return gaps.time_gaps(_load_usable_readings(spark, data_dir), zone)


def outage_intervals(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Group consecutive missing hours into outages with a start, end and duration."""
    return gaps.outage_intervals(_load_usable_readings(spark, data_dir), zone)


def daily_completeness(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the percentage of expected hourly readings received across all sensors, per type and local date."""
    return gaps.daily_completeness(_load_usable_readings(spark, data_dir), zone)


def reporting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each series' reporting interval and count missed reports against it instead of an hourly schedule."""
    return health.reporting_cadence(_load_usable_readings(spark, data_dir))


def time_coverage(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the time range covered by each sensor's readings."""
    return quality.time_coverage(
        _load_usable_readings(spark, data_dir),
        zone,
        start="timestamp_dt",
        end="timestamp_dt",
    )


def _load_usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_readings(Archive(spark, data_dir).readings())
