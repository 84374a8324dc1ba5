"""Hourly, daily, weekly and monthly aggregations of sensor values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.operators import hourly, sketches
from tilth.operators.averages import (
    daily_means,
    sort_by_series_and_date,
    with_calendar_mean,
    with_rolling_mean,
)
from tilth.operators.calibration import calibrate
from tilth.operators.localize import filter_usable_readings, with_local_date
from tilth.operators.summaries import summarize_months
from tilth.queries.inputs import load_prepared_readings
from tilth.schema import SERIES_DAY_KEYS
from tilth.settings import DEFAULT_ZONE
from tilth.sources.archive import Archive


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean value and reading count per series and local date, ordered by series and date."""
    readings, _ = load_prepared_readings(spark, data_dir)
    return sort_by_series_and_date(daily_means(readings))


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling mean of each series' last seven observed daily means, ordered by series and date."""
    readings, _ = load_prepared_readings(spark, data_dir)
    return sort_by_series_and_date(
        with_rolling_mean(daily_means(readings)).drop("daily_record_count")
    )


def calendar_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' rolling mean over seven calendar days, so stale pre-outage values are excluded."""
    readings, _ = load_prepared_readings(spark, data_dir)
    return with_calendar_mean(daily_means(readings)).select(
        *SERIES_DAY_KEYS, "days_observed", "calendar_7day_avg"
    )


def hourly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot temperature, humidity, soil moisture and light into one row per sensor and hour."""
    readings, rules = load_prepared_readings(spark, data_dir)
    return hourly.hourly_conditions(readings, rules.zone)


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to hourly values and linearly interpolate gaps of up to six hours."""
    readings, rules = load_prepared_readings(spark, data_dir)
    return hourly.fill_hourly_gaps(readings, rules.zone)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings across all sensors by reading type and local calendar month."""
    readings, _ = load_prepared_readings(spark, data_dir)
    return summarize_months(readings)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall quantiles of calibrated, uncapped values per reading type."""
    archive = Archive(spark, data_dir)
    readings = with_local_date(filter_usable_readings(archive.readings()), DEFAULT_ZONE)
    return sketches.value_quantiles(calibrate(readings, archive.calibration()))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall distinct sensor counts per reading type."""
    readings = filter_usable_readings(Archive(spark, data_dir).readings())
    return sketches.active_sensors(with_local_date(readings, DEFAULT_ZONE))
