"""Queries for the transform stage and its post-cleaning steps: time zone conversion, calibration and range checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilth.operators import calibration
from tilth.operators.cleaning import nan_as_null
from tilth.operators.localize import (
    count_unparsable,
    localize,
    parse_timestamps,
    with_calendar,
)
from tilth.plans.transform import transform
from tilth.schema import SERIES_KEYS
from tilth.settings import DEFAULT_ZONE
from tilth.sources.archive import Archive

logger = logging.getLogger(__name__)


def normalize_timestamps(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = DEFAULT_ZONE,
    strict: bool = False,
) -> DataFrame:
    """Parse device timestamp strings and format them as local time with a UTC offset.

    Rows with unparsable timestamps are dropped and their count is logged; with ``strict`` they fail the job.
    """
    readings = (
        Archive(spark, data_dir)
        .readings()
        .withColumn("raw_timestamp", col("timestamp"))
    )
    if not strict and (unparsable_count := count_unparsable(readings)):
        logger.warning(
            "Dropping %d rows without a parsable timestamp", unparsable_count
        )
    localized_df = localize(parse_timestamps(readings, strict), zone)
    return localized_df.select(
        *SERIES_KEYS, "raw_timestamp", "timestamp", "timestamp_dt"
    )


def calendar_columns(
    spark: SparkSession, data_dir: str, *, zone: str = "America/New_York"
) -> DataFrame:
    """Derive each reading's local time, date, year, month and day. The default zone observes daylight saving time."""
    localized_df = localize(parse_timestamps(Archive(spark, data_dir).readings()), zone)
    return with_calendar(localized_df).select(
        *SERIES_KEYS, "timestamp", "timestamp_dt", "date", "year", "month", "day"
    )


def calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw reading in both device units (``raw_value``) and physical units (``value``)."""
    archive = Archive(spark, data_dir)
    calibrated_df = calibration.calibrate(
        nan_as_null(archive.readings()), archive.calibration()
    )
    return calibrated_df.select(
        "sensor_id", "timestamp", "reading_type", "raw_value", "value"
    )


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate raw readings and flag values outside the valid range for their reading type."""
    archive = Archive(spark, data_dir)
    rules = archive.rules()
    return (
        nan_as_null(archive.readings())
        .transform(calibration.calibrate, rules.calibration)
        .transform(calibration.flag_anomalies, rules.ranges)
        .select("sensor_id", "timestamp", "reading_type", "value", "anomalous_reading")
    )


def transform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, localize, calibrate and flag all readings, then add daily and rolling means per series."""
    archive = Archive(spark, data_dir)
    return transform(archive.readings(), archive.rules())
