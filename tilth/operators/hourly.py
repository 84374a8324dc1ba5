"""Resample readings to local clock hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from tilth.functions.clock import hour_number, hour_start
from tilth.schema import SERIES_KEYS
from tilth.settings import STANDARD_TYPES

MAX_FILLED_HOURS = 6


def hourly_means(readings: DataFrame, zone: str) -> DataFrame:
    """Return the mean ``value`` and ``record_count`` per series and ``hour`` index."""
    return readings.groupBy(
        *SERIES_KEYS, hour_number(col("timestamp_dt"), zone).alias("hour")
    ).agg(
        avg("value").alias("value"),
        count("*").alias("record_count"),
    )


def hourly_counts(readings: DataFrame, zone: str) -> DataFrame:
    """Count readings per series and hour, identifying each hour by its start timestamp."""
    actual_hour = hour_start(col("hour"), zone).alias("actual_hour")
    return hourly_means(readings, zone).select(
        *SERIES_KEYS, actual_hour, "record_count"
    )


def hourly_summary(readings: DataFrame, zone: str) -> DataFrame:
    """Return the count, mean, min and max per series and ``hour_start``. Supports streaming DataFrames."""
    return (
        readings.groupBy(
            *SERIES_KEYS, hour_number(col("timestamp_dt"), zone).alias("hour")
        )
        .agg(
            count("*").alias("record_count"),
            avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn("hour", hour_start(col("hour"), zone))
        .withColumnRenamed("hour", "hour_start")
    )


def fill_hourly_gaps(
    readings: DataFrame, zone: str, max_hours: int = MAX_FILLED_HOURS
) -> DataFrame:
    """Return hourly means, with gaps of up to ``max_hours`` linearly interpolated and flagged as ``filled``."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    observed = hourly_means(readings, zone).withColumns(
        {
            "distance": lead("hour").over(series_window) - col("hour"),
            "next_value": lead("value").over(series_window),
        }
    )
    missing_hours = col("distance") - 1
    hour_offsets = sequence(
        lit(0), when(missing_hours <= max_hours, missing_hours).otherwise(0)
    )
    is_filled = col("step") > 0
    interpolated_value = col("value") + (col("next_value") - col("value")) * col(
        "step"
    ) / col("distance")
    return observed.withColumn("step", explode(hour_offsets)).select(
        *SERIES_KEYS,
        hour_start(col("hour") + col("step"), zone).alias("hour_start"),
        when(is_filled, interpolated_value).otherwise(col("value")).alias("value"),
        is_filled.alias("filled"),
    )


def hourly_conditions(
    readings: DataFrame, zone: str, reading_types: Sequence[str] = STANDARD_TYPES
) -> DataFrame:
    """Pivot to one row per sensor and hour, with a column for the mean of each of ``reading_types``."""
    reading_type = col("reading_type")
    return (
        readings.where(reading_type.isin(*reading_types))
        .groupBy("sensor_id", hour_number(col("timestamp_dt"), zone).alias("hour"))
        .agg(
            *[
                avg(when(reading_type == name, col("value"))).alias(name)
                for name in reading_types
            ],
            count("*").alias("record_count"),
            count_if("anomalous_reading").alias("anomaly_count"),
        )
        .withColumn("hour", hour_start(col("hour"), zone))
        .withColumnRenamed("hour", "hour_start")
    )
