"""Remaining battery life estimation for each sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lag,
    regr_intercept,
    regr_slope,
    when,
)

SWAP_RISE_THRESHOLD = 20.0
MIN_DAYS = 3
MIN_DRAIN_PER_DAY = 0.001


def fit_battery_drain(
    readings: DataFrame,
    swap_threshold: float = SWAP_RISE_THRESHOLD,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Fit a linear trend to each sensor's daily mean battery level since its last swap and estimate ``days_left``.

    A rise in the daily mean of more than ``swap_threshold`` marks a battery swap. That date mixes two batteries, so
    the fit starts after it. Only measured levels from 0 to 100 should count, so pass readings that have a ``date``
    column and no imputed levels.
    """
    sensor_window = Window.partitionBy("sensor_id")
    is_swap = (
        col("level") - lag("level").over(sensor_window.orderBy("date")) > swap_threshold
    )
    daily_levels = (
        readings.where(
            col("sensor_id").isNotNull() & col("battery_level").between(0, 100)
        )
        .groupBy("sensor_id", "date")
        .agg(avg("battery_level").alias("level"))
        .withColumn("swap", when(is_swap, col("date")))
        .withColumns(
            {
                "last_swap": F.max("swap").over(sensor_window),
                "days_from_last": datediff("date", F.max("date").over(sensor_window)),
            }
        )
    )
    slope = col("slope_per_day")
    return (
        daily_levels.where(col("last_swap").isNull() | (col("date") > col("last_swap")))
        .groupBy("sensor_id")
        .agg(
            count("*").alias("days_used"),
            F.max("date").alias("last_date"),
            regr_slope("level", "days_from_last").alias("slope_per_day"),
            regr_intercept("level", "days_from_last").alias("fitted_level"),
        )
        .where(col("days_used") >= min_days)
        .withColumn(
            "days_left", when(slope < -MIN_DRAIN_PER_DAY, col("fitted_level") / -slope)
        )
    )
