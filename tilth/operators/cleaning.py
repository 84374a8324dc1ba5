"""Deduplication, removal of incomplete rows and battery level imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnan,
    lit,
    map_entries,
    map_from_entries,
    percentile_approx,
    sort_array,
)
from pyspark.sql.types import MapType

from tilth.functions.numbers import nan_to_null
from tilth.operators.median import exact_median
from tilth.schema import REQUIRED_COLUMNS, MEASURE_COLUMNS

MEDIAN_ACCURACY = 10_000


def nan_as_null(readings: DataFrame) -> DataFrame:
    """Replace NaN with null in every measure column."""
    return readings.withColumns(
        {name: nan_to_null(col(name)) for name in MEASURE_COLUMNS}
    )


def deduplicate(readings: DataFrame) -> DataFrame:
    """Drop duplicate rows, comparing all columns and treating NaN as null.

    Exclude lineage columns from the input, or a row delivered in two files will not be deduplicated.
    """
    # Spark cannot compare map columns, so compare their sorted entries instead.
    map_cols = [
        field.name for field in readings.schema if isinstance(field.dataType, MapType)
    ]
    comparable = nan_as_null(readings).withColumns(
        {name: sort_array(map_entries(name)) for name in map_cols}
    )
    return comparable.distinct().withColumns(
        {name: map_from_entries(name) for name in map_cols}
    )


def is_complete() -> Column:
    """Return whether a row has a sensor, timestamp, type and value. Empty strings count as present."""
    condition = ~isnan("value")
    for name in REQUIRED_COLUMNS:
        condition &= col(name).isNotNull()
    return condition


def drop_incomplete(readings: DataFrame) -> DataFrame:
    """Drop rows with a missing required value. The battery level is optional."""
    return readings.where(is_complete())


def battery_median(readings: DataFrame) -> float | None:
    """Return the exact median battery level across all sensors, or None if every level is missing."""
    return exact_median(nan_as_null(readings), "battery_level")


def fill_battery(readings: DataFrame, fill_value: float | None) -> DataFrame:
    """Impute missing battery levels with ``fill_value`` and flag the changed rows as ``imputed``."""
    battery_level = nan_to_null(col("battery_level"))
    return readings.withColumns(
        {
            "battery_level": coalesce(battery_level, lit(fill_value).cast("double")),
            "imputed": battery_level.isNull() & lit(fill_value is not None),
        }
    )


def fill_battery_approximately(
    readings: DataFrame, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Add ``filled_level``: the battery level or, if missing, the approximate median (rank error <= 1/accuracy)."""
    battery_level = nan_to_null(col("battery_level"))
    median = readings.agg(percentile_approx(battery_level, 0.5, accuracy)).scalar()
    return readings.withColumn("filled_level", coalesce(battery_level, median))
