"""Profile each raw input file before cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from tilth.operators.cleaning import nan_as_null
from tilth.schema import BIGINT, DOUBLE, READING_COLUMNS, SERIES_KEYS, STRING, struct

_MISSING_COLUMNS = tuple(f"missing_{name}" for name in READING_COLUMNS)

# Profile schemas, excluding the leading file name column.
VALUE_PROFILE_SCHEMA = struct(
    reading_type=STRING, min_value=DOUBLE, max_value=DOUBLE, row_count=BIGINT
)
FILE_PROFILE_SCHEMA = struct(
    total_records=BIGINT,
    unique_sensors=BIGINT,
    unique_reading_types=BIGINT,
    earliest_timestamp=STRING,
    latest_timestamp=STRING,
    **dict.fromkeys(_MISSING_COLUMNS, BIGINT),
    missing_cells=BIGINT,
)


def null_profile(readings: DataFrame, file_column: str) -> DataFrame:
    """Return each file's row count and the number of null or NaN values in each reading column."""
    counts = (
        nan_as_null(readings)
        .groupBy(file_column)
        .agg(count("*").alias("total_rows"), *_missing_counts())
    )
    return _with_missing_cells(counts)


def value_profile(readings: DataFrame, file_column: str) -> DataFrame:
    """Return the min and max raw value and the row count, including null values, per file and reading type."""
    return (
        nan_as_null(readings)
        .groupBy(file_column, "reading_type")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count("*").alias("row_count"),
        )
    )


def file_profile(readings: DataFrame, file_column: str) -> DataFrame:
    """Return the :func:`file_summary` columns together with the null counts of :func:`null_profile`."""
    # Multiple distinct counts make Spark duplicate the input rows, so pre-aggregate by series first.
    counts = (
        nan_as_null(readings)
        .groupBy(file_column, *SERIES_KEYS)
        .agg(count("*").alias("total_records"), *_missing_counts())
        .groupBy(file_column)
        .agg(
            F.sum("total_records").alias("total_records"),
            count_distinct("sensor_id").alias("unique_sensors"),
            count_distinct("reading_type").alias("unique_reading_types"),
            *[F.sum(name).alias(name) for name in _MISSING_COLUMNS],
        )
    )
    # String min/max needs a sort-based aggregation. Run separately, it sorts only by file, which matches the input order.
    timestamp_ranges = readings.groupBy(file_column).agg(
        F.min("timestamp").alias("earliest_timestamp"),
        F.max("timestamp").alias("latest_timestamp"),
    )
    return _with_missing_cells(counts).join(timestamp_ranges, file_column)


def file_summary(readings: DataFrame, file_column: str) -> DataFrame:
    """Return the row count, distinct sensor and type counts, and min and max raw timestamp string per file."""
    return file_profile(readings, file_column).drop(*_MISSING_COLUMNS, "missing_cells")


def _missing_counts() -> list[Column]:
    return [
        count_if(isnull(name)).alias(alias)
        for name, alias in zip(READING_COLUMNS, _MISSING_COLUMNS)
    ]


def _with_missing_cells(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "missing_cells", sum(col(name) for name in _MISSING_COLUMNS)
    )
