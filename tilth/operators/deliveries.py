"""Data quality checks on deliveries: resent files, late arrivals, conflicting readings and inconsistent names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    first,
    lower,
    regexp_replace,
    struct,
    when,
)

from tilth.functions.clock import hours_between, local_date, format_month
from tilth.operators.cleaning import nan_as_null
from tilth.operators.median import exact_medians
from tilth.operators.partitioning import apply_per_series
from tilth.schema import READING_COLUMNS, SERIES_KEYS

LATE_AFTER_DAYS = 2


def arrival_month() -> Column:
    """Return the UTC calendar month of ``arrived_at`` as ``yyyy-MM``."""
    return format_month(local_date(col("arrived_at"), "UTC"))


def resent_files(deliveries: DataFrame) -> DataFrame:
    """Count the new and duplicate rows in each source file.

    Each distinct reading is attributed to its earliest delivery, with ties broken by the smallest file name.
    """
    new_row_counts = (
        apply_per_series(deliveries, _first_deliveries)
        .groupBy("source_file")
        .agg(count("*").alias("new_rows"))
    )
    return (
        deliveries.groupBy("source_file")
        .agg(count("*").alias("total_rows"))
        .join(new_row_counts, "source_file", "left")
        .fillna(0, "new_rows")
        .withColumns(
            {
                "repeated_rows": col("total_rows") - col("new_rows"),
                "fully_resent": col("new_rows") == 0,
            }
        )
    )


def conflicting_readings(deduplicated: DataFrame) -> DataFrame:
    """Return the timestamps at which a series still has multiple rows after exact duplicates are removed."""
    return (
        deduplicated.groupBy(*SERIES_KEYS, "timestamp_dt")
        .agg(
            count("*").alias("row_count"),
            count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(col("row_count") > 1)
    )


def name_variants(readings: DataFrame) -> DataFrame:
    """Find sensor ids and reading types that differ from a more common one only in case or surrounding whitespace.

    Names are matched exactly everywhere, so a variant forms a separate series and does not match its type's rules.
    """
    name_counts = (
        readings.unpivot([], list(SERIES_KEYS), "column_name", "name")
        .where(col("name").isNotNull())
        .groupBy("column_name", "name")
        .agg(count("*").alias("row_count"))
    )
    normalized_name = lower(regexp_replace("name", r"(?U)\A\s+|\s+\z", ""))
    frequency_window = Window.partitionBy("column_name", normalized_name).orderBy(
        desc("row_count"), "name"
    )
    return name_counts.withColumns(
        {
            "usual_name": first("name").over(frequency_window),
            "usual_row_count": first("row_count").over(frequency_window),
        }
    ).where(col("name") != col("usual_name"))


def late_arrivals(
    deliveries: DataFrame, zone: str, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the lag from event time to arrival time of parsed rows, per local arrival date.

    A row is late if it was measured at least ``late_after_days`` calendar days before it arrived. ``dates_reopened``
    counts the date partitions that a run must rewrite because of late rows.
    """
    lags = deliveries.select(
        local_date(col("arrived_at"), zone).alias("arrival_date"),
        local_date(col("timestamp_dt"), zone).alias("date"),
        hours_between(col("timestamp_dt"), col("arrived_at")).alias("lag"),
    )
    is_late = datediff("arrival_date", "date") >= late_after_days
    totals = lags.groupBy("arrival_date").agg(
        count("*").alias("row_count"),
        count_if(col("lag") < 0).alias("future_rows"),
        count_if(is_late).alias("late_rows"),
        count_distinct(when(is_late, col("date"))).alias("dates_reopened"),
        F.max("lag").alias("max_lag_hours"),
    )
    return totals.join(
        exact_medians(lags, "lag", by=["arrival_date"]), "arrival_date", "left"
    ).select(
        "arrival_date",
        "row_count",
        "future_rows",
        "late_rows",
        "dates_reopened",
        col("median").alias("median_lag_hours"),
        "max_lag_hours",
    )


def _first_deliveries(deliveries: DataFrame) -> DataFrame:
    # This aggregation is sort-based, and a leading hash key sorts much faster than ids with a common prefix.
    return (
        nan_as_null(deliveries)
        .groupBy(F.hash("sensor_id", "timestamp", "reading_type"), *READING_COLUMNS)
        .agg(F.min(struct("arrived_at", "source_file")).alias("first"))
        .select("first.source_file")
    )
