"""Build hourly, daily, per-series and monthly summaries, and incrementally merge new batches into stored ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from tilth.functions.clock import hour_number, hour_start
from tilth.functions.numbers import sample_std
from tilth.operators.localize import with_calendar
from tilth.schema import (
    BIGINT,
    DATE,
    DOUBLE,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_SCHEMA,
    TIMESTAMP,
    struct,
)

DAILY_SUMMARY_SCHEMA = struct(
    struct(date=DATE),
    SERIES_SCHEMA,
    avg_value=DOUBLE,
    min_value=DOUBLE,
    max_value=DOUBLE,
    record_count=BIGINT,
    anomaly_count=BIGINT,
    avg_battery_level=DOUBLE,
)

SENSOR_SUMMARY_SCHEMA = struct(
    SERIES_SCHEMA,
    avg_value=DOUBLE,
    std_value=DOUBLE,
    min_value=DOUBLE,
    max_value=DOUBLE,
    total_anomalies=BIGINT,
    first_reading=TIMESTAMP,
    last_reading=TIMESTAMP,
)

# Stored rows also track the weight of each mean and the ID of the last merged batch.
STORED_DAILY_SCHEMA = struct(
    DAILY_SUMMARY_SCHEMA, battery_count=BIGINT, batch_id=BIGINT
)
STORED_SENSOR_SCHEMA = struct(
    SENSOR_SUMMARY_SCHEMA, record_count=BIGINT, batch_id=BIGINT
)

# The hourly key includes the batch ID, so re-archiving overwrites existing rows and a late-arriving batch adds new ones.
HOURLY_KEY_SCHEMA = struct(
    SERIES_SCHEMA, date=DATE, hour_start=TIMESTAMP, batch_id=BIGINT
)
STORED_HOURLY_SCHEMA = struct(
    HOURLY_KEY_SCHEMA,
    avg_value=DOUBLE,
    std_value=DOUBLE,
    min_value=DOUBLE,
    max_value=DOUBLE,
    record_count=BIGINT,
    anomaly_count=BIGINT,
    avg_battery_level=DOUBLE,
    battery_count=BIGINT,
    first_reading=TIMESTAMP,
    last_reading=TIMESTAMP,
)


def summarize_days(readings: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate one batch into value, anomaly and battery statistics per series and local date."""
    return readings.groupBy("date", *SERIES_KEYS).agg(
        *_value_statistics(),
        count_if("anomalous_reading").alias("anomaly_count"),
        *_battery_statistics(),
        lit(batch_id).cast("long").alias("batch_id"),
    )


def summarize_series(readings: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate one batch into value statistics, anomaly count and first and last reading time per series."""
    return readings.groupBy(*SERIES_KEYS).agg(
        *_value_statistics(),
        sample_std(col("value")).alias("std_value"),
        count_if("anomalous_reading").alias("total_anomalies"),
        *_time_span(),
        lit(batch_id).cast("long").alias("batch_id"),
    )


def summarize_hours(readings: DataFrame, zone: str) -> DataFrame:
    """Aggregate stored readings per series, local hour and batch, keeping what the daily and sensor rollups need."""
    with_hour_start = readings.withColumn(
        "hour_start", hour_start(hour_number(col("timestamp_dt"), zone), zone)
    )
    return with_hour_start.groupBy(HOURLY_KEY_SCHEMA.names).agg(
        *_value_statistics(),
        sample_std(col("value")).alias("std_value"),
        count_if("anomalous_reading").alias("anomaly_count"),
        *_battery_statistics(),
        *_time_span(),
    )


def roll_up_days(hourly: DataFrame, batch_id: int) -> DataFrame:
    """Roll up :func:`summarize_hours` output to match :func:`summarize_days` on the underlying readings."""
    return hourly.groupBy("date", *SERIES_KEYS).agg(
        *pooled_value_statistics(),
        F.sum("anomaly_count").alias("anomaly_count"),
        _weighted_mean("avg_battery_level", "battery_count"),
        F.sum("battery_count").alias("battery_count"),
        lit(batch_id).cast("long").alias("batch_id"),
    )


def roll_up_series(hourly: DataFrame, batch_id: int) -> DataFrame:
    """Roll up :func:`summarize_hours` output to match :func:`summarize_series` on the underlying readings.

    Deviations are computed from the series mean to avoid catastrophic cancellation. The window for that mean
    contains only hourly aggregates, not individual readings.
    """
    record_count = col("record_count")
    series_window = Window.partitionBy(*SERIES_KEYS)
    mean = F.sum(col("avg_value") * record_count).over(series_window) / F.sum(
        record_count
    ).over(series_window)
    squared_deviations = (
        coalesce(col("std_value") ** 2 * (record_count - 1), lit(0.0))
        + (col("avg_value") - mean) ** 2 * record_count
    )
    sum_of_squares = when(F.max("max_value") - F.min("min_value") == 0, 0.0).otherwise(
        F.sum("squares")
    )
    return (
        hourly.withColumn("squares", squared_deviations)
        .groupBy(*SERIES_KEYS)
        .agg(
            *pooled_value_statistics(),
            sqrt(try_divide(sum_of_squares, F.sum(record_count) - 1)).alias(
                "std_value"
            ),
            F.sum("anomaly_count").alias("total_anomalies"),
            F.min("first_reading").alias("first_reading"),
            F.max("last_reading").alias("last_reading"),
            lit(batch_id).cast("long").alias("batch_id"),
        )
    )


def pooled_value_statistics() -> list[Column]:
    """Return aggregate expressions that combine summary rows into an overall mean, min, max and record count."""
    return [
        _weighted_mean("avg_value", "record_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("record_count").alias("record_count"),
    ]


def summarize_months(readings: DataFrame) -> DataFrame:
    """Aggregate across all sensors per local calendar month and reading type, weighting every reading equally."""
    return (
        with_calendar(readings)
        .groupBy("year", "month", "reading_type")
        .agg(
            count_distinct("sensor_id").alias("sensor_count"),
            count("*").alias("record_count"),
            count_if("anomalous_reading").alias("anomaly_count"),
            avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def merge_day_summaries(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a later batch's :func:`summarize_days` output into the stored daily summary."""
    old, new = col("old"), col("new")
    merge_exprs = {
        **_merged_value_statistics(old, new),
        "anomaly_count": old["anomaly_count"] + new["anomaly_count"],
        "avg_battery_level": _pooled_mean(
            old, new, "avg_battery_level", "battery_count"
        ),
        "battery_count": old["battery_count"] + new["battery_count"],
    }
    return _merge(stored, batch, SERIES_DAY_KEYS, merge_exprs)


def merge_series_summaries(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a later batch's :func:`summarize_series` output into the stored sensor summary."""
    old, new = col("old"), col("new")
    value_stats = _merged_value_statistics(old, new)
    is_constant = value_stats["max_value"] - value_stats["min_value"] == 0
    merge_exprs = {
        **value_stats,
        "std_value": when(is_constant, 0.0).otherwise(_pooled_std(old, new)),
        "total_anomalies": old["total_anomalies"] + new["total_anomalies"],
        "first_reading": least(old["first_reading"], new["first_reading"]),
        "last_reading": greatest(old["last_reading"], new["last_reading"]),
    }
    return _merge(stored, batch, SERIES_KEYS, merge_exprs)


def _merge(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    merge_exprs: Mapping[str, Column],
) -> DataFrame:
    """Upsert via a full outer join. Rows that already include the batch are unchanged, so retries are idempotent."""
    merge_exprs = {**merge_exprs, "batch_id": col("new.batch_id")}
    old = stored.select(*keys, F.struct(*merge_exprs).alias("old"))
    new = batch.select(*keys, F.struct(*merge_exprs).alias("new"))
    merged = when(
        col("old.batch_id") < col("new.batch_id"),
        F.struct(*[expr.alias(name) for name, expr in merge_exprs.items()]),
    ).otherwise(coalesce("old", "new"))
    return (
        old.join(new, list(keys), "full")
        .select(*keys, merged.alias("merged"))
        .select(*keys, "merged.*")
    )


def _value_statistics() -> list[Column]:
    return [
        avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        count("*").alias("record_count"),
    ]


def _battery_statistics() -> list[Column]:
    return [
        avg("battery_level").alias("avg_battery_level"),
        count("battery_level").alias("battery_count"),
    ]


def _time_span() -> list[Column]:
    return [
        F.min("timestamp_dt").alias("first_reading"),
        F.max("timestamp_dt").alias("last_reading"),
    ]


def _weighted_mean(mean_column: str, count_column: str) -> Column:
    return try_divide(
        F.sum(col(mean_column) * col(count_column)), F.sum(count_column)
    ).alias(mean_column)


def _merged_value_statistics(old: Column, new: Column) -> dict[str, Column]:
    return {
        "avg_value": _pooled_mean(old, new, "avg_value", "record_count"),
        "min_value": least(old["min_value"], new["min_value"]),
        "max_value": greatest(old["max_value"], new["max_value"]),
        "record_count": old["record_count"] + new["record_count"],
    }


def _pooled_mean(old: Column, new: Column, mean_field: str, count_field: str) -> Column:
    weighted_mean = try_divide(
        old[mean_field] * old[count_field] + new[mean_field] * new[count_field],
        old[count_field] + new[count_field],
    )
    return coalesce(weighted_mean, old[mean_field], new[mean_field])


def _pooled_std(old: Column, new: Column) -> Column:
    """Merge standard deviations with the Chan-Golub-LeVeque pairwise update, which avoids catastrophic cancellation."""
    total_count = old["record_count"] + new["record_count"]
    ss_within = [
        coalesce(summary["std_value"] ** 2 * (summary["record_count"] - 1), lit(0.0))
        for summary in (old, new)
    ]
    ss_between = (
        (old["avg_value"] - new["avg_value"]) ** 2
        * old["record_count"]
        * new["record_count"]
        / total_count
    )
    return sqrt((ss_within[0] + ss_within[1] + ss_between) / (total_count - 1))
