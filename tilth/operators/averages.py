"""Daily and rolling means for each series.

Windows run over one row per series and date, so even the largest window partition is only a few thousand rows.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, pmod, unix_date

from tilth.functions.time_text import extract_utc_offset, format_timestamp_with_offset
from tilth.operators.lookup import GroupLookup
from tilth.operators.partitioning import get_rows_per_task
from tilth.schema import MEAN_COLUMNS, SERIES_KEYS, SERIES_DAY_KEYS
from tilth.settings import ROLLING_DAYS

_TASK_ASSIGNMENT_SCHEMA = pa.schema(
    dict.fromkeys(("_day", "_first_task", "_parts"), pa.int32())
)


def daily_means(readings: DataFrame) -> DataFrame:
    """Compute ``daily_avg_value`` and ``daily_record_count`` per series and local date."""
    return readings.groupBy(*SERIES_DAY_KEYS).agg(
        avg("value").alias("daily_avg_value"),
        count("*").alias("daily_record_count"),
    )


def with_rolling_mean(daily: DataFrame) -> DataFrame:
    """Add ``rolling_7day_avg``: the unweighted mean of the last seven observed daily means, regardless of date gaps."""
    return daily.withColumn(
        "rolling_7day_avg", avg("daily_avg_value").over(_rolling_window())
    )


def with_calendar_mean(daily: DataFrame) -> DataFrame:
    """Add ``calendar_7day_avg`` and ``days_observed``, both over the last seven calendar days."""
    week_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(unix_date("date"))
        .rangeBetween(1 - ROLLING_DAYS, 0)
    )
    return daily.withColumns(
        {
            "days_observed": count("*").over(week_window).cast("int"),
            "calendar_7day_avg": avg("daily_avg_value").over(week_window),
        }
    )


def with_revised_means(daily: DataFrame) -> DataFrame:
    """Add the rolling mean and a ``revised`` flag. ``daily`` must hold whole series and a ``changed`` flag.

    A changed date marks itself and its series' next six observed dates as revised. A date that has lost all its
    readings (null count) does the same, but no longer counts as observed.
    """
    observed_window = _rolling_window(col("daily_record_count").isNull())
    revised = daily.withColumn(
        "revised", F.max("changed").over(_rolling_window())
    ).drop("changed")
    return revised.withColumn(
        "rolling_7day_avg", avg("daily_avg_value").over(observed_window)
    )


def build_means_lookup(means: DataFrame) -> GroupLookup:
    """Build a lookup for joining daily means back onto their readings."""
    return GroupLookup(means, SERIES_DAY_KEYS, weight="daily_record_count")


def attach_means(readings: DataFrame) -> DataFrame:
    """Add the series' daily mean, daily count and rolling mean to each reading in a single join."""
    return build_means_lookup(with_rolling_mean(daily_means(readings))).attach(readings)


def attach_means_by_date(
    readings: DataFrame, lookup: GroupLookup | None = None
) -> tuple[DataFrame, bool]:
    """Join means onto localized readings and return the result and whether it is already partitioned for writing.

    Means that are too large to broadcast would shuffle the readings twice: for the join and for the date-partitioned
    write. Instead, both sides are shuffled once to the task that writes their date and sensor and hash-joined there.
    Skewed series-days that exceed one task's row limit use a broadcast join and are rebalanced by size.

    The means are computed from ``readings`` unless ``lookup`` is given, which must cover all of their series-days.
    """
    lookup = lookup or build_means_lookup(with_rolling_mean(daily_means(readings)))
    if lookup.is_broadcast:
        return lookup.attach(readings), False

    join_keys = list(SERIES_DAY_KEYS)
    is_skewed = col("daily_record_count") > get_rows_per_task(readings.sparkSession)
    skewed_means = lookup.table.where(is_skewed)
    regular_means = lookup.table.where(~is_skewed)
    if skewed_means.isEmpty():
        return _repartition_with_means(readings, regular_means), True
    regular_readings = readings.join(broadcast(skewed_means), join_keys, "left_anti")
    skewed_readings = readings.join(broadcast(skewed_means), join_keys).hint(
        "rebalance", "date"
    )
    return (
        _repartition_with_means(regular_readings, regular_means).unionByName(
            skewed_readings
        ),
        True,
    )


def sort_by_series_and_date(daily: DataFrame) -> DataFrame:
    """Order a final result by sensor, type and date."""
    return daily.orderBy(*SERIES_DAY_KEYS)


def _repartition_with_means(readings: DataFrame, means: DataFrame) -> DataFrame:
    """Co-partition and join readings and means. Large dates are split across tasks by sensor; small ones share a task.

    The timestamp string is the widest column, so only its UTC offset is shuffled and the string is rebuilt afterwards.
    """
    spark = readings.sparkSession
    rows_per_task = get_rows_per_task(readings.sparkSession)
    daily_counts = sorted(
        means.groupBy(unix_date("date")).agg(F.sum("daily_record_count")).collect()
    )
    rows_per_core = (
        sum(num_rows for _, num_rows in daily_counts)
        / spark.sparkContext.defaultParallelism
    )
    assignments, num_tasks, remaining_capacity = [], 0, 0
    for day, num_rows in daily_counts:
        num_splits = math.ceil(num_rows / rows_per_task)
        if num_rows > remaining_capacity:
            num_tasks, remaining_capacity = num_tasks + num_splits, min(
                rows_per_task, rows_per_core
            )
        remaining_capacity -= num_rows
        assignments.append(
            {"_day": day, "_first_task": num_tasks - num_splits, "_parts": num_splits}
        )

    task_lookup = broadcast(
        spark.createDataFrame(
            pa.Table.from_pylist(assignments, _TASK_ASSIGNMENT_SCHEMA)
        )
    )
    task_id = col("_first_task") + pmod(F.hash("sensor_id"), col("_parts"))

    def partition_by_task(df: DataFrame) -> DataFrame:
        assigned = df.join(task_lookup, unix_date("date") == col("_day")).select(
            *df.columns, task_id.alias("_task")
        )
        return assigned.repartitionById(max(num_tasks, 1), "_task")

    return (
        partition_by_task(
            readings.withColumn("timestamp", extract_utc_offset(col("timestamp")))
        )
        .join(
            partition_by_task(means.select(*SERIES_DAY_KEYS, *MEAN_COLUMNS)).hint(
                "shuffle_hash"
            ),
            ["_task", *SERIES_DAY_KEYS],
            "left",
        )
        .withColumn(
            "timestamp",
            format_timestamp_with_offset(col("timestamp_dt"), col("timestamp")),
        )
        .select(*readings.columns, *MEAN_COLUMNS)
    )


def _rolling_window(*extra_keys: Column) -> WindowSpec:
    return (
        Window.partitionBy(*SERIES_KEYS, *extra_keys)
        .orderBy("date")
        .rowsBetween(1 - ROLLING_DAYS, 0)
    )
