"""Per-sensor maintenance metrics: overall health, clock faults and reporting cadence."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lag,
    lit,
    struct,
    unix_seconds,
    when,
)

from tilth.functions.clock import DAY_SECONDS, HOUR_SECONDS, hours_between
from tilth.functions.numbers import nan_to_null
from tilth.functions.time_text import try_parse_timestamp
from tilth.operators.partitioning import repartition_by_size, apply_per_series
from tilth.schema import SERIES_KEYS
from tilth.storage.scratch import stage

# An event time further ahead of or behind its arrival time than these limits indicates a faulty device clock.
MAX_CLOCK_AHEAD = timedelta(hours=1)
MAX_CLOCK_BEHIND = timedelta(days=180)

# Commonly configured device reporting intervals, in seconds.
COMMON_INTERVAL_SECONDS = [
    *(minutes * 60 for minutes in (1, 2, 5, 10, 15, 20, 30)),
    *(hours * HOUR_SECONDS for hours in (1, 2, 3, 4, 6, 8, 12, 24)),
]


def sensor_health(raw: DataFrame, profile: DataFrame) -> DataFrame:
    """Return row and anomaly counts, missing hours, last reading time and last known battery level per sensor.

    Args:
        raw: The raw readings. A sensor is included even if cleaning drops all of its rows.
        profile: :func:`~tilth.operators.quality.series_profile` of the same readings after transformation.
    """
    sensor_stats = profile.groupBy("sensor_id").agg(
        F.sum("total_rows").alias("final_rows"),
        F.sum("anomaly_rows").alias("anomaly_rows"),
        F.sum("missing_hours").alias("missing_hours"),
        F.max("last_reading").alias("last_reading"),
    )
    count_columns = ["final_rows", "anomaly_rows", "missing_hours"]
    return (
        _raw_activity(raw)
        .join(sensor_stats, "sensor_id", "left")
        .fillna(0, count_columns)
        .select(
            "sensor_id",
            "raw_rows",
            *count_columns,
            "last_reading",
            "last_battery_level",
        )
    )


def clock_faults(
    raw: DataFrame,
    max_ahead: timedelta = MAX_CLOCK_AHEAD,
    max_behind: timedelta = MAX_CLOCK_BEHIND,
) -> DataFrame:
    """Return the row count, arrival range and clock offset range per sensor and ``fault`` (ahead, behind or unparsable).

    Device timestamps are compared with the file's arrival time. Incorrect timestamps pass every other check, but
    they create spurious date partitions and account for most missing hours.
    """
    lead_hours = col("lead_hours")
    one_hour = timedelta(hours=1)
    fault = (
        when(lead_hours.isNull(), "unparsable")
        .when(lead_hours > max_ahead / one_hour, "ahead")
        .when(lead_hours < -max_behind / one_hour, "behind")
    )
    return (
        raw.dropna(subset=["sensor_id", "timestamp"])
        .withColumn(
            "lead_hours",
            hours_between(col("arrived_at"), try_parse_timestamp(col("timestamp"))),
        )
        .withColumn("fault", fault)
        .groupBy("sensor_id", "fault")
        .agg(
            count("fault").alias("row_count"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            F.min(lead_hours).alias("min_lead_hours"),
            F.max(lead_hours).alias("max_lead_hours"),
        )
        .where(col("row_count") > 0)
    )


def reporting_cadence(readings: DataFrame) -> DataFrame:
    """Return the typical reporting interval and the number of received and missed reports per series.

    The gap check assumes hourly readings, so it reports false gaps for a sensor on a six-hour interval and misses
    data loss for one on a 15-minute interval. The typical interval is the lower median of the intervals between
    distinct timestamps, so series with fewer than two are omitted. To allow for clock jitter, a median within 10% of
    a value in ``COMMON_INTERVAL_SECONDS`` is rounded to that value.
    """
    interval = col("step")
    series_window = Window.partitionBy(*SERIES_KEYS)
    in_upper_half = 2 * F.sum("count").over(series_window.orderBy("step")) >= F.sum(
        "count"
    ).over(series_window)
    matching_intervals = F.filter(
        lit(COMMON_INTERVAL_SECONDS),
        lambda seconds: 10 * F.abs(seconds - col("median")) <= seconds,
    )
    missed_reports = greatest(
        F.round(interval / col("usual_step_seconds")).cast("long") - 1, lit(0)
    )
    return (
        _count_intervals(readings)
        .withColumn("upper_step", when(in_upper_half, interval))
        .withColumn("median", F.min("upper_step").over(series_window))
        .withColumn(
            "usual_step_seconds", coalesce(get(matching_intervals, 0), "median")
        )
        .groupBy(*SERIES_KEYS, "usual_step_seconds")
        .agg(
            (F.sum("count") + 1).alias("reports"),
            F.sum(col("count") * missed_reports).alias("missed_reports"),
        )
    )


def _count_intervals(readings: DataFrame) -> DataFrame:
    """Count the occurrences of each reporting interval (``step``, in seconds) per series.

    Intervals are computed within each day and then across day boundaries, so no task sorts an entire series.
    """
    epoch_seconds = col("second")

    def count_intraday_intervals(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .withColumn("day", floor(epoch_seconds / DAY_SECONDS))
            .withColumn(
                "step",
                epoch_seconds
                - lag(epoch_seconds).over(
                    Window.partitionBy(*SERIES_KEYS, "day").orderBy(epoch_seconds)
                ),
            )
            .groupBy(*SERIES_KEYS, "day", "step")
            .agg(
                count("*").alias("count"),
                F.min(epoch_seconds).alias("first"),
                F.max(epoch_seconds).alias("last"),
            )
        )

    timestamps = readings.select(
        *SERIES_KEYS, unix_seconds("timestamp_dt").alias("second")
    )
    intraday_counts = stage(
        apply_per_series(timestamps, count_intraday_intervals), "steps"
    )
    daily_bounds = intraday_counts.groupBy(*SERIES_KEYS, "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    cross_day_interval = col("first") - lag("last").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("day")
    )
    intervals = intraday_counts.select(*SERIES_KEYS, "step", "count").union(
        daily_bounds.select(*SERIES_KEYS, cross_day_interval, lit(1))
    )
    intervals = repartition_by_size(
        intervals.where(col("step").isNotNull()), intraday_counts.count(), *SERIES_KEYS
    )
    return intervals.groupBy(*SERIES_KEYS, "step").agg(F.sum("count").alias("count"))


def _raw_activity(raw: DataFrame) -> DataFrame:
    battery_levels = raw.where(col("sensor_id").isNotNull()).select(
        "sensor_id",
        (-unix_seconds(try_parse_timestamp(col("timestamp")))).alias("age"),
        nan_to_null(col("battery_level")).alias("level"),
    )
    valid_measurement = when(
        col("age").isNotNull() & col("level").isNotNull(), struct("age", "level")
    )
    return battery_levels.groupBy("sensor_id").agg(
        count("*").alias("raw_rows"),
        F.min(valid_measurement)["level"].alias("last_battery_level"),
    )
