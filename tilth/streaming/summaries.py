"""Streaming jobs that maintain per-series summaries. Late rows update the results; input is not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    col,
    count,
    desc,
    expr,
    lit,
    trunc,
    when,
)

from tilth.concurrency import run_concurrently
from tilth.functions.clock import hour_number, local_date
from tilth.operators import hourly
from tilth.operators.averages import daily_means, with_revised_means
from tilth.operators.calibration import calibrate, flag_anomalies
from tilth.operators.localize import filter_usable_readings, with_local_date
from tilth.schema import (
    BIGINT,
    DATE,
    DOUBLE,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_SCHEMA,
    struct,
)
from tilth.settings import ROLLING_DAYS, Rules
from tilth.storage.location import Location
from tilth.storage.scratch import stage
from tilth.storage.series_table import SeriesTable
from tilth.storage.store import table_by_month
from tilth.storage.table import Table, upsert_rows
from tilth.streaming.job import StreamJob, foreach_update_batch, flag_new_keys

# One row per series and month: `date` is the first of the month and `days` is a bitmask of the days with readings.
_CALENDAR_SCHEMA = struct(SERIES_SCHEMA, date=DATE, days=BIGINT)
_SPAN_SCHEMA = struct(
    SERIES_SCHEMA,
    first_hour=BIGINT,
    last_hour=BIGINT,
    actual_hours=BIGINT,
    batch_id=BIGINT,
)
_GAP_SCHEMA = struct(
    SERIES_SCHEMA, expected_hours=BIGINT, actual_hours=BIGINT, missing_hours=BIGINT
)


def hourly_summary(deliveries: DataFrame, output: Location, rules: Rules) -> StreamJob:
    """Build a job that maintains the count, mean, min and max of calibrated values per series and local hour."""
    hourly_df = hourly.hourly_summary(
        calibrate(filter_usable_readings(deliveries, rules), rules.calibration),
        rules.zone,
    )
    keys = [*SERIES_KEYS, "hour_start"]
    date_col = local_date(col("hour_start"), rules.zone).cast("string")
    table = Table(
        output / "table",
        hourly_df.schema,
        ["date"],
        order_by=keys,
        derived={"date": date_col},
    )
    return foreach_update_batch(
        hourly_df,
        output,
        lambda updates_df, _: table.upsert(updates_df, keys),
        table.read,
    )


def rolling_average(deliveries: DataFrame, output: Location, rules: Rules) -> StreamJob:
    """Build a job that maintains daily and rolling means of the calibrated values.

    Streaming does not support row-based windows, so the sink computes the rolling means. A calendar of observed days
    identifies the months an update can affect, so only those months are read.
    """
    readings_df = with_local_date(
        calibrate(filter_usable_readings(deliveries, rules), rules.calibration),
        rules.zone,
    )
    daily_df = daily_means(readings_df)
    table = SeriesTable(
        table_by_month(
            output / "table", struct(daily_df.schema, rolling_7day_avg=DOUBLE)
        )
    )
    calendar = SeriesTable(Table(output / "calendar", _CALENDAR_SCHEMA))
    month_start = trunc("date", "month")

    def update_rolling_means(updates_df: DataFrame, months_df: DataFrame) -> None:
        existing_df = table.read(
            table.files_of(_filter_affected_months(months_df))
        ).withColumn("changed", lit(False))
        merged_df = upsert_rows(
            existing_df,
            updates_df.withColumn("rolling_7day_avg", lit(None)),
            SERIES_DAY_KEYS,
        )
        rolling_df = table.placed(
            with_revised_means(
                merged_df.withColumnRenamed("rolling_7day_avg", "stored_mean")
            )
        )
        mean = when(col("revised"), col("rolling_7day_avg")).otherwise(
            col("stored_mean")
        )
        in_revised_file = F.max("revised").over(
            Window.partitionBy(month_start, "file_name")
        )
        table.replace(
            [],
            rolling_df.withColumns(
                {"rolling_7day_avg": mean, "wanted": in_revised_file}
            ).where("wanted"),
        )

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        updates_df, files = updates_df.withColumn(
            "changed", lit(True)
        ), calendar.files_of(updates_df)
        day_bits_df = updates_df.select(
            *SERIES_KEYS,
            month_start,
            expr("shiftleft(1L, dayofmonth(date))"),
            "changed",
        )
        months_df = (
            calendar.read(files)
            .withColumn("changed", lit(False))
            .union(day_bits_df)
            .groupBy(*SERIES_DAY_KEYS)
        )
        months_df = months_df.agg(
            bit_or("days").alias("days"), F.max("changed").alias("changed")
        )
        months_df = stage(months_df, "months")
        run_concurrently(
            output.spark,
            lambda: update_rolling_means(updates_df, months_df),
            lambda: calendar.replace(files, months_df),
        )

    return foreach_update_batch(daily_df, output, upsert_batch, table.read)


def time_gaps(deliveries: DataFrame, output: Location, rules: Rules) -> StreamJob:
    """Build a job that tracks series with missing hours. A series is removed once late readings fill all its gaps.

    The streaming state identifies new hours, so the sink only keeps a running total per series.
    """
    hours_df = filter_usable_readings(deliveries, rules).withColumn(
        "hour", hour_number(col("timestamp_dt"), rules.zone)
    )
    spans_table = SeriesTable(Table(output / "spans", _SPAN_SCHEMA))
    gaps_table = SeriesTable(Table(output / "table", _GAP_SCHEMA, order_by=SERIES_KEYS))

    def update_gap_counts(updates_df: DataFrame, batch_id: int) -> None:
        files = spans_table.files_of(updates_df.where("is_new"))
        existing_df = spans_table.read(files)
        new_spans_df = (
            updates_df.where("is_new")
            .groupBy(*SERIES_KEYS)
            .agg(F.min("hour"), F.max("hour"), count("*"), lit(batch_id))
        )
        unapplied_df = new_spans_df.join(
            existing_df.where(col("batch_id") >= batch_id),
            list(SERIES_KEYS),
            "left_anti",
        )
        agg_exprs = [
            F.min("first_hour"),
            F.max("last_hour"),
            F.sum("actual_hours"),
            F.max("batch_id"),
        ]
        spans_table.replace(
            files,
            existing_df.union(unapplied_df)
            .groupBy(*SERIES_KEYS)
            .agg(*agg_exprs)
            .toDF(*_SPAN_SCHEMA.names),
        )

        expected_hours = col("last_hour") - col("first_hour") + 1
        count_cols = {
            "expected_hours": expected_hours,
            "missing_hours": expected_hours - col("actual_hours"),
        }
        gaps_table.replace(
            files,
            spans_table.read(files)
            .withColumns(count_cols)
            .where(col("missing_hours") > 0),
        )

    return foreach_update_batch(
        flag_new_keys(hours_df, [*SERIES_KEYS, "hour"]),
        output,
        update_gap_counts,
        gaps_table.read,
    )


def sensor_status(deliveries: DataFrame, output: Location, rules: Rules) -> StreamJob:
    """Build a job that maintains each series' latest reading by event time, along with its ``rows_seen`` count.

    An older reading never replaces a newer one. Ties are broken by latest arrival, then highest raw value, then
    highest battery level.
    """
    latest_reading = F.max(
        F.struct("timestamp_dt", "arrived_at", "value", "battery_level")
    )
    status_df = (
        filter_usable_readings(deliveries, rules)
        .groupBy(*SERIES_KEYS)
        .agg(latest_reading.alias("latest"), count("*").alias("rows_seen"))
        .select(*SERIES_KEYS, "latest.*", "rows_seen")
        .transform(calibrate, rules.calibration)
        .transform(flag_anomalies, rules.ranges)
        .select(
            *SERIES_KEYS,
            "timestamp_dt",
            "value",
            "anomalous_reading",
            "battery_level",
            "rows_seen",
        )
    )
    table = SeriesTable(Table(output / "table", status_df.schema, order_by=SERIES_KEYS))
    return foreach_update_batch(
        status_df,
        output,
        lambda updates_df, _: table.upsert(updates_df, SERIES_KEYS),
        table.read,
    )


def _filter_affected_months(months_df: DataFrame) -> DataFrame:
    """Return the calendar months separated from a ``changed`` month of their series by fewer than six observed days."""
    day_count = bit_count("days")
    is_affected = col("changed")
    for col_name, sort_order in (
        ("forwards", asc("date")),
        ("backwards", desc("date")),
    ):
        running_window = Window.partitionBy(*SERIES_KEYS).orderBy(sort_order)
        months_df = months_df.withColumn(
            col_name, F.sum(day_count).over(running_window)
        )
        total_at_last_change = F.max(when(col("changed"), col(col_name))).over(
            running_window
        )
        is_affected |= (
            col(col_name) - day_count - total_at_last_change < ROLLING_DAYS - 1
        )
    return months_df.withColumn("near", is_affected).where("near")
