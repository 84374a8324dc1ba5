"""Maintenance jobs for published tables: recalibration, compaction and diagnostics."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    floor,
    lag,
    sequence,
    struct,
)

from tilth.concurrency import run_concurrently
from tilth.operators.averages import attach_means_by_date
from tilth.operators.calibration import calibrate, flag_anomalies
from tilth.operators.summaries import summarize_days, summarize_series
from tilth.schema import MEAN_COLUMNS, SERIES_DAY_KEYS
from tilth.settings import Rules
from tilth.storage.scratch import scratch_scope, stage
from tilth.storage.store import TIME_ORDER, Store
from tilth.storage.table import Table


def recalibrate(store: Store, rules: Rules) -> DataFrame:
    """Apply new calibration and ranges to the stored ``raw_value`` and recompute flags, means and summaries.

    Uploads are not reread and cleaning is not repeated, so an interrupted recalibration is safe to rerun. Later runs
    must use the new rules. Returns the old and new mean and anomaly count per series and date.
    """
    prepare_for_maintenance(store)
    if store.hourly_archive.partitions():
        raise RuntimeError(
            "Some readings have expired, so their anomalies cannot be counted again. Rebuild the store."
        )
    readings_table = store.readings
    old_summary_df = stage(store.daily_summary.read(), "before")
    last_batch_id = old_summary_df.agg(F.max("batch_id")).first()[0] or 0

    with scratch_scope(), store.changing_rules(rules):
        calibrated_df = calibrate(
            readings_table.read().drop(*MEAN_COLUMNS),
            rules.calibration,
            source="raw_value",
        )
        calibrated_df = flag_anomalies(calibrated_df, rules.ranges)
        (with_means_df, arranged), _ = run_concurrently(
            store.spark,
            lambda: attach_means_by_date(calibrated_df),
            lambda: _rewrite_summaries(store, calibrated_df, last_batch_id),
        )
        replace(readings_table, arranged=arranged).rewrite(with_means_df)
    return _compare_days(old_summary_df, readings_table.read())


def prepare_for_maintenance(store: Store) -> None:
    """Recover interrupted table rewrites before maintenance. Raise if the store has an unfinished batch."""
    if store.progress.unfinished():
        raise RuntimeError("A stopped run has to be finished first.")
    for table in (
        store.readings,
        store.daily_summary,
        store.sensor_summary,
        store.hourly_archive,
    ):
        table.recover()


def compact(table: Table, dates: Collection[str] | None = None) -> None:
    """Compact small files in the given date partitions (all by default), using the table's sort order."""
    table.recover()
    table.rewrite(table.read(dates))


def date_digest(readings_df: DataFrame) -> DataFrame:
    """Summarize published readings per date partition: row, sensor and anomaly counts, time range and mean."""
    return readings_df.groupBy("date", "year", "month", "day").agg(
        count("*").alias("row_count"),
        count_distinct("sensor_id").alias("sensor_count"),
        count_if("anomalous_reading").alias("anomaly_count"),
        F.min("timestamp_dt").alias("first_reading"),
        F.max("timestamp_dt").alias("last_reading"),
        avg("value").alias("avg_value"),
    )


def file_counts(table: Table) -> DataFrame:
    """Count the ``files`` in each date partition to identify candidates for compaction."""
    return (
        table.read_with_positions()
        .where(col("row_index") == 0)
        .groupBy("date")
        .agg(count("*").alias("files"))
    )


def file_layout(table: Table, rows_per_chunk: int = 10_000) -> DataFrame:
    """Return the time range and the counts of rows, sensors, ``files`` and out-of-order rows per date partition.

    A row is out of time order if it sorts before the previous row in the same file. Files are checked in overlapping
    chunks: each chunk also includes the last row of the previous one.
    """
    sort_key = struct(*TIME_ORDER)
    chunk_id, next_row_chunk_id = (
        floor((col("row_index") + offset) / rows_per_chunk) for offset in (0, 1)
    )
    prev_sort_key = lag(sort_key).over(
        Window.partitionBy("date", "file_name", "chunk").orderBy("row_index")
    )
    return (
        table.read_with_positions()
        .withColumn("chunk", explode(sequence(chunk_id, next_row_chunk_id)))
        .withColumn("out_of_order", sort_key < prev_sort_key)
        .where(col("chunk") == chunk_id)
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("sensor_id").alias("sensor_count"),
            F.min("timestamp_dt").alias("first_reading"),
            F.max("timestamp_dt").alias("last_reading"),
            count_if("out_of_order").alias("rows_out_of_order"),
            count_if(col("row_index") == 0).alias("files"),
        )
    )


def _rewrite_summaries(
    store: Store, readings_df: DataFrame, last_batch_id: int
) -> None:
    run_concurrently(
        store.spark,
        lambda: store.daily_summary.rewrite(summarize_days(readings_df, last_batch_id)),
        lambda: store.sensor_summary.rewrite(
            summarize_series(readings_df, last_batch_id)
        ),
    )


def _compare_days(old_summary_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    new_summary_df = readings_df.groupBy(*SERIES_DAY_KEYS).agg(
        avg("value").alias("new_avg_value"),
        count_if("anomalous_reading").alias("new_anomaly_count"),
        first("rolling_7day_avg").alias("rolling_7day_avg"),
    )
    return old_summary_df.join(new_summary_df, list(SERIES_DAY_KEYS)).select(
        *SERIES_DAY_KEYS,
        "record_count",
        col("avg_value").alias("old_avg_value"),
        "new_avg_value",
        col("anomaly_count").alias("old_anomaly_count"),
        "new_anomaly_count",
        "rolling_7day_avg",
    )
