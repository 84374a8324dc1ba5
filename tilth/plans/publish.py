"""Publish stage: write a prepared batch to the store.

Publishing is idempotent, so a run interrupted at any point is safe to retry. Batch IDs must be strictly
increasing.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tilth.concurrency import run_concurrently
from tilth.operators.averages import (
    attach_means_by_date,
    build_means_lookup,
    with_revised_means,
)
from tilth.operators.localize import with_calendar
from tilth.operators.lookup import GroupLookup
from tilth.operators.partitioning import get_skew_threshold, copartition_for_join
from tilth.operators.summaries import (
    merge_day_summaries,
    merge_series_summaries,
    summarize_days,
    summarize_series,
)
from tilth.plans.assess import QualityReport, assess
from tilth.plans.audit import audit_prepared_batch
from tilth.plans.transform import Batch
from tilth.schema import MEAN_COLUMNS, SERIES_KEYS, SERIES_DAY_KEYS
from tilth.settings import Rules
from tilth.storage.location import Location
from tilth.storage.report_csv import write_metrics_csv
from tilth.storage.scratch import stage
from tilth.storage.store import Store


def process_batch(
    store: Store,
    raw: DataFrame,
    batch_id: int,
    rules: Rules,
    report_file: Location,
    rebuild: bool = False,
    run_time: datetime | None = None,
) -> None:
    """Transform, assess, publish and audit a batch of raw readings. With ``rebuild``, it overwrites all history."""
    batch = Batch(raw, rules)
    prepared = batch.prepared()
    save_readings = replace_history if rebuild else add_to_history
    run_concurrently(
        store.spark,
        lambda: save_readings(store, prepared, batch_id),
        lambda: save_report(
            store, assess(prepared, rules, run_time), batch_id, report_file
        ),
        lambda: store.accounts.write(batch_id, audit_prepared_batch(batch)),
    )


def save_report(
    store: Store, report: QualityReport, batch_id: int, report_file: Location
) -> None:
    """Write the batch's full report to the store and overwrite the CSV with its headline metrics."""
    run_concurrently(
        store.spark,
        lambda: store.quality.write(batch_id, report.full()),
        lambda: write_metrics_csv(report.headline_metrics(), report_file),
    )


def replace_history(store: Store, prepared: DataFrame, batch_id: int) -> None:
    """Overwrite the readings table and both summary tables with the batch."""
    if archived_dates := store.hourly_archive.partitions():
        store.hourly_archive.retire(archived_dates)
    run_concurrently(
        store.spark,
        lambda: replace_readings(store, prepared, batch_id),
        lambda: replace_daily_summary(store, prepared, batch_id),
        lambda: replace_sensor_summary(store, prepared, batch_id),
    )


def replace_readings(store: Store, prepared: DataFrame, batch_id: int) -> None:
    """Overwrite the readings table, leaving no stale date partitions."""
    with_means_df, arranged = attach_means_by_date(prepared)
    readings_table = replace(store.readings, arranged=arranged)
    readings_table.overwrite(
        _with_storage_columns(with_means_df, batch_id).to(readings_table.schema)
    )


def replace_daily_summary(store: Store, prepared: DataFrame, batch_id: int) -> None:
    """Overwrite the daily summary (one row per series and date)."""
    store.daily_summary.overwrite(summarize_days(prepared, batch_id))


def replace_sensor_summary(store: Store, prepared: DataFrame, batch_id: int) -> None:
    """Overwrite the sensor summary (one row per series)."""
    store.sensor_summary.overwrite(summarize_series(prepared, batch_id))


def add_to_history(store: Store, prepared: DataFrame, batch_id: int) -> None:
    """Merge the batch into the readings table and both summary tables, recomputing the affected means."""
    if not store.readings.exists():
        replace_history(store, prepared, batch_id)
        return

    def merge_daily_summary_and_readings() -> None:
        summary_table = store.daily_summary
        days = stage(summarize_days(prepared, batch_id), "days")
        summary_table.recover()
        history_df = merge_day_summaries(read_series_history(store, days), days)
        means_lookup = build_revised_means_lookup(
            history_df.withColumn("changed", col("batch_id") >= batch_id)
        )
        run_concurrently(
            store.spark,
            lambda: summary_table.merge(days, _merge_daily_summary),
            lambda: revise_readings(store, means_lookup, batch_id, prepared),
        )

    run_concurrently(
        store.spark,
        merge_daily_summary_and_readings,
        lambda: merge_sensor_summary(store, prepared, batch_id),
    )


def merge_daily_summary(store: Store, prepared: DataFrame, batch_id: int) -> None:
    """Upsert the batch's series-days into the daily summary."""
    store.daily_summary.merge(
        stage(summarize_days(prepared, batch_id), "days"), _merge_daily_summary
    )


def merge_sensor_summary(store: Store, prepared: DataFrame, batch_id: int) -> None:
    """Upsert the batch's series into the sensor summary, reading only the existing summary and the batch."""
    store.sensor_summary.merge(
        summarize_series(prepared, batch_id), merge_series_summaries
    )


def read_series_history(store: Store, days: DataFrame) -> DataFrame:
    """Read the daily summary for the series in ``days`` and for any series with a skewed day.

    All dates are read because a rolling mean can depend on arbitrarily old ones.
    """
    history_df = store.daily_summary.read()
    skewed_df = history_df.where(col("record_count") > get_skew_threshold(store.spark))
    return history_df.join(
        days.select(*SERIES_KEYS).union(skewed_df.select(*SERIES_KEYS)),
        list(SERIES_KEYS),
        "left_semi",
    )


def build_revised_means_lookup(history_df: DataFrame) -> GroupLookup:
    """Build a lookup of the means affected by the ``changed`` days in a :func:`read_series_history` result.

    Affected means are flagged ``revised``, and the changed days themselves are flagged ``touched``. Skewed
    series-days are included even if unchanged, because their files may still be rewritten and the lookup can only
    avoid shuffling the groups it contains.
    """
    column_mapping = {
        "avg_value": "daily_avg_value",
        "record_count": "daily_record_count",
    }
    daily_df = history_df.select(
        *SERIES_DAY_KEYS, *column_mapping, "changed", col("changed").alias("touched")
    )
    means_df = with_revised_means(daily_df.withColumnsRenamed(column_mapping))
    is_skewed = col("daily_record_count") > get_skew_threshold(history_df.sparkSession)
    return build_means_lookup(means_df.where(col("revised") | is_skewed))


def revise_readings(
    store: Store,
    means_lookup: GroupLookup,
    batch_id: int,
    prepared: DataFrame | None = None,
) -> None:
    """Write the means from :func:`build_revised_means_lookup` and replace the batch's existing rows with ``prepared``.

    Only files containing a revised series-day are rewritten. The batch's rows are written to new files.
    """
    readings_table = store.readings
    readings_table.recover()
    revised_df = means_lookup.table.where("revised")
    day_files_df = readings_table.read_with_positions(
        readings_table.partitions_of(revised_df)
    ).select(*SERIES_DAY_KEYS, "file_name")
    updates_df = day_files_df.distinct().join(
        revised_df.select(*SERIES_DAY_KEYS, *MEAN_COLUMNS), list(SERIES_DAY_KEYS)
    )
    inserts_df = None
    if prepared is not None:
        with_means_df, arranged = attach_means_by_date(
            prepared, means_lookup.where("touched")
        )
        readings_table, inserts_df = replace(
            readings_table, arranged=arranged
        ), _with_storage_columns(with_means_df, batch_id).to(readings_table.schema)
    readings_table.update_files(
        updates_df, SERIES_KEYS, {"batch_id": batch_id}, inserts_df
    )


def _merge_daily_summary(existing_df: DataFrame, days: DataFrame) -> DataFrame:
    return merge_day_summaries(
        *copartition_for_join(existing_df, days, SERIES_DAY_KEYS)
    )


def _with_storage_columns(readings_df: DataFrame, batch_id: int) -> DataFrame:
    return with_calendar(readings_df).withColumn("batch_id", lit(batch_id).cast("long"))
