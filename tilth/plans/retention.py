"""Retention jobs: permanently roll back a bad batch, or downsample old partitions into an hourly archive.

Files removed from the readings table are moved to ``_tables/readings/retired`` rather than deleted. Both jobs are
idempotent; rerun an interrupted job to complete it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tilth.concurrency import run_concurrently
from tilth.functions.clock import hour_number, hour_start
from tilth.operators.partitioning import apply_per_series
from tilth.operators.summaries import (
    HOURLY_KEY_SCHEMA,
    merge_day_summaries,
    merge_series_summaries,
    roll_up_days,
    roll_up_series,
    pooled_value_statistics,
    summarize_days,
    summarize_hours,
    summarize_series,
)
from tilth.plans.maintain import prepare_for_maintenance
from tilth.plans.publish import (
    read_series_history,
    revise_readings,
    build_revised_means_lookup,
)
from tilth.schema import SERIES_KEYS, SERIES_DAY_KEYS
from tilth.settings import DEFAULT_ZONE
from tilth.storage.scratch import scratch_scope, stage
from tilth.storage.store import Store
from tilth.storage.table import Table

# Sentinel batch ID for archived data. It precedes all real IDs because summaries only merge in later batches.
_BEFORE_ALL_BATCHES = -1


def withdraw(store: Store, batch_id: int) -> int:
    """Remove a batch's readings, recompute the means and summaries, and return the number of readings removed.

    Uploads are not reread and other batches are not cleaned again. Expired readings are removed from the archive and
    included in the count. The batch's files are never loaded again, even by a rebuild; its quality report and audit
    metrics are retained. This is a no-op for an unknown or already withdrawn batch.
    """
    prepare_for_maintenance(store)
    store.progress.withdraw(batch_id)
    archive_table = store.hourly_archive
    in_batch = col("batch_id") == batch_id
    live_df = (
        store.readings.read()
        .where(in_batch)
        .select(*SERIES_DAY_KEYS, lit(1).alias("record_count"))
    )
    deletes_df = live_df.unionByName(
        _read_expired_hours(store).where(in_batch).select(live_df.columns)
    )
    with scratch_scope():
        affected_days_df = stage(
            deletes_df.groupBy(*SERIES_DAY_KEYS).agg(
                F.sum("record_count").alias("count")
            ),
            "days",
        )
        removed_count = affected_days_df.agg(F.sum("count")).first()[0] or 0
        if removed_count:
            # Remove readings and archived hours last, because a retry needs them to identify the affected days.
            last_batch_id = (
                store.sensor_summary.read().agg(F.max("batch_id")).first()[0] or 0
            )
            run_concurrently(
                store.spark,
                lambda: _repair_daily_summary(
                    store, affected_days_df, ~in_batch, last_batch_id
                ),
                lambda: _repair_sensor_summary(
                    store, affected_days_df, ~in_batch, last_batch_id
                ),
            )
            history_df = read_series_history(store, affected_days_df).join(
                affected_days_df, list(SERIES_DAY_KEYS), "full"
            )
            history_df = history_df.withColumn("changed", col("count").isNotNull())
            revise_readings(store, build_revised_means_lookup(history_df), batch_id)
            if dates := archive_table.partitions_of(
                archive_table.read().where(in_batch)
            ):
                _overwrite_partitions(
                    archive_table, dates, archive_table.read(dates).where(~in_batch)
                )
    return removed_count


def expire(store: Store, cutoff_date: date) -> list[str]:
    """Downsample readings with a local date before ``cutoff_date`` to hourly aggregates and return the expired dates.

    The archive is written before any partition is removed. Later dates and both summaries are unchanged.
    Late-arriving rows for an expired date are published as usual and archived by the next expiry run.
    """
    prepare_for_maintenance(store)
    # Dates after the year 9999 are formatted with a leading plus sign.
    dates = [
        day
        for day in store.readings.partitions()
        if day < cutoff_date.isoformat() and not day.startswith("+")
    ]
    if dates:
        with scratch_scope():
            archive_table = store.hourly_archive
            hourly_df = _summarize_stored_hours(store, dates)
            archive_table.upsert(
                stage(hourly_df, "hours") if archive_table.exists() else hourly_df,
                HOURLY_KEY_SCHEMA.names,
            )
        store.readings.retire(dates)
    return dates


def hourly_history(store: Store) -> DataFrame:
    """Aggregate live and archived data per series and local hour. ``archived`` marks hours with no live readings."""
    zone = _get_store_zone(store)
    # Treat each reading as a single-record hourly summary, so one aggregation covers both tables.
    live_df = store.readings.read().select(
        *SERIES_KEYS,
        hour_start(hour_number(col("timestamp_dt"), zone), zone).alias("hour_start"),
        lit(False).alias("archived"),
        lit(1).cast("long").alias("record_count"),
        when(col("anomalous_reading"), 1)
        .otherwise(0)
        .cast("long")
        .alias("anomaly_count"),
        *[col("value").alias(name) for name in ("avg_value", "min_value", "max_value")],
    )
    combined_df = live_df.union(
        _read_expired_hours(store)
        .withColumn("archived", lit(True))
        .select(live_df.columns)
    )
    hourly_df = combined_df.groupBy(*SERIES_KEYS, "hour_start").agg(
        F.min("archived").alias("archived"),
        F.sum("anomaly_count").alias("anomaly_count"),
        *pooled_value_statistics(),
    )
    metric_columns = [
        "record_count",
        "anomaly_count",
        "avg_value",
        "min_value",
        "max_value",
    ]
    return hourly_df.select(*SERIES_KEYS, "hour_start", "archived", *metric_columns)


def _get_store_zone(store: Store) -> str:
    return store.conventions().get("zone", DEFAULT_ZONE)


def _summarize_stored_hours(store: Store, dates: list[str]) -> DataFrame:
    """Aggregate the stored readings for ``dates`` by hour.

    Readings are shuffled before aggregation because most hours have just one, which is far narrower than a summary row.
    """
    return apply_per_series(
        store.readings.read(dates),
        lambda df: summarize_hours(df, _get_store_zone(store)),
    )


def _read_expired_hours(store: Store, dates: list[str] | None = None) -> DataFrame:
    """Read the hourly archive, excluding hours that an interrupted expiry also left in the readings table."""
    archive_table = store.hourly_archive
    hourly_df = archive_table.read(dates)
    overlapping_dates = sorted(
        set(archive_table.partitions()) & set(store.readings.partitions())
    )
    return (
        hourly_df.join(
            _summarize_stored_hours(store, overlapping_dates),
            HOURLY_KEY_SCHEMA.names,
            "left_anti",
        )
        if overlapping_dates
        else hourly_df
    )


def _repair_daily_summary(
    store: Store, affected_days_df: DataFrame, is_retained: Column, last_batch_id: int
) -> None:
    summary_table = store.daily_summary
    dates = store.readings.partitions_of(affected_days_df)
    months = summary_table.partitions_of(affected_days_df)
    archived_df = roll_up_days(
        _read_expired_hours(store, dates).where(is_retained), _BEFORE_ALL_BATCHES
    )
    recomputed_df = merge_day_summaries(
        archived_df,
        summarize_days(store.readings.read(dates).where(is_retained), last_batch_id),
    )
    _overwrite_partitions(
        summary_table,
        months,
        _replace_rows_by_key(
            summary_table.read(months),
            recomputed_df,
            affected_days_df.select(*SERIES_DAY_KEYS),
            last_batch_id,
        ),
    )


def _repair_sensor_summary(
    store: Store, affected_days_df: DataFrame, is_retained: Column, last_batch_id: int
) -> None:
    """Recompute the affected series from a narrow scan, since min and max cannot be rolled back incrementally."""
    summary_table = store.sensor_summary
    archived_df = roll_up_series(
        _read_expired_hours(store).where(is_retained), _BEFORE_ALL_BATCHES
    )
    recomputed_df = merge_series_summaries(
        archived_df,
        summarize_series(store.readings.read().where(is_retained), last_batch_id),
    )
    _overwrite_partitions(
        summary_table,
        None,
        _replace_rows_by_key(
            summary_table.read(),
            recomputed_df,
            affected_days_df.select(*SERIES_KEYS),
            last_batch_id,
        ),
    )


def _replace_rows_by_key(
    existing_df: DataFrame,
    updates_df: DataFrame,
    keys_df: DataFrame,
    last_batch_id: int,
) -> DataFrame:
    """Replace existing rows matching ``keys_df`` with rows from ``updates_df``, dropping keys with no replacement."""
    updates_df = updates_df.join(keys_df, keys_df.columns, "left_semi").withColumn(
        "batch_id", lit(last_batch_id)
    )
    return existing_df.join(keys_df, keys_df.columns, "left_anti").unionByName(
        updates_df
    )


def _overwrite_partitions(
    table: Table, partitions: list[str] | None, df: DataFrame
) -> None:
    """Overwrite the given partitions (all if None) with ``df``, even if that leaves a partition empty."""
    existing_df = table.read_with_positions(partitions)
    table.replace_files(table.files_of(existing_df), existing_df.limit(0), added=df)
