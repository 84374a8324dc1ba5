"""Queries that write, read and maintain the published tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilth.operators.localize import filter_usable_readings, with_local_date
from tilth.operators.summaries import DAILY_SUMMARY_SCHEMA, SENSOR_SUMMARY_SCHEMA
from tilth.plans import maintain, publish, retention
from tilth.plans.transform import prepare
from tilth.queries.inputs import CUTOFF, create_temp_store, load_prepared_readings
from tilth.schema import (
    DATE,
    DOUBLE,
    PUBLISHED_SCHEMA,
    READING_COLUMNS,
    STRING,
    TIMESTAMP,
    struct,
)
from tilth.settings import DEFAULT_CALIBRATION, DEFAULT_ZONE
from tilth.sources.archive import Archive
from tilth.sources.replay import iter_arrival_months, split_by_arrival_time
from tilth.storage.scratch import create_scratch_folder, scratch_scope, stage
from tilth.storage.sensor_days import SensorDayTable
from tilth.storage.store import Store, table_by_date

_SaveBatch = Callable[[Store, DataFrame, int], object]

_UNCLEANED_SCHEMA = struct(
    date=DATE,
    sensor_id=STRING,
    timestamp_dt=TIMESTAMP,
    reading_type=STRING,
    value=DOUBLE,
    battery_level=DOUBLE,
)


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish readings partitioned by date, rewrite the latest partition and return per-partition statistics."""
    table = _store_batch(spark, data_dir, publish.replace_readings).readings
    table.rewrite(table.read(table.partitions()[-1:]))
    return maintain.date_digest(table.read())


def read_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2024, 11, 25),
    last: date = date(2024, 12, 8),
) -> DataFrame:
    """Publish readings partitioned by date and read a range of local dates using partition pruning."""
    store = _store_batch(spark, data_dir, publish.replace_readings)
    return store.read_dates(first, last).select(PUBLISHED_SCHEMA.names)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return value, anomaly and battery statistics per sensor, reading type and local date."""
    store = _store_batch(spark, data_dir, publish.replace_daily_summary)
    return store.daily_summary.read().select(DAILY_SUMMARY_SCHEMA.names)


def sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return value statistics, anomaly counts and first and last reading times per series."""
    store = _store_batch(spark, data_dir, publish.replace_sensor_summary)
    return store.sensor_summary.read().select(SENSOR_SUMMARY_SCHEMA.names)


def upsert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary after upserting each monthly batch, repeating the last to exercise idempotency."""
    store = _merge_monthly_batches(spark, data_dir, publish.merge_daily_summary)
    return store.daily_summary.read().select(DAILY_SUMMARY_SCHEMA.names)


def upsert_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor summary after upserting each monthly batch, repeating the last to exercise idempotency."""
    store = _merge_monthly_batches(spark, data_dir, publish.merge_sensor_summary)
    return store.sensor_summary.read().select(SENSOR_SUMMARY_SCHEMA.names)


def recalibrate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish with the default calibration, recalibrate the store with the archived rules and return the changes."""
    archive = Archive(spark, data_dir)
    store = create_temp_store(spark)
    rules = archive.rules()
    with scratch_scope():
        uncalibrated_df = prepare(
            archive.readings(), replace(rules, calibration=DEFAULT_CALIBRATION)
        )
        publish.replace_history(store, uncalibrated_df, batch_id=1)
    return maintain.recalibrate(store, rules)


def expire_history(
    spark: SparkSession, data_dir: str, *, before: date = CUTOFF.date()
) -> DataFrame:
    """Roll up readings older than ``before`` into the hourly archive and return the full hourly history."""
    store = _store_batch(spark, data_dir, publish.replace_history)
    retention.expire(store, before)
    return retention.hourly_history(store)


def replace_sensor_days(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the stored readings after a later delivery overwrites the (date, sensor) pairs it contains."""
    table = SensorDayTable(
        create_scratch_folder(spark, "store") / "readings", _UNCLEANED_SCHEMA
    )
    for delivery_df in split_by_arrival_time(
        Archive(spark, data_dir).deliveries(), cutoff
    ):
        table.replace(_usable_with_local_date(delivery_df))
    return table.read()


def cluster_for_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each month's deliveries unsorted, compact the date partitions and return file layout statistics."""
    table = table_by_date(
        create_scratch_folder(spark, "store") / "readings", _UNCLEANED_SCHEMA
    )
    unsorted_table = replace(table, order_by=())
    for delivery_df in iter_arrival_months(Archive(spark, data_dir).deliveries()):
        unsorted_table.append(_usable_with_local_date(delivery_df))
    counts_before = stage(
        maintain.file_counts(table).withColumnRenamed("files", "files_before"), "files"
    )
    maintain.compact(table)
    layout_after = maintain.file_layout(table)
    return (
        layout_after.join(counts_before, "date")
        .withColumn("files_after", col("files"))
        .drop("files")
    )


def _store_batch(spark: SparkSession, data_dir: str, save: _SaveBatch) -> Store:
    store = create_temp_store(spark)
    with scratch_scope():
        readings, _ = load_prepared_readings(spark, data_dir)
        save(store, readings, 1)
    return store


def _merge_monthly_batches(
    spark: SparkSession, data_dir: str, merge: _SaveBatch
) -> Store:
    archive = Archive(spark, data_dir)
    store = create_temp_store(spark)
    rules = archive.rules()
    monthly_batches = list(iter_arrival_months(archive.deliveries()))
    for batch_id, month_df in enumerate(monthly_batches, start=1):
        with scratch_scope():
            batch_df = prepare(month_df.select(*READING_COLUMNS), rules)
            merge(store, batch_df, batch_id)
            if batch_id == len(monthly_batches):
                merge(store, batch_df, batch_id)
    return store


def _usable_with_local_date(delivery_df: DataFrame) -> DataFrame:
    return with_local_date(filter_usable_readings(delivery_df), DEFAULT_ZONE)
