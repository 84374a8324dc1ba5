"""Data quality queries: the assessment stage, its individual checks, and metrics per batch, sensor and fault."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tilth.operators import episodes, health, quality
from tilth.operators.deliveries import arrival_month
from tilth.operators.localize import distinct_usable_readings
from tilth.operators.partitioning import apply_per_series
from tilth.plans import audit
from tilth.plans.assess import assess
from tilth.plans.publish import save_report
from tilth.queries.inputs import create_temp_store, load_prepared_readings
from tilth.schema import READING_COLUMNS, SERIES_KEYS
from tilth.settings import JobSettings
from tilth.sources.archive import Archive
from tilth.storage.report_csv import read_metrics_csv, write_metrics_csv
from tilth.storage.scratch import create_scratch_folder, scratch_scope


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals, range violations, hourly gaps, percentages and time coverage for the transformed readings.

    Also saves the full report, which includes the run time and reading types, and writes its CSV.
    """
    store = create_temp_store(spark)
    with scratch_scope():
        save_report(
            store,
            assess(*load_prepared_readings(spark, data_dir)),
            1,
            store.location / JobSettings.report_file,
        )
    return store.quality.read().where(col("section") != "run").drop("batch_id")


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary quality metrics to a single ``metric,value`` CSV file and read it back."""
    report_file = create_scratch_folder(spark, "report") / JobSettings.report_file
    with scratch_scope():
        write_metrics_csv(
            assess(*load_prepared_readings(spark, data_dir)).headline_metrics(),
            report_file,
        )
    return read_metrics_csv(report_file)


def range_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading types whose minimum or maximum transformed value is outside the valid range."""
    readings, rules = load_prepared_readings(spark, data_dir)
    return quality.range_issues(quality.type_profile(readings), rules.ranges)


def missing_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of raw readings with a missing value, per reading type."""
    return quality.missing_value_rate(Archive(spark, data_dir).readings())


def anomaly_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of transformed readings flagged as out of range, per reading type."""
    readings, _ = load_prepared_readings(spark, data_dir)
    return quality.type_shares(quality.type_profile(readings)).drop(
        "missing_rows", "missing_pct"
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, sensor count and list of reading types for the distinct usable readings."""
    readings = apply_per_series(
        Archive(spark, data_dir).readings(),
        distinct_usable_readings,
        finer=["timestamp"],
    )
    return quality.overview(
        readings.groupBy(*SERIES_KEYS).agg(count("*").alias("total_rows"))
    )


def quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, outlier statistics and anomalies, cleaning each arrival month as a separate batch."""
    archive = Archive(spark, data_dir)
    raw_df = archive.deliveries().select(
        arrival_month().alias("batch_month"), *READING_COLUMNS
    )
    return audit.quality_by_batch(raw_df, "batch_month", archive.rules())


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health metrics per sensor: usable rows, anomalies, missing hours, last reading time and battery level."""
    readings, rules = load_prepared_readings(spark, data_dir)
    return health.sensor_health(
        Archive(spark, data_dir).readings(),
        quality.series_profile(readings, rules.zone),
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive out-of-range readings into episodes to distinguish persistent faults from spikes."""
    readings, _ = load_prepared_readings(spark, data_dir)
    return episodes.anomaly_episodes(readings)
