"""End-to-end job scenarios, run against archived deliveries."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from tilth.operators.summaries import DAILY_SUMMARY_SCHEMA
from tilth.plans.retention import withdraw
from tilth.plans.run import run_job, write_outputs
from tilth.queries.inputs import CUTOFF
from tilth.schema import (
    AUDIT_SCHEMA,
    BIGINT,
    INT,
    PUBLISHED_SCHEMA,
    READING_COLUMNS,
    STRING,
    struct,
)
from tilth.settings import JobSettings
from tilth.sources.archive import Archive
from tilth.sources.replay import (
    ArchiveReplay,
    iter_arrival_months,
    append_uploads,
    split_by_arrival_time,
)
from tilth.sources.uploads import restore_snapshot
from tilth.storage.location import Location
from tilth.storage.scratch import create_scratch_folder
from tilth.storage.store import Store
from tilth.streaming.ingest import build_upload_stream_job

_RUN_SCHEMA = struct(
    run_number=INT,
    status=STRING,
    files_loaded=BIGINT,
    rows_loaded=BIGINT,
    files_failed=BIGINT,
    rows_skipped=BIGINT,
    rows_processed=BIGINT,
)


def batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job once over all uploads, including summaries and report, and return the published readings."""
    archive, upload_dir, settings = _set_up_job(spark, data_dir)
    restore_snapshot(archive.upload_snapshot(), upload_dir)
    run_job(spark, settings)
    return _read_published(spark, settings)


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and counts of each monthly run and of a final run with no new files."""
    _, results = _run_on_schedule(spark, data_dir)
    rows = [
        {"run_number": run_number, **result.summary()}
        for run_number, result in enumerate(results, start=1)
    ]
    return spark.createDataFrame(rows, _RUN_SCHEMA)


def run_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored audit counts (removed, capped, flagged, published) for each scheduled run that had a batch."""
    store, results = _run_on_schedule(spark, data_dir)
    batch_ids = lit([result.batch_id for result in results]).cast("array<bigint>")
    run_number = (
        array_position(batch_ids, col("batch_id")).cast("int").alias("run_number")
    )
    return store.accounts.read().select(run_number, *AUDIT_SCHEMA.names)


def stream_untrusted_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads, including invalid files, with a restart each month and return the published readings."""
    archive, upload_dir, settings = _set_up_job(spark, data_dir)
    for uploads in iter_arrival_months(archive.upload_snapshot()):
        restore_snapshot(uploads, upload_dir)
        build_upload_stream_job(spark, settings).drain()
    return _read_published(spark, settings)


def restart_after_failure(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the daily summary after two runs, where the second stops before committing progress and is retried."""
    archive, upload_dir, settings = _set_up_job(spark, data_dir)
    earlier_df, later_df = split_by_arrival_time(archive.upload_snapshot(), cutoff)
    restore_snapshot(earlier_df, upload_dir)
    run_job(spark, settings)

    restore_snapshot(later_df, upload_dir)
    write_outputs(Store(spark, settings.output_dir), settings)
    run_job(spark, settings)
    return (
        Store(spark, settings.output_dir)
        .daily_summary.read()
        .select(DAILY_SUMMARY_SCHEMA.names)
    )


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published readings after monthly incremental runs, with means recomputed for late-arriving rows."""
    settings, _ = _run_monthly_batches(spark, data_dir)
    return _read_published(spark, settings)


def withdraw_batch(
    spark: SparkSession, data_dir: str, *, arrival_month: str = "2024-11"
) -> DataFrame:
    """Roll back one month's batch, rerun the job and return the published readings."""
    settings, batch_ids = _run_monthly_batches(spark, data_dir)
    if batch_ids.get(arrival_month):
        withdraw(Store(spark, settings.output_dir), batch_ids[arrival_month])
    run_job(spark, settings)
    return _read_published(spark, settings)


def full_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = CUTOFF,
    new_zone: str = "America/New_York",
) -> DataFrame:
    """Rebuild an existing store from all files in a different time zone and return the published readings."""
    archive, upload_dir, settings = _set_up_job(
        spark, data_dir, keep_extra_columns=False
    )
    earlier_df, later_df = split_by_arrival_time(archive.deliveries(), cutoff)
    append_uploads(earlier_df.select(*READING_COLUMNS), upload_dir)
    run_job(spark, settings)

    append_uploads(later_df.select(*READING_COLUMNS), upload_dir)
    run_job(
        spark,
        replace(settings, rules=replace(settings.rules, zone=new_zone)),
        incremental=False,
    )
    return _read_published(spark, settings)


def _run_on_schedule(
    spark: SparkSession, data_dir: str
) -> tuple[Store, list[RunResult]]:
    archive, upload_dir, settings = _set_up_job(spark, data_dir)
    results = []
    for uploads in iter_arrival_months(archive.upload_snapshot()):
        restore_snapshot(uploads, upload_dir)
        results.append(run_job(spark, settings))
    return Store(spark, settings.output_dir), [*results, run_job(spark, settings)]


def _run_monthly_batches(
    spark: SparkSession, data_dir: str
) -> tuple[JobSettings, dict[str, int | None]]:
    """Upload and publish the archived readings month by month; return the job settings and batch IDs by month."""
    archive, upload_dir, settings = _set_up_job(
        spark, data_dir, keep_extra_columns=False
    )
    replay = ArchiveReplay(archive.deliveries())
    batch_ids = {}
    for month_df in replay:
        append_uploads(month_df.select(*READING_COLUMNS), upload_dir)
        batch_ids[f"{replay.now():%Y-%m}"] = run_job(spark, settings).batch_id
    return settings, batch_ids


def _set_up_job(
    spark: SparkSession, data_dir: str, keep_extra_columns: bool = True
) -> tuple[Archive, Location, JobSettings]:
    archive = Archive(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "job")
    upload_dir = scratch_dir / "uploads"
    settings = JobSettings(
        input_dir=upload_dir.path,
        output_dir=(scratch_dir / "store").path,
        report_file=(scratch_dir / JobSettings.report_file).path,
        rules=archive.rules(),
        keep_extra_columns=keep_extra_columns,
    )
    return archive, upload_dir, settings


def _read_published(spark: SparkSession, settings: JobSettings) -> DataFrame:
    return (
        Store(spark, settings.output_dir).readings.read().select(PUBLISHED_SCHEMA.names)
    )
