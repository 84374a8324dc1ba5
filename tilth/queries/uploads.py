"""Queries that audit and ingest the upload folder.

Audits read the archived snapshot directly. Ingestion restores the snapshot to a folder and reads from there.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tilth.concurrency import run_concurrently
from tilth.plans.ingest import ingest
from tilth.queries.inputs import create_temp_store
from tilth.schema import UPLOADED_SCHEMA
from tilth.sources import inspection
from tilth.sources.archive import Archive
from tilth.sources.loading import DecodedFiles, find_type_issues, with_extra_columns
from tilth.sources.uploads import (
    is_candidate,
    list_candidates,
    restore_snapshot,
    list_snapshot_candidates,
)
from tilth.storage.location import Location
from tilth.storage.progress import audit_ledger
from tilth.storage.scratch import create_scratch_folder, stage

# The extra columns that gateways are known to send, with their types.
KNOWN_EXTRA_COLUMNS = {"farm": "string", "remark": "string", "signal_dbm": "bigint"}


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload for a valid Parquet footer and all five reading columns."""
    return inspection.validate_schemas(
        inspection.read_footers(_load_candidates(spark, data_dir))
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and types found in uploads, and when each was first and last seen."""
    return inspection.summarize_schema_drift(
        inspection.read_footers(_load_candidates(spark, data_dir))
    )


def file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's load status and reason, and record skipped and failed files in the quarantine table."""
    validation_df = stage(
        inspection.validate_files(_load_candidates(spark, data_dir)), "verdicts"
    )
    create_temp_store(spark).quarantine.overwrite(
        validation_df.where(~inspection.is_loaded())
    )
    return validation_df.select("path", "status", "reason", "num_rows")


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of loaded and failed files and rows for an initial load of all uploads."""
    return inspection.ingest_metrics(
        inspection.validate_files(_load_candidates(spark, data_dir))
    )


def type_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads with unparseable timestamps or non-numeric measures."""
    return find_type_issues(_load_candidates(spark, data_dir))


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploads with the ledger to find pending files, missing files and rewritten files that runs ignore."""
    archive = Archive(spark, data_dir)
    return audit_ledger(archive.upload_snapshot(), archive.ledger()).where(
        is_candidate() | (col("entries") > 0)
    )


def ingest_landing(
    spark: SparkSession, data_dir: str, *, extra_column: str = "farm"
) -> DataFrame:
    """Ingest valid uploads with all extra columns and return the raw rows with ``extra_column`` as a string."""
    store = create_temp_store(spark)
    ingest(store, _restore_upload_folder(spark, data_dir).path)
    return with_extra_columns(store.raw.read(), {extra_column: "string"}).select(
        *UPLOADED_SCHEMA.names, extra_column
    )


def union_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    column_types: Mapping[str, str] = KNOWN_EXTRA_COLUMNS,
) -> DataFrame:
    """Union the valid uploads, keeping all ``extras`` and also exposing those in ``column_types`` as typed columns."""
    decoded_files = DecodedFiles(
        stage(list_candidates(_restore_upload_folder(spark, data_dir)), "listing")
    )
    return with_extra_columns(
        decoded_files.rows(stage(decoded_files.verdicts(), "verdicts")), column_types
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows loaded per file by two runs starting from a copy of the archived ledger; the second adds no rows."""
    store = create_temp_store(spark)
    upload_dir, _ = run_concurrently(
        spark,
        lambda: _restore_upload_folder(spark, data_dir),
        lambda: store.progress.ledger.overwrite(Archive(spark, data_dir).ledger()),
    )
    for _ in range(2):
        ingest(store, upload_dir.path)
    row_counts = (
        store.raw.read()
        .groupBy("path", "batch_id")
        .agg(count("*").alias("rows_loaded"))
    )
    return row_counts.select("path", "rows_loaded", "batch_id")


def _load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_snapshot_candidates(Archive(spark, data_dir).upload_snapshot())


def _restore_upload_folder(spark: SparkSession, data_dir: str) -> Location:
    upload_dir = create_scratch_folder(spark, "uploads")
    restore_snapshot(Archive(spark, data_dir).upload_snapshot(), upload_dir)
    return upload_dir
