"""Ingestion stage: select the uploaded files for the next batch, then load and profile them."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tilth.concurrency import run_concurrently
from tilth.operators.profiling import file_profile, value_profile
from tilth.sources.inspection import ingest_metrics, is_loaded
from tilth.sources.loading import DecodedFiles
from tilth.sources.uploads import list_candidates
from tilth.storage.location import Location
from tilth.storage.progress import FileBatch
from tilth.storage.scratch import scratch_scope, stage
from tilth.storage.store import Store

logger = logging.getLogger(__name__)

_RAW_FEED = "raw uploads"


@dataclass(frozen=True)
class IngestCounts:
    """Counts of loaded and failed files in one run, with their row counts before cleaning."""

    files_loaded: int
    rows_loaded: int
    files_failed: int
    rows_skipped: int

    @classmethod
    def of(cls, validation_df: DataFrame) -> IngestCounts:
        """Compute the counts from per-file validation results."""
        return cls(**ingest_metrics(validation_df).first().asDict())


@dataclass(frozen=True)
class IngestResult:
    """Result of ingesting the upload directory. ``batch`` is None if no file passed validation."""

    counts: IngestCounts
    batch: FileBatch | None


def ingest_candidates(
    store: Store,
    candidates: DataFrame,
    incremental: bool = True,
    keep_extra_columns: bool = True,
) -> tuple[IngestResult, DataFrame]:
    """Validate candidate files and propose a batch of the valid ones. Incremental runs skip already accepted files.

    Each file is decoded once. Also returns the batch's rows, which are available until the scratch scope exits.
    Failed and empty files are recorded in the quarantine table and left in place to be retried.
    """
    progress = store.progress
    files_df = progress.not_withdrawn(
        progress.not_yet_accepted(candidates) if incremental else candidates
    )
    decoded = DecodedFiles(stage(files_df, "listing", store.spark), keep_extra_columns)
    batch = progress.propose(decoded.verdicts(), rebuild=not incremental)
    counts, ingested_df, _ = run_concurrently(
        store.spark,
        lambda: IngestCounts.of(batch.verdicts),
        lambda: decoded.rows(batch.verdicts),
        lambda: store.quarantine.overwrite(batch.verdicts.where(~is_loaded())),
    )
    logger.info("Examined the uploads: %s", counts)
    return IngestResult(counts, batch if counts.files_loaded else None), ingested_df


def reingest_batch(
    batch: FileBatch, keep_extra_columns: bool = True
) -> tuple[IngestResult, DataFrame]:
    """Reload exactly the files of an unfinished batch. See :func:`ingest_candidates` for the return value."""
    logger.warning(
        "Repeating batch %d, which an earlier run did not finish", batch.batch_id
    )
    decoded = DecodedFiles(batch.verdicts.where(is_loaded()), keep_extra_columns)
    if failed_file := decoded.verdicts().where(~is_loaded()).first():
        raise RuntimeError(
            f"{failed_file.path} of batch {batch.batch_id} has changed or gone. Restore it, or rebuild."
        )
    return IngestResult(IngestCounts.of(batch.verdicts), batch), decoded.rows(
        batch.verdicts
    )


def profile_batch(store: Store, ingested_df: DataFrame, batch_id: int) -> None:
    """Write per-file profiles covering counts, missing values and value ranges."""
    run_concurrently(
        store.spark,
        lambda: store.file_profiles.write(batch_id, file_profile(ingested_df, "path")),
        lambda: store.value_profiles.write(
            batch_id, value_profile(ingested_df, "path")
        ),
    )


def ingest(
    store: Store, input_dir: str, run_time: datetime | None = None
) -> IngestResult:
    """Run ingestion only: append rows from new valid uploads to the raw table, then record the files as processed."""
    store.require(_RAW_FEED)
    with scratch_scope():
        if unfinished_batch := store.progress.unfinished():
            ingest_result, ingested_df = reingest_batch(unfinished_batch)
        else:
            ingest_result, ingested_df = ingest_candidates(
                store, list_candidates(Location(store.spark, input_dir))
            )
        if batch := ingest_result.batch:
            store.adopt(_RAW_FEED)
            store.raw.write(batch.batch_id, ingested_df)
            store.progress.begin(batch)
            store.progress.commit(batch, run_time or datetime.now(timezone.utc))
    return ingest_result
