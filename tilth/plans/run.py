"""End-to-end pipeline: process an upload directory into published readings, summaries and a quality report."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.concurrency import run_concurrently
from tilth.plans.audit import METRICS
from tilth.plans.ingest import (
    IngestCounts,
    IngestResult,
    profile_batch,
    ingest_candidates,
    reingest_batch,
)
from tilth.plans.publish import process_batch
from tilth.settings import JobSettings, Rules
from tilth.sources.uploads import list_candidates
from tilth.storage.location import Location
from tilth.storage.progress import FileBatch
from tilth.storage.scratch import scratch_scope
from tilth.storage.store import Store

logger = logging.getLogger(__name__)

_FEED = "uploads"


@dataclass(frozen=True)
class RunResult:
    """Result of one run. ``batch_id`` and ``quality_report`` are None if there were no new valid files.

    ``account`` holds the cleaning audit's row count for each metric, with outliers summed across reading types.
    """

    status: Literal["success", "no_data"]
    counts: IngestCounts
    account: dict[str, int] = field(default_factory=lambda: dict.fromkeys(METRICS, 0))
    batch_id: int | None = None
    quality_report: DataFrame | None = None

    @property
    def rows_processed(self) -> int:
        """The number of readings that the run published."""
        return self.account["final_rows"]

    def summary(self) -> dict[str, str | int]:
        """Return the status and all counts as a flat dict."""
        return {
            "status": self.status,
            **asdict(self.counts),
            "rows_processed": self.rows_processed,
            **self.account,
        }


def run_job(
    spark: SparkSession,
    settings: JobSettings,
    incremental: bool = True,
    run_time: datetime | None = None,
    candidates: DataFrame | None = None,
) -> RunResult:
    """Ingest, transform, assess and publish one batch, then mark its files as processed.

    Invalid files and quality findings never fail a run. Any other error is raised without committing progress, and
    the next run retries the same batch.

    Args:
        spark: The Spark session to use.
        settings: Input and output directories, report file and processing rules.
        incremental: If true, add only files not previously accepted to the store. If false, process all files as
            one batch that overwrites the store's contents.
        run_time: Timestamp recorded in the report and the progress ledger. Defaults to the current time.
        candidates: Optional precomputed listing of the upload directory.
    """
    run_time = run_time or datetime.now(timezone.utc)
    store = Store(spark, settings.output_dir)
    ingest_result = write_outputs(store, settings, incremental, run_time, candidates)
    if ingest_result.batch is None:
        logger.info("No new readings in %s", settings.input_dir)
        return RunResult("no_data", ingest_result.counts)

    batch_id = ingest_result.batch.batch_id
    totals_df = store.accounts.read(batch_id).groupBy("metric").agg(F.sum("row_count"))
    metric_rows, _ = run_concurrently(
        spark,
        totals_df.collect,
        lambda: store.progress.commit(ingest_result.batch, run_time),
    )
    audit_metrics = dict.fromkeys(METRICS, 0) | dict(metric_rows)
    log_level = logging.WARNING if audit_metrics["unparsable_dropped"] else logging.INFO
    logger.log(
        log_level,
        "Batch %d is published in %s: %s",
        batch_id,
        settings.output_dir,
        audit_metrics,
    )
    return RunResult(
        "success",
        ingest_result.counts,
        audit_metrics,
        batch_id,
        store.quality.read(batch_id),
    )


def write_outputs(
    store: Store,
    settings: JobSettings,
    incremental: bool = True,
    run_time: datetime | None = None,
    candidates: DataFrame | None = None,
) -> IngestResult:
    """Process one batch and write its outputs, leaving the batch uncommitted."""
    rules, keep_extra_columns = settings.rules, settings.keep_extra_columns
    with scratch_scope():
        if incremental and (unfinished_batch := store.progress.unfinished()):
            rules, keep_extra_columns = _load_batch_settings(unfinished_batch, rules)
            ingest_result, ingested_df = reingest_batch(
                unfinished_batch, keep_extra_columns
            )
        else:
            if incremental:
                store.require(_FEED, rules)
            if candidates is None:
                candidates = list_candidates(Location(store.spark, settings.input_dir))
            ingest_result, ingested_df = ingest_candidates(
                store, candidates, incremental, keep_extra_columns
            )

        if batch := ingest_result.batch:
            store.progress.begin(
                batch, rules=asdict(rules), keep_extra_columns=keep_extra_columns
            )
            store.adopt(_FEED, rules)
            raw = ingested_df.drop("path")
            report_file = Location(store.spark, settings.report_file)
            run_concurrently(
                store.spark,
                lambda: process_batch(
                    store,
                    raw,
                    batch.batch_id,
                    rules,
                    report_file,
                    batch.rebuild,
                    run_time,
                ),
                lambda: profile_batch(store, ingested_df, batch.batch_id),
            )
    return ingest_result


def _load_batch_settings(batch: FileBatch, current_rules: Rules) -> tuple[Rules, bool]:
    """Return the rules and ``keep_extra_columns`` setting saved for an unfinished batch.

    Some tables may already contain the batch, so a retry must write the same values to the rest even if the settings
    have since changed. ``strict_timestamps`` comes from the current rules: it does not affect any values, and
    disabling it lets a batch with unparsable timestamps complete.
    """
    if not batch.choices:
        raise ValueError(
            f"Batch {batch.batch_id} belongs to a run that only ingests. Use another output folder."
        )
    rules = Rules(
        **batch.choices["rules"]
        | {"strict_timestamps": current_rules.strict_timestamps}
    )
    return rules, batch.choices["keep_extra_columns"]
