"""Persist ingestion progress: the processed files and the batch in progress."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tilth.schema import STRING, TIMESTAMP, struct
from tilth.sources.inspection import VALIDATION_RESULT_SCHEMA, is_loaded
from tilth.storage.location import Location
from tilth.storage.table import BatchTable


@dataclass(frozen=True)
class FileBatch:
    """The files validated in one run and their validation results.

    Attributes:
        batch_id: Monotonically increasing batch ID.
        verdicts: One validation result per file.
        rebuild: Whether the batch overwrites all history instead of appending to it.
        choices: For a retried batch, the settings saved by its first attempt.
    """

    batch_id: int
    verdicts: DataFrame
    rebuild: bool
    choices: dict = field(default_factory=dict)


class BatchProgressTracker:
    """Track the batch lifecycle: propose the files, begin before the first write, and commit after the last.

    If a run stops between begin and commit, the batch stays open and the next run retries exactly that batch. A
    batch that was only proposed is not retried; the next run revalidates the files and reuses its ID.
    """

    def __init__(self, location: Location) -> None:
        self.ledger = BatchTable(
            location / "ledger", struct(path=STRING, processed_at=TIMESTAMP)
        )
        self.manifests = BatchTable(location / "manifests", VALIDATION_RESULT_SCHEMA)
        self.withdrawn = BatchTable(location / "withdrawn", struct(path=STRING))
        self._open_batch = location / "open_batch.json"

    def unfinished(self) -> FileBatch | None:
        """Return the batch that was started but not committed, if any."""
        state = self._open_batch.read_json()
        if not state:
            return None
        return FileBatch(verdicts=self.manifests.read(state["batch_id"]), **state)

    def not_yet_accepted(self, files_df: DataFrame) -> DataFrame:
        """Return the files whose path is not in the ledger. Files rewritten after processing remain excluded."""
        return files_df.join(
            self.ledger.read().select("path").distinct(), "path", "left_anti"
        )

    def not_withdrawn(self, files_df: DataFrame) -> DataFrame:
        """Filter out files that belong to a withdrawn batch."""
        return (
            files_df.join(self.withdrawn.read(), "path", "left_anti")
            if self.withdrawn.batch_ids()
            else files_df
        )

    def withdraw(self, batch_id: int) -> None:
        """Exclude a committed batch's files from all later runs, including rebuilds."""
        if (
            batch_id in self.ledger.batch_ids()
            and self.withdrawn.read(batch_id).isEmpty()
        ):
            self.withdrawn.write(batch_id, self.ledger.read(batch_id))

    def propose(self, validation_df: DataFrame, rebuild: bool) -> FileBatch:
        """Save the validation results as the manifest of the next batch."""
        batch_id = (
            max(
                [
                    self._open_batch.read_json().get("batch_id", 0),
                    *self.ledger.batch_ids(),
                ]
            )
            + 1
        )
        self.manifests.write(batch_id, validation_df)
        return FileBatch(batch_id, self.manifests.read(batch_id), rebuild)

    def begin(self, batch: FileBatch, **settings: object) -> None:
        """Mark the batch as open so that later runs must finish it, and save the ``settings`` to reuse on retry."""
        self._open_batch.write_json(
            {"batch_id": batch.batch_id, "rebuild": batch.rebuild, "choices": settings}
        )

    def commit(self, batch: FileBatch, run_time: datetime) -> None:
        """Record the loaded files in the ledger and close the batch. Other files are revalidated on the next run."""
        entries_df = batch.verdicts.where(is_loaded()).withColumn(
            "processed_at", lit(run_time)
        )
        if batch.rebuild:
            self.ledger.overwrite(entries_df)
        else:
            self.ledger.write(batch.batch_id, entries_df)
        self._open_batch.write_json({})


def audit_ledger(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the ``state`` of each path in either table: pending, missing, rewritten since processing, or current."""
    ledger_stats_df = ledger_df.groupBy("path").agg(
        count("*").alias("entries"),
        F.max("processed_at").alias("last_processed_at"),
    )
    state = (
        when(col("entries").isNull(), "pending")
        .when(col("arrived_at").isNull(), "missing")
        .when(col("arrived_at") > col("last_processed_at"), "rewritten")
        .otherwise("current")
    )
    return (
        files_df.select("path", "arrived_at")
        .join(ledger_stats_df, "path", "full")
        .select(
            "path", state.alias("state"), "entries", "arrived_at", "last_processed_at"
        )
        .fillna(0, "entries")
    )
