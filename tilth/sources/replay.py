"""Replay archived deliveries in arrival order to backfill or test a job."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tilth.operators.deliveries import arrival_month
from tilth.storage.location import Location
from tilth.storage.parquet import parquet_writer


class ArchiveReplay:
    """Replay archived rows by UTC calendar month of ``arrived_at``, advancing a simulated clock with each batch."""

    def __init__(self, archive_df: DataFrame) -> None:
        self.archived = archive_df
        self._micros = 0

    def __iter__(self) -> Iterator[DataFrame]:
        """Yield monthly batches, oldest first. Each uses a simple range filter to allow row group pruning."""
        micros = unix_micros("arrived_at")
        bounds_df = (
            self.archived.groupBy(arrival_month().alias("month"))
            .agg(F.min(micros), F.max(micros))
            .drop("month")
        )
        for min_micros, max_micros in sorted(bounds_df.collect()):
            self._micros = max_micros
            start = timestamp_micros(lit(min_micros))
            end = timestamp_micros(lit(max_micros))
            yield self.archived.where(col("arrived_at").between(start, end))

    def largest_month(self) -> int:
        """Return the row count of the largest monthly batch."""
        return (
            self.archived.groupBy(arrival_month())
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )

    def now(self) -> datetime:
        """Return the latest arrival time replayed so far."""
        return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(
            microseconds=self._micros
        )


def iter_arrival_months(archive_df: DataFrame) -> Iterator[DataFrame]:
    """Iterate over the monthly batches of an :class:`ArchiveReplay` when its clock is not needed."""
    return iter(ArchiveReplay(archive_df))


def split_by_arrival_time(
    archive_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that arrived before ``cutoff`` and those that arrived at or after it."""
    is_before_cutoff = col("arrived_at") < lit(cutoff)
    return archive_df.where(is_before_cutoff), archive_df.where(~is_before_cutoff)


def append_uploads(readings_df: DataFrame, folder: Location) -> None:
    """Append readings to ``folder`` as new Parquet files, simulating gateway uploads."""
    parquet_writer(readings_df).save(folder.path, mode="append")
