"""Shared input and setup helpers for queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tilth.plans.transform import prepare
from tilth.settings import Rules
from tilth.sources.archive import Archive
from tilth.storage.scratch import create_scratch_folder
from tilth.storage.store import Store

# Default timestamp for splitting the archive in queries that compare earlier and later deliveries.
CUTOFF = datetime(2024, 12, 1, tzinfo=timezone.utc)


def load_prepared_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Rules]:
    """Clean, localize, calibrate and flag all archived readings as one batch; return them with the rules used."""
    archive = Archive(spark, data_dir)
    rules = archive.rules()
    return prepare(archive.readings(), rules), rules


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store in a scratch directory."""
    return Store(spark, create_scratch_folder(spark, "store").path)
