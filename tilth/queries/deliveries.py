"""Queries that profile source files and diagnose duplicates, conflicts and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.operators import deliveries, health, profiling
from tilth.operators.localize import distinct_usable_readings, parse_timestamps
from tilth.operators.partitioning import apply_per_series
from tilth.settings import DEFAULT_ZONE
from tilth.sources.archive import Archive


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, sensor and reading type counts and the min and max raw timestamp strings per source file."""
    return profiling.file_summary(Archive(spark, data_dir).deliveries(), "source_file")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each reading column per source file."""
    return profiling.null_profile(Archive(spark, data_dir).deliveries(), "source_file")


def value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw value range and row count per source file and reading type."""
    return profiling.value_profile(Archive(spark, data_dir).deliveries(), "source_file")


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and duplicate rows per source file and flag files that contain only duplicates."""
    return deliveries.resent_files(Archive(spark, data_dir).deliveries())


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize conflicting rows that share a series and second. All of them still count toward the averages."""
    raw_df = Archive(spark, data_dir).readings()
    return apply_per_series(
        raw_df,
        lambda readings: deliveries.conflicting_readings(
            distinct_usable_readings(readings)
        ),
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whitespace and case variants of sensor IDs and reading types, which split series and miss rule lookups."""
    return deliveries.name_variants(Archive(spark, data_dir).readings())


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose timestamps are unparsable, ahead of the file arrival time or far behind it."""
    return health.clock_faults(Archive(spark, data_dir).deliveries())


def late_arrivals(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Summarize arrival lag and the number of earlier date partitions affected, per arrival date."""
    return deliveries.late_arrivals(
        parse_timestamps(Archive(spark, data_dir).deliveries()), zone
    )
