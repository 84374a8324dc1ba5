"""Queries for the cleaning stage and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.operators import cleaning
from tilth.operators.outliers import capped_value, is_outlier
from tilth.operators.partitioning import apply_per_series
from tilth.plans import audit
from tilth.plans.transform import clean, distinct_readings, score
from tilth.schema import READING_COLUMNS
from tilth.settings import Rules
from tilth.sources.archive import Archive


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate readings within and across source files."""
    return apply_per_series(Archive(spark, data_dir).readings(), cleaning.deduplicate)


def impute_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, fill missing battery levels with the exact median and flag those rows as ``imputed``."""
    deduplicated_df = distinct_readings(Archive(spark, data_dir).readings())
    return cleaning.fill_battery(
        deduplicated_df, cleaning.battery_median(deduplicated_df)
    )


def approx_impute_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings and add ``filled_level``, imputing missing battery levels with an approximate median."""
    return cleaning.fill_battery_approximately(deduplicate(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings missing a sensor ID, timestamp, reading type or value. Duplicates are kept."""
    return cleaning.nan_as_null(
        cleaning.drop_incomplete(Archive(spark, data_dir).readings())
    )


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings more than three standard deviations from their type's mean, with their uncapped values."""
    scored_df = score(distinct_readings(Archive(spark, data_dir).readings()))
    return scored_df.where(is_outlier()).select(
        *READING_COLUMNS, "type_mean", "type_std", "z_score"
    )


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct, complete readings with a capped value for each ``low_tail`` strategy."""
    return score(distinct_readings(Archive(spark, data_dir).readings())).select(
        *READING_COLUMNS,
        capped_value(low_tail="lower").alias("capped_value"),
        capped_value(low_tail="upper").alias("capped_upper"),
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all readings as one batch: deduplicate, impute battery levels, drop incomplete rows and cap outliers."""
    return clean(Archive(spark, data_dir).readings(), Rules())


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed, capped or flagged during cleaning and transformation."""
    archive = Archive(spark, data_dir)
    return audit.cleaning_audit(archive.readings(), archive.rules())


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings rejected during transformation, with reasons, so they can be traced to devices or repaired."""
    return audit.rejected_rows(Archive(spark, data_dir).readings(), Rules())
