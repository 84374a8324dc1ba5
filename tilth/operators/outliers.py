"""Z-score outlier detection and capping per reading type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from tilth.functions.numbers import sample_std, valid_std_or_null
from tilth.operators.lookup import GroupLookup
from tilth.settings import DEFAULT_SIGMAS, LowTail

SCORE_COLUMNS = ("type_rows", "type_mean", "type_std", "type_spread", "z_score")


def type_statistics(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count, mean and sample standard deviation per reading type within each ``by`` group."""
    return readings.groupBy(*by, "reading_type").agg(
        count("*").alias("type_rows"),
        avg("value").alias("type_mean"),
        sample_std(col("value")).alias("type_std"),
    )


def build_statistics_lookup(
    statistics: DataFrame, by: Sequence[str] = ()
) -> GroupLookup:
    """Build a skew-tolerant lookup from :func:`type_statistics`, since a few types account for nearly all rows."""
    with_valid_std = statistics.withColumn(
        "type_spread", valid_std_or_null(col("type_std"))
    )
    return GroupLookup(with_valid_std, [*by, "reading_type"], weight="type_rows")


def z_score(column: str = "value") -> Column:
    """Return the z-score of ``column`` within its reading type, or null if the type has no valid standard deviation."""
    return (col(column) - col("type_mean")) / col("type_spread")


def with_z_scores(readings: DataFrame, statistics: GroupLookup) -> DataFrame:
    """Join the per-type statistics onto each reading and add its ``z_score``."""
    return statistics.attach(readings).withColumn("z_score", z_score())


def is_outlier(
    sigmas: float = DEFAULT_SIGMAS, score: Column | str = "z_score"
) -> Column:
    """Return whether the absolute z-score is strictly greater than ``sigmas``; never null."""
    return coalesce(F.abs(score) > sigmas, lit(False))


def capped_value(sigmas: float = DEFAULT_SIGMAS, low_tail: LowTail = "lower") -> Column:
    """Clip a scored row's value to within ``sigmas`` standard deviations of its type's mean.

    ``low_tail="upper"`` also replaces low outliers with the upper bound, for backward compatibility with tables
    that were built that way.
    """
    value = col("value")
    max_deviation = col("type_spread") * sigmas
    lower = col("type_mean") - max_deviation
    upper = col("type_mean") + max_deviation
    return (
        when(value > upper, upper)
        .when(value < lower, upper if low_tail == "upper" else lower)
        .otherwise(value)
    )
