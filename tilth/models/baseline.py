"""Baselines for z-score outlier detection that are more robust than a batch's own mean and standard deviation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    first,
    min_by,
    monotonically_increasing_id,
    shiftright,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tilth.functions.numbers import valid_std_or_null
from tilth.operators.outliers import (
    is_outlier,
    build_statistics_lookup,
    type_statistics,
    with_z_scores,
    z_score,
)
from tilth.schema import BIGINT, DOUBLE, STRING, struct
from tilth.settings import DEFAULT_SIGMAS
from tilth.storage.location import Location
from tilth.storage.scratch import stage
from tilth.storage.table import Table

BASELINE_SCHEMA = struct(
    reading_type=STRING, type_rows=BIGINT, type_mean=DOUBLE, type_std=DOUBLE
)
VALUE_RANGES = 4096

_RANGE_KEYS = ["reading_type", "range"]


class Baseline:
    """Mean and standard deviation per reading type, computed once and persisted in a table under ``folder``."""

    def __init__(self, folder: Location) -> None:
        self.table = Table(folder / "baseline", BASELINE_SCHEMA)

    def learn(self, history: DataFrame) -> None:
        """Overwrite the baseline with the statistics of ``history``, which must be deduplicated, complete readings."""
        self.table.overwrite(type_statistics(history))

    def score(self, readings: DataFrame, sigmas: float = DEFAULT_SIGMAS) -> DataFrame:
        """Add ``z_score`` and ``is_outlier``. The z-score is null for types without a usable baseline."""
        if not self.table.exists():
            raise FileNotFoundError(
                f"No baseline has been learned at {self.table.location.path}"
            )
        scored = with_z_scores(readings, build_statistics_lookup(self.table.read()))
        return scored.select(
            *readings.columns, "z_score", is_outlier(sigmas).alias("is_outlier")
        )


def compute_iterative_bounds(
    readings: DataFrame, sigmas: float = DEFAULT_SIGMAS, ranges: int = VALUE_RANGES
) -> DataFrame:
    """Return the statistics and bounds of each reading type after iterative sigma clipping converges.

    The distinct values are sorted, split into about ``ranges`` ranges and pre-aggregated to per-range moments once.
    Each iteration keeps or drops whole ranges based on their moments and rescans only the ranges that straddle a
    bound, at most two per unconverged type.
    """
    values = _range_partition_values(readings, ranges)
    type_has_outliers = is_outlier(sigmas, z_score("type_lowest")) | is_outlier(
        sigmas, z_score("type_highest")
    )
    within_bounds = ~is_outlier(sigmas, z_score("lowest")) & ~is_outlier(
        sigmas, z_score("highest")
    )
    straddles_bound = (
        ~within_bounds & (z_score("lowest") <= sigmas) & (z_score("highest") >= -sigmas)
    )
    is_inlier = col("value").between(col("lowest"), col("highest")) & ~is_outlier(
        sigmas, z_score()
    )

    iterations, moments = [], _moments(values)
    while True:
        iterations.append(stage(_with_type_statistics(moments), "ranges"))
        active = iterations[-1].where(type_has_outliers)
        num_active, boundary_ids = active.agg(
            count("*"), collect_set(when(straddles_bound, col("range")))
        ).first()
        if not num_active:
            break
        rescanned = (
            values.where(col("range").isin(boundary_ids))
            .join(active.where(straddles_bound), _RANGE_KEYS)
            .where(is_inlier)
        )
        moments = (
            active.where(within_bounds)
            .select(moments.columns)
            .union(_moments(rescanned))
        )

    margin = col("type_std") * sigmas
    return (
        reduce(DataFrame.union, iterations)
        .groupBy("reading_type")
        .agg(
            (count_distinct("type_rows") - 1).cast("int").alias("rounds"),
            F.min("type_rows").alias("kept_rows"),
            (F.max("type_rows") - F.min("type_rows")).alias("removed_rows"),
            min_by("type_mean", "type_rows").alias("type_mean"),
            min_by("type_std", "type_rows").alias("type_std"),
        )
        .withColumns(
            {
                "lower_bound": col("type_mean") - margin,
                "upper_bound": col("type_mean") + margin,
            }
        )
    )


def _range_partition_values(readings: DataFrame, ranges: int) -> DataFrame:
    """Stage each distinct value with its count (``copies``) and ``range``, sorted to allow data skipping by range."""
    sort_keys = ["reading_type", "value"]
    counts = stage(
        readings.groupBy(*sort_keys).agg(count("*").alias("copies")), "value-counts"
    )
    range_id = shiftright(
        monotonically_increasing_id(), (counts.count() // ranges).bit_length()
    )
    return stage(
        counts.orderBy(*sort_keys).withColumn("range", range_id), "value-ranges"
    )


def _moments(values: DataFrame) -> DataFrame:
    """Compute the row count, mean, variance, min and max of each range, weighting values by ``copies``.

    Spark has no weighted variance. Values with equal counts need no weights, so they are aggregated first and those
    few groups are pooled. This avoids the catastrophic cancellation that huge error codes cause in sums of squares.
    """
    moments_by_weight = values.groupBy(*_RANGE_KEYS, "copies").agg(
        F.sum("copies").alias("rows"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    return (
        moments_by_weight.withColumn(
            "range_mean", _pooled_mean(Window.partitionBy(*_RANGE_KEYS))
        )
        .groupBy(*_RANGE_KEYS)
        .agg(
            F.sum("rows").alias("rows"),
            first("range_mean").alias("mean"),
            (_sum_squared_deviations("range_mean") / F.sum("rows")).alias("variance"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def _with_type_statistics(moments: DataFrame) -> DataFrame:
    """Add type-level statistics to each range. Window partitions hold one row per range, so their size is bounded."""
    type_window = Window.partitionBy("reading_type")
    type_stats = {
        "type_rows": F.sum("rows").over(type_window),
        "type_mean": _pooled_mean(type_window),
        "type_lowest": F.min("lowest").over(type_window),
        "type_highest": F.max("highest").over(type_window),
    }
    is_constant = col("type_highest") - col("type_lowest") == 0
    sum_squares = when(is_constant, 0.0).otherwise(
        _sum_squared_deviations("type_mean").over(type_window)
    )
    return (
        moments.withColumns(type_stats)
        .withColumn("type_std", sqrt(try_divide(sum_squares, col("type_rows") - 1)))
        .withColumn("type_spread", valid_std_or_null(col("type_std")))
    )


def _pooled_mean(window: WindowSpec) -> Column:
    return F.sum(col("rows") * col("mean")).over(window) / F.sum("rows").over(window)


def _sum_squared_deviations(mean_col: str) -> Column:
    return F.sum(col("rows") * (col("variance") + (col("mean") - col(mean_col)) ** 2))
