"""Skew-aware partitioning that lets per-series transformations share a single shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tilth.schema import SERIES_KEYS

SKEW_THRESHOLD_CONF = "spark.tilth.crowdedRows"
DEFAULT_SKEW_THRESHOLD = 10_000

ROWS_PER_TASK_CONF = "spark.tilth.taskRows"
DEFAULT_ROWS_PER_TASK = 400_000

_BUCKETS = 1 << 20
_SUB_BUCKETS_PER_TASK = 64

_Transform = Callable[[DataFrame], DataFrame]


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a group is never considered skewed, however small the other groups are."""
    return int(spark.conf.get(SKEW_THRESHOLD_CONF, str(DEFAULT_SKEW_THRESHOLD)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for sorts and aggregations."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def estimate_num_partitions(spark: SparkSession, row_count: float) -> int:
    """Return the number of partitions needed at ``spark.tilth.taskRows`` rows each, with at least one per core."""
    return max(
        math.ceil(row_count / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_size(df: DataFrame, row_count: float, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the estimated ``row_count``.

    Spark never exceeds ``spark.sql.shuffle.partitions`` and coalesces partitions by compressed size, which for
    readings is a small fraction of their in-memory size. Its default sizing is therefore used only for small shuffles.
    """
    spark = df.sparkSession
    return (
        df.repartition(estimate_num_partitions(spark, row_count), *keys)
        if row_count > get_rows_per_task(spark)
        else df.repartition(*keys)
    )


def copartition_for_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides of a join with :func:`repartition_by_size`, unless they fit in a single task.

    This triggers a count of both inputs, so pass plain scans.
    """
    row_count = left.select().union(right.select()).count()
    if row_count <= get_rows_per_task(left.sparkSession):
        return left, right
    return repartition_by_size(left, row_count, *keys), repartition_by_size(
        right, row_count, *keys
    ).hint("merge")


def apply_per_series(
    readings: DataFrame,
    transform: _Transform,
    finer: Sequence[str] = (),
    then: _Transform = lambda df: df,
) -> DataFrame:
    """Compute ``then(transform(readings))`` for transformations that process each series independently.

    Non-skewed series are first partitioned by series key with :func:`repartition_by_size`. ``transform`` then needs
    no further shuffle however often it groups, and each series stays co-located, so downstream partial aggregation
    reduces the data before it is shuffled.

    Skew is detected by counting rows per hash bucket in a two-column scan. A bucket is skewed if it exceeds both half
    a task's share of rows and ``spark.tilth.crowdedRows``, so there are at most two per task. Skewed rows skip the
    repartition, letting Spark partially aggregate them and distribute them by the finer-grained keys of ``transform``.

    Those tasks still grow with series size, so once the skewed rows exceed one task's target size per core, they are
    repartitioned in the same way with the ``finer`` columns added to the key. ``transform`` must never combine rows
    that differ in those columns; such logic belongs in ``then``, which always receives complete series.
    """
    return _apply_per_group(readings, transform, then, SERIES_KEYS, finer, _BUCKETS)


def _apply_per_group(
    df: DataFrame,
    transform: _Transform,
    then: _Transform,
    keys: Sequence[str],
    finer: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*keys), num_buckets)
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    rows_per_task = least(
        F.sum("count") / shuffle_partitions, lit(get_rows_per_task(spark))
    )
    skew_threshold = bucket_counts.agg(
        greatest(rows_per_task / 2, lit(get_skew_threshold(spark)))
    ).scalar()

    flagged_counts = bucket_counts.withColumn(
        "crowded", when(col("count") > skew_threshold, col("bucket"))
    )
    non_skewed_count_expr = coalesce(
        F.sum(when(col("crowded").isNull(), col("count"))), lit(0)
    )
    skewed_buckets, non_skewed_count, total_count = flagged_counts.agg(
        collect_list("crowded"), non_skewed_count_expr, F.sum("count")
    ).first()
    if not skewed_buckets:
        return then(transform(repartition_by_size(df, non_skewed_count, *keys)))
    non_skewed_result = then(
        transform(
            repartition_by_size(
                df.where(~bucket.isin(skewed_buckets)), non_skewed_count, *keys
            )
        )
    )
    skewed = df.where(bucket.isin(skewed_buckets))
    skewed_count = total_count - non_skewed_count
    if finer and skewed_count > get_rows_per_task(spark) * min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        num_sub_buckets = (
            max(estimate_num_partitions(spark, skewed_count), shuffle_partitions)
            * _SUB_BUCKETS_PER_TASK
        )
        skewed_result = _apply_per_group(
            skewed, transform, lambda x: x, [*keys, *finer], (), num_sub_buckets
        )
        return non_skewed_result.unionByName(then(skewed_result))
    return non_skewed_result.unionByName(then(transform(skewed)))
