"""Distributed exact medians that, unlike Spark's ``median``, do not collect a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile,
    shiftright,
    spark_partition_id,
)

from tilth.storage.scratch import stage

MAX_SINGLE_TASK_VALUES = 200_000


def exact_median(
    df: DataFrame, column: str, max_single_task_values: int = MAX_SINGLE_TASK_VALUES
) -> float | None:
    """Return the median of a column's non-null values, or None if there are none.

    Low-cardinality measures such as battery level have a few thousand distinct values regardless of row count, so
    their value counts fit in one task. Above ``max_single_task_values`` distinct values, the work is distributed.
    """
    value_counts = _value_counts(df, column, by=()).limit(max_single_task_values + 1)
    distinct_count, median = value_counts.agg(
        count("*"), percentile(column, 0.5, col("count"))
    ).first()
    if distinct_count <= max_single_task_values:
        return median
    single_group = df.select(column, lit(0).alias("whole"))
    return exact_medians(single_group, column, by=["whole"]).first()["median"]


def exact_medians(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return the ``median`` of a column's non-null values for each group with non-null keys.

    The distinct values are range-partitioned. Cumulative row counts identify the partitions that contain
    a group's middle ranks, and only those are searched.
    """
    range_partitioned = _value_counts(df, column, by).repartitionByRange(*by, column)
    value_counts = stage(
        range_partitioned.withColumn("slice", spark_partition_id()), "median"
    )

    group_window = Window.partitionBy(*by)
    total_rows = F.sum("slice_rows").over(group_window)
    median_partitions = (
        value_counts.groupBy(*by, "slice")
        .agg(F.sum("count").alias("slice_rows"))
        .withColumns(
            {
                "rows_before": F.sum("slice_rows").over(group_window.orderBy("slice"))
                - col("slice_rows"),
                "low_rank": shiftright(total_rows + 1, 1),
                "high_rank": shiftright(total_rows + 2, 1),
            }
        )
        .where("rows_before < high_rank AND rows_before + slice_rows >= low_rank")
    )

    partition_window = Window.partitionBy(*by, "slice").orderBy(column)
    return (
        value_counts.join(median_partitions, [*by, "slice"])
        .withColumn(
            "last_rank", col("rows_before") + F.sum("count").over(partition_window)
        )
        .where("last_rank - count < high_rank AND last_rank >= low_rank")
        .groupBy(*by)
        .agg((F.min(column) / 2 + F.max(column) / 2).alias("median"))
    )


def _value_counts(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return df.where(col(column).isNotNull()).groupBy(*by, column).count()
