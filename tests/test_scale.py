"""Test physical query plans and the code paths used only for large or skewed data."""

from __future__ import annotations

import math
import random
import re
import statistics

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, spark_partition_id

from tests.compare import assert_same_rows, rows_of
from tests.samples import make_dataframe, reading, utc
from tilth.operators.lookup import BROADCAST_BYTES_CONF, GroupLookup
from tilth.operators.median import exact_median, exact_medians
from tilth.operators.partitioning import SKEW_THRESHOLD_CONF, apply_per_series
from tilth.plans.transform import parsed_readings
from tilth.queries import averages, cleaning, coverage, deliveries, enrichment, quality
from tilth.schema import DOUBLE, STRING, struct
from tilth.settings import Rules


def get_query_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("one_task_values", [1000, 2])
@pytest.mark.parametrize(
    "values",
    [
        [],
        [4.0],
        [1.0, 2.0, 4.0, 9.0],
        [1.0] * 50 + [2.0, 3.0, 4.0],
        [-math.inf, 1.0, 2.0, math.inf, math.inf],
    ],
)
def test_exact_median(spark, values, one_task_values):
    df = make_dataframe(
        spark, [(value,) for value in [*values, None]], struct(level=DOUBLE)
    )
    assert exact_median(df, "level", one_task_values) == (
        statistics.median(values) if values else None
    )


def test_exact_medians_for_groups_spanning_many_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", 40)
    rng = random.Random(1)
    groups = {
        f"size {size}": [float(rng.randrange(30)) for _ in range(size)]
        for size in [*range(1, 12), 500, 501]
    }
    df = make_dataframe(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        struct(name=STRING, value=DOUBLE),
    )
    expected = {name: statistics.median(values) for name, values in groups.items()}
    assert dict(exact_medians(df, "value", ["name"]).collect()) == expected


@pytest.mark.parametrize("budget", [0, 200, 1 << 20])
def test_lookup_matches_left_join_for_any_broadcast_budget(spark, set_conf, budget):
    set_conf(BROADCAST_BYTES_CONF, budget)
    join_key = expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id > 9 THEN string(id % 500) END"
    )
    df = spark.range(3000).withColumn("key", join_key)
    counts_df = df.where("key <> '7'").groupBy("key").count()
    assert_same_rows(
        GroupLookup(counts_df, ["key"], "count").attach(df),
        df.join(counts_df, "key", "left"),
    )


def test_lookup_keeps_hot_key_distributed_across_partitions(spark, set_conf):
    set_conf(BROADCAST_BYTES_CONF, 200)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(30_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 'hot', string(id % 500))")
    )
    joined_df = GroupLookup(df.groupBy("key").count(), ["key"], "count").attach(df)
    max_partition_rows_df = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("count").alias("rows"))
        .agg(F.max("rows"))
    )
    assert max_partition_rows_df.first()[0] < 30_000 / 6


def test_colocates_regular_series_and_splits_skewed_series(spark, set_conf):
    set_conf(SKEW_THRESHOLD_CONF, 100)
    set_conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(30_000).selectExpr(
        "CASE WHEN id % 3 > 0 THEN string(id % 500) END AS sensor_id",
        "string(id % 2) AS reading_type",
        "id",
    )
    partitioned_df = apply_per_series(
        df, lambda series_df: series_df.dropDuplicates()
    ).withColumn("task", spark_partition_id())
    partition_counts = dict(
        partitioned_df.groupBy("sensor_id").agg(count_distinct("task")).collect()
    )
    assert partition_counts.pop(None) == 8
    assert sum(count == 1 for count in partition_counts.values()) > 0.95 * len(
        partition_counts
    )
    assert_same_rows(partitioned_df.drop("task"), df)


@pytest.mark.parametrize(
    "query", [coverage.hourly_counts, deliveries.conflicting_readings]
)
def test_repeated_series_aggregations_use_single_shuffle(
    spark, odd_archive, capsys, query
):
    assert (
        get_query_plan(query(spark, odd_archive), capsys).count("hashpartitioning") == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        enrichment.transform_readings,
        cleaning.approx_impute_battery,
        averages.rolling_average,
        coverage.hourly_presence,
        coverage.daily_completeness,
        deliveries.late_arrivals,
        quality.anomaly_episodes,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, odd_archive, capsys, query):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_query_plan(query(spark, odd_archive), capsys),
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, odd_archive, capsys):
    missing_pct_plan = get_query_plan(quality.missing_pct(spark, odd_archive), capsys)
    assert "ReadSchema: struct<reading_type:string,value:double>" in missing_pct_plan
    time_gaps_plan = get_query_plan(coverage.time_gaps(spark, odd_archive), capsys)
    assert re.search(r"PushedFilters: .*IsNotNull\(sensor_id\)", time_gaps_plan)
    assert "battery_level" not in time_gaps_plan and "Generate" not in time_gaps_plan


@pytest.mark.parametrize(
    "query",
    [enrichment.flag_anomalies, enrichment.calendar_columns, cleaning.drop_incomplete],
)
def test_row_level_transformations_do_not_shuffle(spark, odd_archive, capsys, query):
    assert "Exchange" not in get_query_plan(query(spark, odd_archive), capsys)


def test_parsed_batch_stages_timestamps_as_bigint(spark):
    parsed_df = parsed_readings(
        make_dataframe(spark, map(reading, ["1969-12-31 23:59:59.9", "junk"])), Rules()
    )
    assert (
        dict(spark.read.parquet(*parsed_df.inputFiles()).dtypes)["timestamp_dt"]
        == "bigint"
    )
    expected = {("", utc(1969, 12, 31, 23, 59, 59)), ("junk", None)}
    assert set(rows_of(parsed_df.select("timestamp", "timestamp_dt"))) == expected
