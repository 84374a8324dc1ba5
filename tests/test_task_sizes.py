"""Tests that task count scales with row count, regardless of the session's shuffle partition setting."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.compare import assert_same_rows, run_sql
from tests.samples import reading, utc, write_archive
from tilth import Store
from tilth.operators.lookup import BROADCAST_BYTES_CONF, GroupLookup
from tilth.operators.partitioning import (
    SKEW_THRESHOLD_CONF,
    ROWS_PER_TASK_CONF,
    apply_per_series,
)
from tilth.plans.publish import merge_daily_summary
from tilth.queries import coverage_sql, quality_sql, tables_sql
from tilth.queries.catalog import get_all_queries
from tilth.storage.table import Table
from tilth.streaming.job import StreamJob, create_heartbeat_stream

SENSORS, HOURS, TASK_ROWS = 400, 12, 120


@pytest.fixture(scope="module")
def even_archive(tmp_path_factory) -> str:
    start = utc(2024, 11, 1)
    rows = [
        (
            *reading(
                (start + timedelta(hours=hour)).isoformat(),
                20.0 + hour % 5,
                f"s{sensor}",
            ),
            "file",
            start,
        )
        for sensor in range(SENSORS)
        for hour in range(HOURS)
    ]
    conflicting_row = (*rows[0][:3], 21.0, *rows[0][4:])
    return write_archive(
        tmp_path_factory.mktemp("even"), [*rows, rows[0], conflicting_row], {}
    )


def get_max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "name",
    [
        "conflicting_readings",
        "hourly_counts",
        "upsert_daily_summary",
        "reporting_cadence",
        "upsert_sensor_summary",
        "dataset_overview",
        "rejected_rows",
        "deduplicate",
    ],
)
def test_query_task_count_scales_with_rows_without_changing_result(
    spark, even_archive, set_conf, name
):
    query = get_all_queries()[name]
    sc = spark.sparkContext
    expected = query(spark, even_archive).toArrow()
    set_conf(ROWS_PER_TASK_CONF, TASK_ROWS)
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        assert_same_rows(query(spark, even_archive), expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        >= SENSORS * HOURS / TASK_ROWS
    )


def test_lookup_too_large_to_broadcast_is_joined_in_small_partitions(spark, set_conf):
    set_conf(BROADCAST_BYTES_CONF, 200)
    set_conf(ROWS_PER_TASK_CONF, 500)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(20_000).selectExpr("string(id % 5000) AS key")
    joined_df = GroupLookup(
        df.groupBy("key").agg(count("*").alias("rows")), ["key"], "rows"
    ).attach(df)
    assert get_max_partition_rows(joined_df) < 1000


def test_series_over_task_row_limit_is_split_even_if_small_fraction_of_input(
    spark, set_conf
):
    set_conf(SKEW_THRESHOLD_CONF, 10)
    set_conf(ROWS_PER_TASK_CONF, 500)
    set_conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(24_000).selectExpr(
        "if(id < 1200, 'mast', string(id)) AS sensor_id",
        "if(id < 5000, 'ph', 'humidity') AS reading_type",
        "sqrt(id) AS value",
    )
    assert (
        get_max_partition_rows(
            apply_per_series(df, lambda subset_df: subset_df.distinct())
        )
        < 1000
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_deduplicate",
        "stream_hourly_summary",
    ],
)
def test_state_partition_count_scales_with_largest_delivery(
    spark, even_archive, set_conf, monkeypatch, name
):
    set_conf(ROWS_PER_TASK_CONF, 2 * TASK_ROWS)
    output_uris, drain = [], StreamJob.drain
    monkeypatch.setattr(
        StreamJob, "drain", lambda job: output_uris.append(job.output.uri) or drain(job)
    )
    assert (
        get_all_queries()[name](spark, even_archive)
        .select("sensor_id")
        .distinct()
        .count()
        == SENSORS
    )
    offset_log = (
        Path(output_uris[0].removeprefix("file:"), "checkpoint", "offsets", "0")
        .read_text()
        .splitlines()
    )
    num_partitions = int(
        json.loads(offset_log[1])["conf"]["spark.sql.shuffle.partitions"]
    )
    assert num_partitions >= SENSORS * HOURS / (2 * TASK_ROWS)


def test_stream_uses_small_splits_unless_session_sets_max_partition_bytes(
    spark, folder, set_conf
):
    key = "spark.sql.files.maxPartitionBytes"
    split_sizes = []
    writer = create_heartbeat_stream(spark).writeStream.foreachBatch(
        lambda batch_df, _: split_sizes.append(batch_df.sparkSession.conf.get(key))
    )
    StreamJob(writer, folder / "first", lambda: None).drain()
    assert spark.conf.get(key, None) is None
    set_conf(key, "3m")
    StreamJob(writer, folder / "second", lambda: None).drain()
    assert split_sizes == ["8m", "3m"]


@pytest.fixture(scope="module")
def busy_archive(tmp_path_factory) -> str:
    """Write a skewed archive with a single series and one heavily duplicated reading."""
    start = utc(2024, 11, 1)
    times = [
        (start + timedelta(seconds=7 * step)).isoformat()
        for step in range(SENSORS * HOURS)
    ]
    rows = [
        (*reading(time, 20.0 + step % 5, "mast"), "file", start)
        for step, time in enumerate(times)
    ]
    return write_archive(tmp_path_factory.mktemp("busy"), rows + rows[:1] * 1000, {})


def get_max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


SKEW_QUERIES = {
    "hourly_counts": coverage_sql.HOURLY_COUNTS,
    "upsert_sensor_summary": tables_sql.SENSOR_SUMMARY_OF_MONTHLY_BATCHES,
    "dataset_overview": quality_sql.DATASET_OVERVIEW,
}


@pytest.mark.parametrize("name", SKEW_QUERIES)
def test_skewed_series_task_count_scales_with_rows(spark, busy_archive, set_conf, name):
    set_conf(SKEW_THRESHOLD_CONF, 10)
    set_conf(ROWS_PER_TASK_CONF, TASK_ROWS)
    query = get_all_queries()[name]
    expected = run_sql(SKEW_QUERIES[name], busy_archive)
    num_tasks = get_max_stage_tasks(
        spark, lambda: assert_same_rows(query(spark, busy_archive), expected)
    )
    assert num_tasks >= SENSORS * HOURS / TASK_ROWS


def test_daily_summary_merge_task_count_scales_with_rows(spark, folder, set_conf):
    set_conf(ROWS_PER_TASK_CONF, 100)
    column_exprs = [
        "'ph' AS reading_type",
        "DATE '2024-01-01' AS date",
        "false AS anomalous_reading",
        "9d AS battery_level",
    ]
    store = Store(spark, folder.path)
    readings = spark.range(2000).selectExpr("string(id) AS sensor_id", *column_exprs)
    merge_daily_summary(store, readings.withColumn("value", lit(1.0)), 1)
    assert (
        get_max_stage_tasks(
            spark,
            lambda: merge_daily_summary(
                store, readings.withColumn("value", lit(3.0)), 2
            ),
        )
        >= 40
    )
    assert store.daily_summary.read().groupBy(
        "avg_value", "record_count"
    ).count().collect() == [(2.0, 2, 2000)]


def test_upsert_task_count_scales_with_rows(spark, folder, set_conf):
    set_conf(ROWS_PER_TASK_CONF, 100)
    existing_df, updates_df = (
        spark.range(start, start + 2000).withColumn("start", lit(start))
        for start in (0, 500)
    )
    table = Table(folder / "table", existing_df.schema)
    table.upsert(existing_df, ["id"])
    assert get_max_stage_tasks(spark, lambda: table.upsert(updates_df, ["id"])) >= 40
    assert dict(table.read().groupBy("start").count().collect()) == {0: 500, 500: 2000}
