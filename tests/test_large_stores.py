"""Tests for publishing and maintaining a store whose daily means exceed the broadcast threshold."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, list_parquet_files, run_sql
from tests.samples import make_dataframe, reading, utc
from tilth import Rules, Store, prepare
from tilth.operators.averages import attach_means, attach_means_by_date
from tilth.operators.lookup import BROADCAST_BYTES_CONF
from tilth.operators.partitioning import ROWS_PER_TASK_CONF
from tilth.plans.publish import replace_readings
from tilth.queries import tables, tables_sql
from tilth.sources.archive import Archive


@pytest.fixture(autouse=True)
def small_broadcasts(set_conf) -> None:
    set_conf(BROADCAST_BYTES_CONF, 2000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/St_Johns"])
def test_attach_means_by_date_matches_join(spark, odd_archive, set_conf, zone):
    set_conf(ROWS_PER_TASK_CONF, 100)
    skewed_date_rows = [
        reading(utc(2024, 11, 5, 12, *divmod(second, 60)).isoformat())
        for second in range(150)
    ]
    readings = prepare(
        Archive(spark, odd_archive)
        .readings()
        .union(make_dataframe(spark, skewed_date_rows)),
        Rules(zone=zone),
    )
    with_means, is_partitioned = attach_means_by_date(readings)
    assert is_partitioned
    assert_same_rows(with_means, attach_means(readings).select(with_means.columns))


def test_large_date_partition_is_written_as_one_sorted_file_per_task(
    spark, folder, set_conf
):
    set_conf(ROWS_PER_TASK_CONF, 100)
    rows = [
        reading(f"2024-01-01 0{hour}:00:00", 1.0, f"s{sensor}")
        for sensor in range(200)
        for hour in (3, 1, 2)
    ]
    store = Store(spark, folder.path)
    replace_readings(store, prepare(make_dataframe(spark, rows), Rules()), 1)
    timestamps_per_file = [
        pq.ParquetFile(file).read()["timestamp"].to_pylist()
        for file in list_parquet_files(store.readings.location.path)
    ]
    assert (len(timestamps_per_file), sum(map(len, timestamps_per_file))) == (
        6,
        len(rows),
    )
    assert all(timestamps == sorted(timestamps) for timestamps in timestamps_per_file)


def test_recalibration_matches_reference_sql(spark, odd_archive):
    expected = run_sql(tables_sql.RECALIBRATION_CHANGES, odd_archive)
    assert_same_rows(tables.recalibrate_history(spark, odd_archive), expected)


def test_hourly_history_uses_one_shuffle(spark, odd_archive, capsys):
    history = tables.expire_history(spark, odd_archive)
    history.explain("formatted")
    assert capsys.readouterr().out.count("hashpartitioning") == 1
    assert_same_rows(history, run_sql(tables_sql.HOURLY_HISTORY, odd_archive))


def test_attach_means_by_date_shuffles_each_side_once_without_sort(
    spark, odd_archive, capsys
):
    with_means, _ = attach_means_by_date(
        prepare(Archive(spark, odd_archive).readings(), Rules())
    )
    with_means.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan
    assert plan.count("- Exchange") == 2


def test_small_date_partitions_are_distributed_across_all_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    timestamps = [
        (utc(2024, 1, 1) + timedelta(days=day)).isoformat()
        for day in range(2 * num_cores)
    ]
    rows = [
        reading(timestamp, 1.0, f"s{sensor}")
        for timestamp in timestamps
        for sensor in range(30)
    ]
    with_means, is_partitioned = attach_means_by_date(
        prepare(make_dataframe(spark, rows), Rules())
    )
    assert is_partitioned
    assert with_means.rdd.getNumPartitions() == num_cores
