"""Storage tests: file layout, replacement, recovery, maintenance and scratch space."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import FileSnapshot, assert_same_rows, list_parquet_files, run_sql
from tests.samples import (
    CALIBRATION,
    EDGE_CASE_SENSOR_IDS,
    EDGE_CASE_READING_TYPES,
    make_dataframe,
    make_edge_case_deliveries,
    reading,
    inject_json_write_failure,
    write_upload,
)
from tilth import Location, Rules, Store, compact, prepare, recalibrate, scratch_scope
from tilth.concurrency import run_concurrently
from tilth.operators.localize import filter_usable_readings, with_local_date
from tilth.plans.maintain import file_layout
from tilth.plans.publish import add_to_history
from tilth.queries import tables
from tilth.queries.common_sql import RAW_CTES
from tilth.storage.parquet import ROW_GROUP_ROWS, parquet_writer
from tilth.storage.report_csv import read_metrics_csv, write_metrics_csv
from tilth.storage.scratch import create_scratch_folder, stage
from tilth.storage.sensor_days import SensorDayTable
from tilth.storage.store import table_by_date
from tilth.storage.table import Table

TABLE_NAMES = ("readings", "daily_summary", "sensor_summary")


def make_dated_readings(spark, rows):
    return with_local_date(filter_usable_readings(make_dataframe(spark, rows)), "UTC")


def publish_in_two_batches(spark, path, rules) -> Store:
    store = Store(spark, str(path))
    rows = make_edge_case_deliveries()
    for batch_id in (1, 2):
        add_to_history(
            store,
            prepare(make_dataframe(spark, rows[batch_id % 2 :: 2]), rules),
            batch_id,
        )
    return store


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Store:
    return publish_in_two_batches(
        spark, tmp_path_factory.mktemp("published"), Rules(calibration=CALIBRATION)
    )


def test_published_files_are_snappy_compressed_and_sorted_by_time(published):
    for path in list_parquet_files(published.readings.location.path):
        file = pq.ParquetFile(path)
        rows = file.read().to_pylist()
        assert file.metadata.row_group(0).column(0).compression == "SNAPPY"
        assert {f"date={row['timestamp'][:10]}" for row in rows} == {path.parent.name}
        sort_keys = [(row["timestamp_dt"], row["sensor_id"]) for row in rows]
        assert sort_keys == sorted(sort_keys)


def test_date_range_read_prunes_partitions(published):
    df = published.read_dates(date(2024, 11, 30), date(2024, 12, 1))
    assert {Path(file).parent.name for file in df.inputFiles()} == {
        "date=2024-11-30",
        "date=2024-12-01",
    }
    assert published.read_dates(date(1999, 1, 1), date(1999, 12, 31)).isEmpty()


def test_republishing_any_batch_is_idempotent(spark, tmp_path, published):
    rules = Rules(calibration=CALIBRATION)
    store = publish_in_two_batches(spark, tmp_path, rules)
    for batch_id in (2, 1):
        add_to_history(
            store,
            prepare(
                make_dataframe(spark, make_edge_case_deliveries()[batch_id % 2 :: 2]),
                rules,
            ),
            batch_id,
        )
    for name in TABLE_NAMES:
        assert_same_rows(getattr(store, name).read(), getattr(published, name).read())


def test_recalibrated_store_matches_store_built_with_same_rules(
    spark, tmp_path, published
):
    store = publish_in_two_batches(spark, tmp_path, Rules())
    rules = Rules(calibration=CALIBRATION)
    assert (
        not recalibrate(store, rules).where("old_avg_value <> new_avg_value").isEmpty()
    )
    rerun_df = recalibrate(store, rules)
    assert_same_rows(
        rerun_df.selectExpr("old_avg_value AS mean"),
        rerun_df.selectExpr("new_avg_value AS mean"),
    )
    assert_same_rows(store.readings.read(), published.readings.read())
    for name in TABLE_NAMES[1:]:
        assert_same_rows(
            getattr(store, name).read().drop("batch_id"),
            getattr(published, name).read().drop("batch_id"),
        )


def test_replace_rewrites_only_affected_sensor_day_with_one_sensor_per_file(
    spark, folder, monkeypatch
):
    initial_df = make_dated_readings(
        spark,
        [
            reading(day, 1.0, sensor)
            for day in ("2024-01-01", "2024-01-02")
            for sensor in EDGE_CASE_SENSOR_IDS
        ],
    )
    table = SensorDayTable(folder / "readings", initial_df.schema)
    moved_names = set()
    move_to = Location.move_to
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda source, target: moved_names.add(target.name) or move_to(source, target),
    )
    table.replace(initial_df)
    snapshot = FileSnapshot(folder.path)

    table.replace(
        make_dated_readings(spark, [reading("2024-01-02", 2.0, "007", "humidity")])
    )
    assert (len(snapshot.written()), len(snapshot.untouched()), moved_names) == (
        1,
        2 * len(EDGE_CASE_SENSOR_IDS) - 1,
        {"state.json"},
    )
    for file in map(pq.ParquetFile, list_parquet_files(folder.path)):
        assert len(file.read()["sensor_id"].unique()) == 1
        assert file.metadata.row_group(0).column(0).compression == "SNAPPY"
    assert sorted(
        table.read()
        .where("sensor_id = '007'")
        .select("reading_type", "value")
        .collect()
    ) == [
        ("humidity", 2.0),
        ("temperature", 1.0),
    ]


def test_skewed_sensor_day_is_split_and_fully_replaced_after_interrupted_write(
    spark, folder, set_conf, monkeypatch
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "DATE '1970-01-01' AS date",
        "'mast' AS sensor_id",
        "timestamp_seconds(id) AS timestamp_dt",
    )
    table = SensorDayTable(folder / "readings", df.schema)
    table.replace(df)
    assert len(list_parquet_files(folder.path)) >= 4
    assert_same_rows(table.read(), df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_json_write_failure(patch, "readings", opening=False)
        table.replace(df.limit(3))
    table.replace(df.limit(2).withColumn("sensor_id", lit("other")))
    assert dict(table.read().groupBy("sensor_id").count().collect()) == {
        "mast": 3,
        "other": 2,
    }


def test_recover_completes_file_replacement_interrupted_between_renames(
    spark, folder, monkeypatch
):
    df = spark.range(6).selectExpr("id", "string(id % 3) AS part")
    table = Table(folder / "table", df.schema, ["part"])
    move_to = Location.move_to
    table.overwrite(df)
    files = table.files_of(table.read_with_positions())

    def fail_on_second_partition(source, target):
        if target.parent.name == "part=1":
            raise ConnectionError("made-up outage")
        move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "move_to", fail_on_second_partition)
        table.replace_files(
            files, table.read_files(files).where("id < 2"), added=df.where("id = 1")
        )
    table.recover()
    assert (sorted(table.read().collect()), table.partitions()) == (
        [(0, "0"), (1, "1"), (1, "1")],
        ["0", "1"],
    )


def test_compact_merges_and_sorts_only_selected_dates(spark, folder):
    df = make_dated_readings(
        spark,
        [
            reading(f"2024-01-0{day} 0{hour}:00:00")
            for day in (1, 2)
            for hour in (3, 1, 2)
        ],
    ).coalesce(1)
    table = table_by_date(folder / "readings", df.schema)
    for _ in range(3):
        replace(table, order_by=()).append(df)
    compact(table, ["2024-01-02"])
    for chunk_rows in (1, 2, 100):
        layout = (
            file_layout(table, chunk_rows)
            .orderBy("date")
            .select("row_count", "files", "rows_out_of_order")
        )
        assert layout.collect() == [(9, 3, 3), (9, 1, 0)]


def test_cluster_for_storage(spark, archive):
    result = tables.cluster_for_storage(spark, archive)
    expected_sql = f"""{RAW_CTES}
        SELECT date, count(*) AS row_count, count(DISTINCT sensor_id) AS sensor_count,
               min(timestamp_dt) AS first_reading, max(timestamp_dt) AS last_reading, 0::BIGINT AS rows_out_of_order,
               count(DISTINCT date_trunc('month', arrived_at)) AS files_before, 1::BIGINT AS files_after
        FROM usable GROUP BY date"""
    assert_same_rows(result, run_sql(expected_sql, archive))


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, folder, set_conf):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "DATE '2024-01-01' AS date", "id"
    )
    table = Table(folder / "table", df.schema, partition_by=["date"])
    table.overwrite(df)
    assert len(list_parquet_files(table.location.path)) >= 4


def test_compressible_rows_are_split_into_multiple_row_groups(spark, folder):
    df = spark.range(2 * ROW_GROUP_ROWS + 1, numPartitions=1).selectExpr(
        "'echo' AS sensor_id"
    )
    parquet_writer(df).save((folder / "rows").path)
    (path,) = list_parquet_files(folder.path)
    assert pq.ParquetFile(path).num_row_groups == 3


def test_next_write_recovers_rewrite_interrupted_after_truncation(
    spark, folder, monkeypatch
):
    table = Table(folder / "table", spark.range(0).schema)
    table.overwrite(spark.range(1))
    table.append(spark.range(1, 3))

    def truncate_and_fail(self, df):
        df.limit(0).write.parquet(self.location.path, mode="overwrite")
        raise ConnectionError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_swap_in", truncate_and_fail)
        table.upsert(spark.range(2, 4), ["id"])
    assert table.read().isEmpty()
    table.upsert(spark.range(4, 5), ["id"])
    assert_same_rows(table.read(), spark.range(5))


def test_writes_reject_folder_with_unmanaged_files(spark, folder):
    unmanaged_file = write_upload(
        (folder / "readings").path, "theirs.parquet", [reading()]
    )
    table = Table(folder / "readings", spark.range(0).schema)
    for write in (table.overwrite, table.append, table.rewrite, table.retire):
        with pytest.raises(FileExistsError):
            write(spark.range(3))
    assert list(unmanaged_file.parent.iterdir()) == [unmanaged_file]


def test_report_is_single_standard_csv_and_preserves_edge_case_names(spark, folder):
    report_file = folder / "reports" / "quality.csv"
    write_metrics_csv(
        spark.sql("SELECT 0 AS rank, 'stale' AS metric, 0D AS value"), report_file
    )
    rows = [
        (rank, f"share_{name}", rank / 3)
        for rank, name in enumerate(EDGE_CASE_READING_TYPES)
    ]
    metrics = spark.createDataFrame(rows, "rank int, metric string, value double")
    write_metrics_csv(metrics, report_file)

    assert_same_rows(read_metrics_csv(report_file), metrics.drop("rank"))
    with open(report_file.path, newline="") as report:
        assert list(csv.reader(report)) == [
            ["metric", "value"],
            *[[name, str(value)] for _, name, value in rows],
        ]
    assert report_file.parent.children() == ["quality.csv"]


def test_report_does_not_overwrite_folder(spark, folder):
    with pytest.raises(IsADirectoryError):
        write_metrics_csv(
            spark.sql("SELECT 0 AS rank, 'total' AS metric, 0D AS value"), folder
        )
    assert folder.exists()


def test_scratch_folder_is_under_checkpoint_dir_and_deleted_on_scope_exit(spark):
    outer_df = stage(spark.range(3), "kept")
    with scratch_scope():
        (inner_folder,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "inner")
        )
        inner_folder.make_folder()
        assert inner_folder.path.startswith(
            spark.conf.get("spark.checkpoint.dir", "file:")
        )
    assert not inner_folder.exists()
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "anything")


def test_sensor_days_are_read_without_listing_files_on_driver(spark, folder):
    times = ("0001-01-01", "2024-01-01", "2024-01-02", "9999-12-31 23:00:00-03:00")
    df = make_dated_readings(
        spark,
        [
            reading(time, 1.0, sensor)
            for time in times
            for sensor in EDGE_CASE_SENSOR_IDS
        ],
    )
    table = SensorDayTable(folder / "readings", df.schema)
    assert table.read().isEmpty()
    table.replace(df)
    stored_df = table.read()
    assert (stored_df.inputFiles(), stored_df.dtypes) == ([], df.dtypes)
    string_columns = [col(name).cast("string") for name in df.columns]
    assert_same_rows(stored_df.select(string_columns), df.select(string_columns))
