"""End-to-end tests of the job's outputs and its behavior across incremental runs, failures and rebuilds."""

from __future__ import annotations

import csv
import itertools
import shutil
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force, samples
from tests.compare import (
    FileSnapshot,
    assert_same_rows,
    list_parquet_files,
    rows_of,
    run_sql,
)
from tests.samples import reading, write_upload, utc
from tilth import Rules, Store, expire, hourly_history, recalibrate, run_job, withdraw
from tilth.plans.audit import METRICS
from tilth.plans.run import write_outputs
from tilth.queries import runs
from tilth.queries.common_sql import (
    ARRIVAL_MONTH,
    CALENDAR_COLUMNS_SQL,
    CUTOFF,
    build_transformed_ctes,
)
from tilth.queries.tables_sql import DAILY_SUMMARY_SELECT
from tilth.schema import DELIVERED_SCHEMA, MEAN_COLUMNS
from tilth.storage.scratch import create_scratch_folder
from tilth.storage.table import Table
from tilth.streaming.ingest import build_upload_stream_job


def make_daily_readings(days: Sequence[int], sensor_id: str = "s1") -> list[tuple]:
    """Build one reading at 06:00 UTC for each given day in January, using the day number as its value."""
    return [
        reading(f"2024-01-{day:02} 06:00:00", float(day), sensor_id) for day in days
    ]


def run_sql_on_uploads(archive: str, batch_expr: str, select_sql: str) -> pa.Table:
    """Run the reference SQL transformations on valid uploads, passing their extra columns in ``source_file``."""
    rows = [
        (*values, repr(sorted(extras.items())), file.arrived_at)
        for file in brute_force.list_loaded_files(archive)
        for values, extras in file.rows()
    ]
    sql = build_transformed_ctes(batch=batch_expr, extras="source_file") + select_sql
    return run_sql(
        sql, archive, readings=samples.make_arrow_table(rows, DELIVERED_SCHEMA)
    )


def assert_same_tables(actual: Store, expected: Store) -> None:
    for name in ("readings", "daily_summary", "sensor_summary"):
        assert_same_rows(
            getattr(actual, name).read().drop("batch_id"),
            getattr(expected, name).read().drop("batch_id"),
        )
    assert_same_rows(
        actual.progress.ledger.read().select("path"),
        expected.progress.ledger.read().select("path"),
    )


def test_batch_run(spark, archive):
    expected = run_sql_on_uploads(
        archive, "0", f"SELECT *, {CALENDAR_COLUMNS_SQL} FROM transformed"
    )
    assert_same_rows(runs.batch_run(spark, archive), expected)


def test_restart_after_failure(spark, archive):
    expected = run_sql_on_uploads(
        archive, f"arrived_at < {CUTOFF}", DAILY_SUMMARY_SELECT
    )
    assert_same_rows(runs.restart_after_failure(spark, archive), expected)


def test_scheduled_runs(spark, archive):
    batches = run_sql_on_uploads(
        archive,
        ARRIVAL_MONTH,
        "SELECT batch, count(*) AS size FROM prepared GROUP BY batch",
    )
    batch_sizes = {row["batch"]: row["size"] for row in batches.to_pylist()}
    pending_files, expected = [], []
    files = sorted(
        brute_force.list_candidate_files(archive), key=lambda file: file.arrived_at
    )
    files_by_month = [
        (month, list(new_files))
        for month, new_files in itertools.groupby(
            files, lambda file: f"{file.arrived_at:%Y-%m}"
        )
    ]
    for run_number, (month, new_files) in enumerate(
        [*files_by_month, (None, [])], start=1
    ):
        counts = brute_force.ingest_counts(pending_files + new_files)
        expected.append(
            (
                run_number,
                "success" if counts[0] else "no_data",
                *counts,
                batch_sizes.get(month, 0),
            )
        )
        pending_files = [
            file for file in pending_files + new_files if file.status != "loaded"
        ]
    assert sorted(runs.scheduled_runs(spark, archive).collect()) == expected


def test_run_accounting(spark, archive):
    steps_sql = """SELECT 'input' AS step, strftime(arrived_at, '%Y-%m') AS batch, NULL AS kind FROM raw
        UNION ALL SELECT 'distinct', batch, NULL FROM uniq UNION ALL SELECT 'cleaned', batch, NULL FROM cleaned
        UNION ALL SELECT 'final', batch, NULL FROM prepared
        UNION ALL SELECT 'flagged', batch, NULL FROM prepared WHERE anomalous_reading
        UNION ALL SELECT 'capped', batch, reading_type FROM scored WHERE abs(z_score) > 3"""
    row_counts = Counter(
        tuple(row.values())
        for row in run_sql_on_uploads(archive, ARRIVAL_MONTH, steps_sql).to_pylist()
    )
    expected = []
    for run_number, month in enumerate(
        sorted(
            {
                f"{file.arrived_at:%Y-%m}"
                for file in brute_force.list_candidate_files(archive)
            }
        ),
        1,
    ):
        loaded, distinct, cleaned, final, flagged = (
            row_counts[step, month, None]
            for step in ("input", "distinct", "cleaned", "final", "flagged")
        )
        totals = [
            loaded,
            loaded - distinct,
            distinct - cleaned,
            cleaned,
            cleaned - final,
            final,
            flagged,
        ]
        expected += [
            (run_number, metric, None, total)
            for metric, total in zip(METRICS, totals)
            if loaded
        ]
        expected += [
            (run_number, "outliers", key[2], total)
            for key, total in row_counts.items()
            if key[:2] == ("capped", month)
        ]
    assert rows_of(runs.run_accounting(spark, archive)) == Counter(expected)


def test_stream_untrusted_uploads(spark, odd_archive):
    expected = run_sql_on_uploads(
        odd_archive, ARRIVAL_MONTH, f"SELECT *, {CALENDAR_COLUMNS_SQL} FROM transformed"
    )
    assert_same_rows(runs.stream_untrusted_uploads(spark, odd_archive), expected)


def test_upload_stream_quarantines_corrupt_file_and_loads_it_after_repair(
    spark, settings
):
    store = Store(spark, settings.output_dir)
    job = build_upload_stream_job(spark, settings)
    write_upload(settings.input_dir, "a.parquet", [reading()]).write_bytes(b"")
    job.drain()
    assert store.quarantine.read().select("path", "reason").collect() == [
        ("a.parquet", "unreadable")
    ]
    write_upload(settings.input_dir, "a.parquet", [reading()])
    for _ in range(2):
        job.drain()
    assert (job.result().count(), store.quarantine.read().count()) == (1, 0)


def test_single_run_writes_all_outputs(spark, settings):
    rows = [
        reading(value=70.0),
        reading(value=70.0),
        reading("2024-01-01 03:00:00", 10.0),
        reading(value=None),
    ]
    write_upload(settings.input_dir, "a.parquet", rows, farm=["north"] * 4)
    Path(settings.input_dir, "broken.parquet").write_bytes(b"")
    result = run_job(spark, settings, run_time=utc(2024, 2, 1))
    assert list(result.summary().values()) == [
        "success",
        1,
        4,
        1,
        0,
        2,
        4,
        1,
        1,
        2,
        0,
        2,
        1,
        0,
    ]

    store = Store(spark, settings.output_dir)
    stored_df = store.readings.read().select(
        "value", "anomalous_reading", "daily_avg_value", "extras.farm"
    )
    assert sorted(stored_df.collect()) == [
        (10.0, False, 40.0, "north"),
        (70.0, True, 40.0, "north"),
    ]
    assert store.daily_summary.read().select(
        "record_count", "anomaly_count"
    ).collect() == [(2, 1)]
    assert store.sensor_summary.read().select("min_value", "max_value").collect() == [
        (10.0, 70.0)
    ]
    profiles_df = store.file_profiles.read().select(
        "path", "total_records", "missing_cells"
    )
    assert profiles_df.collect() == [("a.parquet", 4, 1)]
    assert store.value_profiles.read().select(
        "min_value", "max_value", "row_count"
    ).collect() == [(10.0, 70.0, 4)]
    assert store.quarantine.read().select("path", "reason").collect() == [
        ("broken.parquet", "unreadable")
    ]
    assert list(rows_of(store.progress.ledger.read())) == [
        ("a.parquet", utc(2024, 2, 1), 1)
    ]

    metrics = {
        row.metric: row.detail or row.value for row in result.quality_report.collect()
    }
    assert metrics["run_time"] == "2024-02-01T00:00:00+00:00"
    assert (
        metrics["reading_type"],
        metrics["max_above"],
        metrics["missing_hours"],
    ) == ("temperature", 70.0, 2.0)
    with open(settings.report_file, newline="") as report:
        assert list(csv.reader(report)) == [
            ["metric", "value"],
            ["total_records", "2.0"],
            ["unique_sensors", "1.0"],
            ["missing_values_pct_temperature", "0.0"],
            ["anomaly_pct_temperature", "50.0"],
        ]


def test_late_row_updates_only_seven_observed_date_partitions(spark, settings):
    days = [1, 2, 3, 4, 5, 6, 7, 20, 21]
    write_upload(
        settings.input_dir,
        "first.parquet",
        make_daily_readings(days) + make_daily_readings([2, 10], "s2"),
    )
    run_job(spark, settings)
    snapshot = FileSnapshot(Path(settings.output_dir, "readings"))

    assert run_job(spark, settings).status == "no_data"
    assert not snapshot.written()

    write_upload(
        settings.input_dir,
        "late.parquet",
        [reading("2024-01-02 07:00:00", 4.0)],
        farm=["north"],
    )
    assert run_job(spark, settings).rows_processed == 1
    unchanged_partitions = {path.parent.name for path in snapshot.untouched()}
    assert unchanged_partitions == {
        "date=2024-01-01",
        "date=2024-01-10",
        "date=2024-01-21",
    }

    stored_rows = Store(spark, settings.output_dir).readings.read().collect()
    means = {
        (row.sensor_id, row.day): tuple(row[name] for name in MEAN_COLUMNS)
        for row in stored_rows
    }
    assert len(stored_rows) == 12
    assert means["s1", 2] == (3.0, 2, 2.0)
    assert means["s1", 20] == (20.0, 1, pytest.approx(48 / 7))
    assert means["s2", 2] == (2.0, 1, 2.0)


def test_run_writes_new_rows_and_rewrites_affected_files_once(
    spark, settings, monkeypatch
):
    write_upload(
        settings.input_dir,
        "north.parquet",
        [row for n in range(30) for row in make_daily_readings([1, 2, 3], f"n{n}")],
    )
    run_job(spark, settings)
    write_upload(settings.input_dir, "south.parquet", make_daily_readings([1, 2, 3]))
    run_job(spark, settings)
    snapshot = FileSnapshot(Path(settings.output_dir, "readings"))
    staged_row_counts = Counter()
    original_draft = Table.draft

    def count_staged_rows(table, write):
        staging_dir = original_draft(table, write)
        staged_row_counts[table.location.name] += spark.read.parquet(
            staging_dir.path
        ).count()
        return staging_dir

    monkeypatch.setattr(Table, "draft", count_staged_rows)
    write_upload(
        settings.input_dir,
        "late.parquet",
        [reading("2024-01-02 07:00:00"), *make_daily_readings([4], "n0")],
    )
    run_job(spark, settings)
    assert (
        sum(pq.read_metadata(path).num_rows for path in snapshot.written())
        == staged_row_counts["readings"]
        == 4
    )


def test_run_rejects_mismatched_calibration_or_ranges(spark, settings, monkeypatch):
    write_upload(settings.input_dir, "a.parquet", [reading()])
    run_job(spark, settings)
    store = Store(spark, settings.output_dir)
    double_gain_rules = Rules(calibration={"temperature": (2, 0)})
    with pytest.raises(ValueError, match="was built with ranges"):
        run_job(spark, replace(settings, rules=Rules(calibration={}, ranges={})))

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        samples.inject_json_write_failure(patch, "readings", opening=True)
        recalibrate(store, double_gain_rules)
    with pytest.raises(ValueError, match="has not finished"):
        run_job(spark, replace(settings, rules=double_gain_rules))
    recalibrate(store, double_gain_rules)
    with pytest.raises(ValueError, match="was built with calibration"):
        run_job(spark, settings)
    assert (
        run_job(spark, replace(settings, rules=double_gain_rules)).status == "no_data"
    )


def test_withdrawn_batch_is_rolled_back_and_excluded_from_rebuild(
    spark, settings, tmp_path, monkeypatch
):
    write_upload(
        settings.input_dir, "good.parquet", make_daily_readings([1, *range(3, 12)])
    )
    run_job(spark, settings)
    store = Store(spark, settings.output_dir)
    reference_store = Store(spark, str(tmp_path / "without"))
    shutil.copytree(settings.output_dir, reference_store.location.path)
    write_upload(
        settings.input_dir,
        "bad.parquet",
        [*make_daily_readings([2, 3]), reading("2023-06-01", sensor_id="ghost")],
    )
    bad_batch_id = run_job(spark, settings).batch_id
    snapshot = FileSnapshot(store.readings.location.path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        samples.inject_json_write_failure(patch, "readings", opening=True)
        withdraw(store, bad_batch_id)
    assert [
        withdraw(store, batch_id) for batch_id in (bad_batch_id, bad_batch_id, 99)
    ] == [3, 0, 0]
    assert {path.parent.name[-2:] for path in snapshot.untouched()} == {
        "01",
        "10",
        "11",
    }
    for name in ("readings", "daily_summary", "sensor_summary"):
        table = getattr(store, name)
        expected = getattr(reference_store, name)
        assert_same_rows(
            table.read().drop("batch_id"), expected.read().drop("batch_id")
        )
        assert not table.partition_by or table.partitions() == expected.partitions()
    assert run_job(spark, settings, incremental=False).rows_processed == 10


def test_expiry_preserves_history_across_interruptions_reruns_and_late_rows(
    spark, settings, monkeypatch
):
    write_upload(settings.input_dir, "a.parquet", make_daily_readings([1, 2, 3]))
    run_job(spark, settings)
    store = Store(spark, settings.output_dir)
    snapshot = FileSnapshot(settings.output_dir)

    def collect_history() -> list:
        return (
            hourly_history(store)
            .orderBy("hour_start")
            .select("archived", "record_count", "avg_value")
            .collect()
        )

    with monkeypatch.context() as patch:
        patch.setattr(Table, "retire", lambda table, partitions: None)
        expire(store, date(2024, 1, 3))
    assert collect_history() == [(False, 1, 1.0), (False, 1, 2.0), (False, 1, 3.0)]
    assert [expire(store, date(2024, 1, 3)) for _ in range(2)] == [
        ["2024-01-01", "2024-01-02"],
        [],
    ]
    assert store.readings.partitions() == ["2024-01-03"]
    assert {
        path.relative_to(settings.output_dir).parts[0] for path in snapshot.written()
    } == {"hourly_archive", "_tables"}
    assert (
        len(
            list_parquet_files(
                Path(settings.output_dir, "_tables", "readings", "retired")
            )
        )
        == 2
    )

    write_upload(
        settings.input_dir, "late.parquet", [reading("2024-01-01 06:10:00", 5.0)]
    )
    run_job(spark, settings)
    expire(store, date(2024, 1, 3))
    assert collect_history() == [(True, 2, 3.0), (True, 1, 2.0), (False, 1, 3.0)]
    with pytest.raises(RuntimeError, match="have expired"):
        recalibrate(store, Rules())


def test_withdraws_batch_from_partially_expired_store(
    spark, settings, tmp_path, monkeypatch
):
    reference_settings = replace(settings, output_dir=str(tmp_path / "without"))
    same_hour_rows = [
        reading(f"2024-01-01 06:{minute}:00", minute / 10) for minute in (10, 15, 25)
    ]
    write_upload(
        settings.input_dir,
        "good.parquet",
        make_daily_readings([1, 3, 5, 6])
        + same_hour_rows
        + make_daily_readings([1], "expired"),
    )
    run_job(spark, settings)
    run_job(spark, reference_settings)
    bad_rows = (
        make_daily_readings([1, 2, 3, 6])
        + make_daily_readings([2], "expired")
        + make_daily_readings([2], "only bad")
    )
    write_upload(settings.input_dir, "bad.parquet", bad_rows)
    bad_batch_id = run_job(spark, settings).batch_id

    store = Store(spark, settings.output_dir)
    reference_store = Store(spark, reference_settings.output_dir)
    for target_store in (store, reference_store):
        expire(target_store, date(2024, 1, 3))
        with monkeypatch.context() as patch:
            patch.setattr(Table, "retire", lambda table, partitions: None)
            expire(target_store, date(2024, 1, 4))

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        samples.inject_json_write_failure(patch, "hourly_archive", True)
        withdraw(store, bad_batch_id)
    assert [withdraw(store, bad_batch_id) for _ in range(2)] == [5, 0]
    for name in ("readings", "daily_summary", "sensor_summary", "hourly_archive"):
        assert_same_rows(
            getattr(store, name).read().drop("batch_id"),
            getattr(reference_store, name).read().drop("batch_id"),
        )
    assert store.hourly_archive.partitions() == ["2024-01-01", "2024-01-03"]


def test_batch_without_valid_rows_is_recorded_and_leaves_readings_unchanged(
    spark, settings
):
    for name, row in (
        ("a", reading("junk")),
        ("b", reading()),
        ("c", reading(value=None)),
    ):
        write_upload(settings.input_dir, f"{name}.parquet", [row])
        assert run_job(spark, settings).status == "success"
    store = Store(spark, settings.output_dir)
    for table in (store.readings, store.daily_summary, store.sensor_summary):
        assert table.read().count() == 1
    assert store.progress.ledger.read().count() == 3


def test_retry_after_failures_at_successive_steps_matches_uninterrupted_run(
    spark, settings, tmp_path, monkeypatch
):
    reference_settings = replace(settings, output_dir=str(tmp_path / "undisturbed"))
    write_upload(settings.input_dir, "first.parquet", make_daily_readings([1, 2, 3]))
    run_job(spark, settings)
    run_job(spark, reference_settings)
    write_upload(
        settings.input_dir,
        "second.parquet",
        make_daily_readings([2, 4]) + make_daily_readings([2], "s2"),
    )
    run_job(spark, reference_settings)

    for failure_target, opening in [
        *itertools.product(["daily_summary", "readings"], [True, False]),
        ("progress", False),
    ]:
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            samples.inject_json_write_failure(patch, failure_target, opening)
            run_job(spark, settings)

    assert run_job(spark, settings).batch_id == 2
    store = Store(spark, settings.output_dir)
    reference_store = Store(spark, reference_settings.output_dir)
    assert_same_tables(store, reference_store)
    assert_same_rows(store.accounts.read(), reference_store.accounts.read())


def test_retry_processes_same_files_despite_new_uploads(spark, settings):
    store = Store(spark, settings.output_dir)
    write_upload(settings.input_dir, "first.parquet", make_daily_readings([1, 2]))
    write_outputs(store, settings)
    assert store.progress.ledger.read().isEmpty()

    write_upload(settings.input_dir, "second.parquet", make_daily_readings([3]))
    assert [run_job(spark, settings).rows_processed for _ in range(3)] == [2, 1, 0]
    assert (
        store.readings.read().count()
        == store.sensor_summary.read().first().record_count
        == 3
    )


def test_retry_reuses_rules_from_interrupted_run(spark, settings):
    store = Store(spark, settings.output_dir)
    write_upload(settings.input_dir, "a.parquet", [reading(value=20.0)])
    write_outputs(
        store, replace(settings, rules=Rules(calibration={"temperature": (2, 0)}))
    )
    with pytest.raises(RuntimeError, match="stopped run"):
        recalibrate(store, Rules())
    run_job(spark, settings)
    assert (
        store.readings.read().first().value
        == store.daily_summary.read().first().avg_value
        == 40.0
    )


def test_timezone_change_requires_rebuild_that_matches_fresh_run(
    spark, settings, tmp_path
):
    for name in ("first", "repeat"):
        write_upload(
            settings.input_dir, f"{name}.parquet", [reading("2024-01-01 20:00:00")]
        )
        run_job(spark, settings)
    store = Store(spark, settings.output_dir)
    assert store.readings.read().select("date").collect() == [(date(2024, 1, 2),)] * 2

    new_york_settings = replace(settings, rules=Rules(zone="America/New_York"))
    with pytest.raises(ValueError, match="was built with zone"):
        run_job(spark, new_york_settings)

    write_outputs(store, new_york_settings, incremental=False)
    assert run_job(spark, new_york_settings).rows_processed == 1
    assert store.readings.partitions() == ["2024-01-01"]
    reference_settings = replace(new_york_settings, output_dir=str(tmp_path / "fresh"))
    run_job(spark, reference_settings)
    assert_same_tables(store, Store(spark, reference_settings.output_dir))


def test_rebuild_without_input_files_preserves_data_and_timezone(
    spark, settings, tmp_path
):
    write_upload(settings.input_dir, "a.parquet", [reading()])
    run_job(spark, settings)
    empty_input_settings = replace(
        settings, input_dir=str(tmp_path / "nothing"), rules=Rules(zone="UTC")
    )
    assert run_job(spark, empty_input_settings, incremental=False).status == "no_data"
    assert run_job(spark, settings).status == "no_data"
    assert Store(spark, settings.output_dir).readings.read().count() == 1


def test_failed_run_records_no_progress_and_cleans_up_scratch_files(spark, settings):
    write_upload(settings.input_dir, "a.parquet", [reading(), reading("junk")])
    scratch_root = create_scratch_folder(spark, "probe").parent
    entries_before = scratch_root.children()
    with pytest.raises(Exception, match="Unparsable timestamp: 'junk'"):
        run_job(spark, replace(settings, rules=Rules(strict_timestamps=True)))
    assert Store(spark, settings.output_dir).progress.ledger.read().isEmpty()
    assert run_job(spark, settings).rows_processed == 1
    assert scratch_root.children() == entries_before
