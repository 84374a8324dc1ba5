"""Streaming job tests: arrival order, micro-batch boundaries, replays and retractions."""

from __future__ import annotations

import os
import threading
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.compare import (
    FileSnapshot,
    assert_same_rows,
    list_parquet_files,
    rows_of,
    run_sql,
)
from tests.samples import reading, write_upload, utc
from tilth import Rules, run_job
from tilth.queries import cleaning_sql, coverage_sql, streams_sql
from tilth.schema import DELIVERED_SCHEMA
from tilth.streaming import alerts, summaries
from tilth.streaming.ingest import first_occurrences, published_readings, raw_readings
from tilth.streaming.job import StreamJob, read_file_stream

RULES = Rules(calibration=samples.CALIBRATION, ranges=samples.RANGES)
LAST_ARRIVAL = max(row[-1] for row in samples.make_edge_case_deliveries())

STREAMS = {
    "raw": (raw_readings, streams_sql.RAW_TABLE),
    "distinct": (first_occurrences, cleaning_sql.DISTINCT_READINGS),
    "silence": (
        partial(alerts.silence_alerts, rules=RULES, clock=lambda: LAST_ARRIVAL),
        streams_sql.SILENCE_ALERTS,
    ),
    "anomalies": (
        partial(alerts.anomaly_alerts, rules=RULES),
        streams_sql.ANOMALY_ALERTS,
    ),
    "hourly": (
        partial(summaries.hourly_summary, rules=RULES),
        streams_sql.HOURLY_SUMMARY,
    ),
    "rolling": (
        partial(summaries.rolling_average, rules=RULES),
        streams_sql.UNCAPPED_ROLLING_AVERAGE,
    ),
    "gaps": (partial(summaries.time_gaps, rules=RULES), coverage_sql.TIME_GAPS),
    "status": (
        partial(summaries.sensor_status, rules=RULES),
        streams_sql.SENSOR_STATUS,
    ),
}


def write_deliveries(input_dir, name, rows):
    pq.write_table(
        samples.make_arrow_table(rows, DELIVERED_SCHEMA),
        Path(input_dir.path, f"{name}.parquet"),
    )


def replay_last_batch(job: StreamJob) -> None:
    """Delete the last checkpoint commit to simulate a crash before commit, then restart the stream."""
    commits_dir = Path(job.output.path, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    job.drain()


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_batching_arrival_order_and_replay(
    folder, odd_archive, name
):
    build_job, sql = STREAMS[name]
    input_dir = folder / "inbox"
    rows = samples.make_edge_case_deliveries()
    job = build_job(read_file_stream(input_dir, max_files=1), folder / "output")
    write_deliveries(input_dir, "a", rows[2::3])
    write_deliveries(input_dir, "b", rows[0::3])
    job.drain()
    write_deliveries(input_dir, "c", rows[1::3])
    job.drain()
    replay_last_batch(job)
    job.drain()
    assert_same_rows(job.result(), run_sql(sql, odd_archive))


@pytest.mark.parametrize("name", ["rolling", "gaps", "status", "silence"])
def test_single_series_update_does_not_read_or_write_unrelated_files(folder, name):
    def make_rows(sensor, month):
        days = [utc(2024, month, day) for day in range(1, 15, 2)]
        return [
            (*reading(day.isoformat(), sensor_id=sensor), "file", day) for day in days
        ]

    input_dir = folder / "inbox"
    job = STREAMS[name][0](read_file_stream(input_dir), folder / "output")
    history = [
        row
        for sensor in range(60)
        for month in (1, 2, 3, 4)
        for row in make_rows(f"s{sensor}", month)
    ]
    write_deliveries(input_dir, "history", history)
    job.drain()

    # Corrupt the unrelated files so the stream fails if it opens any of them.
    files = list_parquet_files(job.output.path)
    unrelated_files = {
        path
        for path in files
        if "s1" not in pq.ParquetFile(path).read()["sensor_id"].to_pylist()
    }
    unrelated_files |= {
        path
        for path in files
        if path.parent.name in ("month=2024-01", "month=2024-02", "month=2024-03")
    }
    original_contents = {path: path.read_bytes() for path in unrelated_files}
    for path in unrelated_files:
        path.write_bytes(b"damaged")
    write_deliveries(input_dir, "new", make_rows("s1", 5))
    job.drain()

    assert len(unrelated_files) > 0.8 * len(files) and {
        path.read_bytes() for path in unrelated_files
    } == {b"damaged"}
    for path, content in original_contents.items():
        path.write_bytes(content)
    # The job's clock is fixed at LAST_ARRIVAL; a null-timestamp row sets the same time for the reference query.
    delivered_rows = [
        *history,
        *make_rows("s1", 5),
        (*reading(None), "file", LAST_ARRIVAL),
    ]
    archive = samples.write_archive(Path(folder.path, "archive"), delivered_rows, {})
    assert_same_rows(job.result(), run_sql(STREAMS[name][1], archive))


def test_replayed_batch_is_published_once(folder):
    input_dir = folder / "inbox"
    job = published_readings(read_file_stream(input_dir), folder / "store", Rules())
    for name, value in (("a", 10.0), ("b", 30.0)):
        write_upload(input_dir.path, f"{name}.parquet", [reading(value=value)])
        job.drain()
    replay_last_batch(job)
    assert sorted(job.result().select("value", "daily_avg_value").collect()) == [
        (10.0, 20.0),
        (30.0, 20.0),
    ]
    assert (folder / "store" / "data_quality_report.csv").exists()


def test_stream_and_scheduled_runs_cannot_share_a_store(spark, folder, settings):
    published_readings(read_file_stream(folder / "inbox"), folder / "store", Rules())
    write_upload(settings.input_dir, "a.parquet", [reading()])
    with pytest.raises(ValueError, match="was built with feed 'stream'"):
        run_job(spark, settings)


def test_late_reading_retracts_last_gap(folder):
    input_dir = folder / "inbox"
    job = summaries.time_gaps(read_file_stream(input_dir), folder / "output", Rules())
    write_upload(
        input_dir.path,
        "a.parquet",
        [reading("2024-01-01 00:00:00"), reading("2024-01-01 02:00:00")],
    )
    job.drain()
    assert job.result().collect() == [("s1", "temperature", 3, 2, 1)]
    write_upload(input_dir.path, "b.parquet", [reading("2024-01-01 01:00:00")])
    job.drain()
    assert job.result().isEmpty()


def test_running_stream_rewrites_only_affected_date_partitions(folder):
    input_dir = folder / "inbox"
    job = summaries.hourly_summary(
        read_file_stream(input_dir), folder / "output", Rules()
    )
    write_upload(
        input_dir.path, "a.parquet", [reading("2024-01-01"), reading("2024-01-02")]
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        snapshot = FileSnapshot((job.output / "table").path)
        write_upload(input_dir.path, "b.tmp", [reading("2024-01-02", 40.0)]).rename(
            Path(input_dir.path, "b.parquet")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert {path.parent.name for path in snapshot.untouched()} == {"date=2024-01-01"}
    assert sorted(job.result().select("record_count", "avg_value").collect()) == [
        (1, 20.0),
        (2, 30.0),
    ]


def test_file_with_old_mtime_is_ingested_with_lineage(folder):
    input_dir = folder / "inbox"
    job = raw_readings(read_file_stream(input_dir), folder / "output")
    for name, modified_at in (
        ("new.parquet", utc(2024, 6, 1)),
        ("old.parquet", utc(2020, 1, 1)),
    ):
        os.utime(
            write_upload(input_dir.path, name, [reading()]),
            (modified_at.timestamp(),) * 2,
        )
        job.drain()
    lineage = rows_of(job.result().select("source_file", "arrived_at"))
    assert sorted(lineage.elements()) == [
        ("new.parquet", utc(2024, 6, 1)),
        ("old.parquet", utc(2020, 1, 1)),
    ]


def test_streams_apply_timestamp_rules(folder):
    input_dir = folder / "inbox"
    rules = Rules(timestamp_formats=["dd/MM/yyyy"], strict_timestamps=True)
    job = alerts.anomaly_alerts(read_file_stream(input_dir), folder / "output", rules)
    write_upload(
        input_dir.path,
        "a.parquet",
        [reading("02/01/2024", 99.0), reading("junk", None), reading(None)],
    )
    job.drain()
    assert list(rows_of(job.result().select("timestamp_dt"))) == [(utc(2024, 1, 2),)]
    write_upload(input_dir.path, "b.parquet", [reading("junk")])
    with pytest.raises(StreamingQueryException, match="Unparsable timestamp"):
        job.drain()


def test_silence_alert_opens_and_clears_regardless_of_event_time(folder):
    input_dir, clock_times = folder / "inbox", []
    job = alerts.silence_alerts(
        read_file_stream(input_dir),
        folder / "output",
        Rules(),
        timedelta(hours=2),
        lambda: clock_times[-1],
    )

    def advance_and_get_alerts(hour, *sensors):
        clock_times.append(utc(2024, 1, 1, hour))
        if sensors:
            write_deliveries(
                input_dir,
                hour,
                [
                    (*reading("2030-01-01", sensor_id=name), "file", clock_times[-1])
                    for name in sensors
                ],
            )
        job.drain()
        return sorted(
            rows_of(
                job.result().select("sensor_id", "raised_at", "cleared_at", "state")
            )
        )

    cleared_alert = ("flaky", utc(2024, 1, 1, 2), utc(2024, 1, 1, 5), "cleared")
    assert advance_and_get_alerts(0, "steady", "flaky") == []
    assert advance_and_get_alerts(2, "steady") == []
    assert advance_and_get_alerts(4, "steady") == [
        ("flaky", utc(2024, 1, 1, 2), None, "open")
    ]
    assert advance_and_get_alerts(5, "flaky") == [cleared_alert]
    assert advance_and_get_alerts(7) == [
        cleared_alert,
        ("steady", utc(2024, 1, 1, 6), None, "open"),
    ]


def test_running_stream_raises_silence_alert_without_new_input(folder):
    input_dir = folder / "inbox"
    hours = iter(range(3))
    alerts_evaluated = threading.Event()

    def clock():
        hour = next(hours, None)
        if hour is None:
            alerts_evaluated.set()
        return utc(2024, 1, 1, 2 if hour is None else hour)

    job = alerts.silence_alerts(
        read_file_stream(input_dir),
        folder / "output",
        Rules(),
        timedelta(minutes=90),
        clock,
    )
    write_deliveries(input_dir, "only", [(*reading(), "file", utc(2024, 1, 1))])
    query = job.start("100 milliseconds")
    try:
        assert alerts_evaluated.wait(120)
    finally:
        query.stop()
    assert list(rows_of(job.result().select("raised_at", "state"))) == [
        (utc(2024, 1, 1, 1, 30), "open")
    ]
