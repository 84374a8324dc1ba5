"""Tests for the command-line interface."""

from __future__ import annotations

import json
import os
import time
from pathlib import Path

import pytest

from tests.samples import reading, write_upload
from tilth import Store
from tilth.cli import main


@pytest.fixture
def tilth(spark, capsys):
    """Provide a helper that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run(*args):
        assert main([str(arg) for arg in args], spark) == 0
        return capsys.readouterr().out

    return run


def test_run_recalibrate_compact_and_rebuild(spark, tilth, settings, tmp_path):
    write_upload(settings.input_dir, "a.parquet", [reading(value=100.0)])
    path_args = [
        "--input",
        settings.input_dir,
        "--output",
        settings.output_dir,
        "--report",
        settings.report_file,
    ]
    readings = Store(spark, settings.output_dir).readings
    assert json.loads(tilth("run", *path_args))["rows_processed"] == 1
    assert json.loads(tilth("run", *path_args))["status"] == "no_data"
    assert Path(settings.report_file).is_file()

    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"calibration": {"temperature": [0.5, -25]}}))
    summary = json.loads(
        tilth("recalibrate", "--output", settings.output_dir, "--rules", rules_path)
    )
    assert summary == {
        "record_count": 1,
        "old_anomaly_count": 1,
        "new_anomaly_count": 0,
    }
    tilth("compact", "--output", settings.output_dir, "--dates", "2024-01-01")
    assert readings.read().select("timestamp", "value").collect() == [
        ("2024-01-01T05:30:00+0530", 25.0)
    ]

    tilth("run", *path_args, "--rebuild", "--zone", "UTC", "--rules", rules_path)
    assert readings.read().select("timestamp", "value").collect() == [
        ("2024-01-01T00:00:00+0000", 25.0)
    ]


def test_ingest_and_stream(spark, tilth, settings, tmp_path):
    write_upload(settings.input_dir, "a.parquet", [reading(value=100.0), reading()])
    counts = json.loads(
        tilth("ingest", "--input", settings.input_dir, "--output", settings.output_dir)
    )
    assert counts["rows_loaded"] == 2
    tilth(
        "stream",
        "anomaly-alerts",
        "--input",
        settings.input_dir,
        "--output",
        tmp_path / "alerts",
    )
    alerts = spark.read.parquet(str(tmp_path / "alerts" / "table"))
    assert alerts.select("value", "side", "source_file").collect() == [
        (100.0, "max", "a.parquet")
    ]


def test_upload_stream_withdraw_and_expire(tilth, settings):
    write_upload(settings.input_dir, "a.parquet", [reading()])
    tilth(
        "stream",
        "uploads",
        "--input",
        settings.input_dir,
        "--output",
        settings.output_dir,
    )
    assert json.loads(tilth("withdraw", 7, "--output", settings.output_dir)) == {
        "rows_withdrawn": 0
    }
    expired = json.loads(tilth("expire", "2024-02-01", "--output", settings.output_dir))
    assert expired == {"dates_expired": ["2024-01-01"]}


def test_patience_option_sets_silence_alert_timeout(spark, tilth, settings):
    two_hours_ago = time.time() - 7200
    os.utime(
        write_upload(settings.input_dir, "a.parquet", [reading()]),
        (two_hours_ago, two_hours_ago),
    )
    tilth(
        "stream",
        "silence-alerts",
        "--patience",
        1.5,
        "--input",
        settings.input_dir,
        "--output",
        settings.output_dir,
    )
    assert spark.read.parquet(f"{settings.output_dir}/open").select(
        "sensor_id"
    ).collect() == [("s1",)]


def test_query_prints_or_saves_result(spark, tilth, odd_archive, tmp_path):
    assert "missing_hours" in tilth("query", "time_gaps", odd_archive)
    tilth("query", "ingest_metrics", odd_archive, "--save", tmp_path / "metrics")
    assert spark.read.parquet(str(tmp_path / "metrics")).count() == 1


def test_failure_returns_exit_code_one(spark, settings):
    assert (
        main(["run", "--output", settings.output_dir, "--zone", "Mars/Olympus"], spark)
        == 1
    )
