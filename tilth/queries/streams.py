"""Queries that replay archived deliveries through the streaming jobs.

Data is delivered one arrival month at a time. The stream stops after each delivery and resumes from its
checkpoint for the next. Each query returns the stream's final output table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tilth.operators.partitioning import estimate_num_partitions
from tilth.settings import Rules
from tilth.sources.archive import Archive
from tilth.sources.replay import ArchiveReplay, append_uploads
from tilth.storage.location import Location
from tilth.storage.scratch import create_scratch_folder
from tilth.streaming import alerts, ingest, summaries
from tilth.streaming.job import StreamJob, read_file_stream


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table, with every delivered row ingested exactly once and source duplicates preserved."""
    return _replay_archive(Archive(spark, data_dir), ingest.raw_readings)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the first occurrence even when a duplicate arrives weeks later."""
    return _replay_archive(Archive(spark, data_dir), ingest.first_occurrences)


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform, quality-check and merge each delivery into the store, then return the published readings."""
    archive = Archive(spark, data_dir)
    return _replay_archive(archive, ingest.published_readings, archive.rules())


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per out-of-range reading, raised when its delivery is processed."""
    archive = Archive(spark, data_dir)
    return _replay_archive(archive, alerts.anomaly_alerts, archive.rules())


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    patience: timedelta = alerts.INACTIVITY_THRESHOLD,
) -> DataFrame:
    """Return one alert per inactivity timeout of a series: ``open`` until it reports again, then ``cleared``.

    The job uses the replay clock, which returns the latest arrival time delivered so far.
    """
    replay = ArchiveReplay(Archive(spark, data_dir).deliveries())
    return _run_replay(
        replay,
        partial(
            alerts.silence_alerts, rules=Rules(), patience=patience, clock=replay.now
        ),
    )


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and value statistics per series and local hour."""
    archive = Archive(spark, data_dir)
    return _replay_archive(
        archive, summaries.hourly_summary, Rules(calibration=archive.calibration())
    )


def stream_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling seven-day means per series, updated as late rows arrive."""
    archive = Archive(spark, data_dir)
    return _replay_archive(
        archive, summaries.rolling_average, Rules(calibration=archive.calibration())
    )


def stream_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that still have missing hours after late-arriving readings are processed."""
    return _replay_archive(Archive(spark, data_dir), summaries.time_gaps, Rules())


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per series; late-arriving rows never overwrite newer data."""
    archive = Archive(spark, data_dir)
    return _replay_archive(archive, summaries.sensor_status, archive.rules())


def _replay_archive(
    archive: Archive, build_job: Callable[..., StreamJob], *job_args: Rules
) -> DataFrame:
    return _run_replay(
        ArchiveReplay(archive.deliveries()),
        lambda deliveries, output: build_job(deliveries, output, *job_args),
    )


def _run_replay(
    replay: ArchiveReplay, build_job: Callable[[DataFrame, Location], StreamJob]
) -> DataFrame:
    spark = replay.archived.sparkSession
    scratch_dir = create_scratch_folder(spark, "stream")
    input_dir = scratch_dir / "deliveries"
    num_partitions = estimate_num_partitions(spark, replay.largest_month())
    job = replace(
        build_job(read_file_stream(input_dir), scratch_dir / "output"),
        state_partitions=num_partitions,
    )
    for month_df in replay:
        append_uploads(month_df, input_dir)
        job.drain()
    return job.result()
