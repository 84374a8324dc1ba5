"""Ingest, clean, assess and publish farm sensor readings on Spark."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tilth.plans.ingest import ingest
from tilth.plans.maintain import compact, recalibrate
from tilth.plans.retention import expire, withdraw
from tilth.plans.run import run_job
from tilth.queries.catalog import get_all_queries
from tilth.session import build_session
from tilth.settings import JobSettings, Rules
from tilth.storage.location import Location
from tilth.storage.store import Store
from tilth.streaming import alerts, summaries
from tilth.streaming.ingest import (
    first_occurrences,
    published_readings,
    build_upload_stream_job,
    raw_readings,
)
from tilth.streaming.job import StreamJob, read_file_stream

logger = logging.getLogger(__name__)

_STREAMS = {
    "raw": lambda deliveries, output, _: raw_readings(deliveries, output),
    "distinct": lambda deliveries, output, _: first_occurrences(deliveries, output),
    "publish": published_readings,
    "hourly-summary": summaries.hourly_summary,
    "rolling-average": summaries.rolling_average,
    "time-gaps": summaries.time_gaps,
    "sensor-status": summaries.sensor_status,
    "anomaly-alerts": alerts.anomaly_alerts,
    "silence-alerts": alerts.silence_alerts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 0, or 1 if the job failed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tilth").setLevel(logging.INFO)
    try:
        arguments.command(spark or build_session(), arguments)
    except Exception:
        logger.exception("The job failed")
        return 1
    return 0


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the new uploads with their summaries and quality report."""
    settings = JobSettings(
        arguments.input,
        arguments.output,
        arguments.report,
        _build_rules(arguments),
        not arguments.drop_extra_columns,
    )
    print(
        json.dumps(
            run_job(spark, settings, incremental=not arguments.rebuild).summary()
        )
    )


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Only load the new uploads into a raw table."""
    print(
        json.dumps(
            asdict(ingest(Store(spark, arguments.output), arguments.input).counts)
        )
    )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Keep a table up to date from a watched folder."""
    job = _build_stream_job(spark, arguments)
    if arguments.every:
        job.start(arguments.every).awaitTermination()
    else:
        job.drain()


def _recalibrate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Apply other calibration and ranges to the published readings."""
    changes = recalibrate(Store(spark, arguments.output), _build_rules(arguments))
    totals = [
        F.sum(name).alias(name)
        for name in ("record_count", "old_anomaly_count", "new_anomaly_count")
    ]
    print(json.dumps(changes.agg(*totals).fillna(0).first().asDict()))


def _withdraw(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Take a bad batch back out of the published tables."""
    print(
        json.dumps(
            {
                "rows_withdrawn": withdraw(
                    Store(spark, arguments.output), arguments.batch
                )
            }
        )
    )


def _expire(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Condense the readings before a date into the hourly archive."""
    print(
        json.dumps(
            {"dates_expired": expire(Store(spark, arguments.output), arguments.before)}
        )
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rewrite published date folders into few ordered files."""
    dates = arguments.dates and [day.isoformat() for day in arguments.dates]
    compact(Store(spark, arguments.output).readings, dates)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made query over an archive folder."""
    result = get_all_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=40)


def _build_stream_job(spark: SparkSession, arguments: argparse.Namespace) -> StreamJob:
    output = Location(spark, arguments.output)
    rules = _build_rules(arguments)
    if arguments.job == "uploads":
        report_file = (output / JobSettings.report_file).path
        return build_upload_stream_job(
            spark, JobSettings(arguments.input, arguments.output, report_file, rules)
        )
    options = (
        {"patience": timedelta(hours=arguments.patience)}
        if arguments.job == "silence-alerts"
        else {}
    )
    deliveries = read_file_stream(
        Location(spark, arguments.input), max_files=arguments.max_files
    )
    return _STREAMS[arguments.job](deliveries, output, rules, **options)


def _build_rules(arguments: argparse.Namespace) -> Rules:
    chosen = (
        json.loads(arguments.rules.read_text(encoding="utf-8"))
        if arguments.rules
        else {}
    )
    if getattr(arguments, "zone", None):
        chosen["zone"] = arguments.zone
    return Rules(**chosen)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tilth", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "--input": {
            "default": JobSettings.input_dir,
            "help": "folder of Parquet files (default: %(default)s)",
        },
        "--output": {
            "default": JobSettings.output_dir,
            "help": "folder of tables and progress (default: %(default)s)",
        },
        "--rules": {
            "type": Path,
            "help": "JSON file with zone, calibration, ranges and other rules",
        },
        "--zone": {
            "help": "time zone of dates and hours, in place of that of the rules"
        },
    }

    def add(command: Callable, *options: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **shared[option])
        return subparser

    run = add(_run, *shared)
    run.add_argument(
        "--report",
        default=JobSettings.report_file,
        help="CSV file to write (default: %(default)s)",
    )
    run.add_argument(
        "--rebuild",
        action="store_true",
        help="ignore saved progress and replace all published tables",
    )
    run.add_argument(
        "--drop-extra-columns",
        action="store_true",
        help="read only the five reading columns",
    )

    add(_ingest, "--input", "--output")

    stream = add(_stream, *shared)
    stream.add_argument("job", choices=["uploads", *_STREAMS])
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '5 minutes'; default: catch up once",
    )
    stream.add_argument("--max-files", type=int, help="most files per micro-batch")
    stream.add_argument(
        "--patience",
        type=float,
        metavar="HOURS",
        default=alerts.INACTIVITY_THRESHOLD / timedelta(hours=1),
        help="how long a series may be silent before an alert opens (default: %(default)s)",
    )

    add(_recalibrate, "--output").add_argument(
        "--rules", required=True, **shared["--rules"]
    )
    add(_withdraw, "--output").add_argument(
        "batch", type=int, help="the batch_id to take out"
    )
    add(_expire, "--output").add_argument(
        "before", type=date.fromisoformat, help="the first local date to keep"
    )
    add(_compact, "--output").add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="default: all dates"
    )

    query = add(_query)
    query.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir", help="folder of archived tables")
    query.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new Parquet folder; default: show it",
    )
    return parser
