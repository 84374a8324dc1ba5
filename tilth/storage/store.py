"""The tables stored under one output directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, pmod, xxhash64
from pyspark.sql.types import StructType

from tilth.functions.clock import format_month
from tilth.operators.profiling import FILE_PROFILE_SCHEMA, VALUE_PROFILE_SCHEMA
from tilth.operators.summaries import (
    STORED_DAILY_SCHEMA,
    STORED_HOURLY_SCHEMA,
    STORED_SENSOR_SCHEMA,
)
from tilth.schema import (
    AUDIT_SCHEMA,
    BIGINT,
    EXTRAS_SCHEMA,
    FINDING_SCHEMA,
    PUBLISHED_SCHEMA,
    SERIES_KEYS,
    STRING,
    UPLOADED_SCHEMA,
    struct,
)
from tilth.settings import Calibration, Rules, RuleSet
from tilth.sources.inspection import QUARANTINE_SCHEMA
from tilth.storage.location import Location
from tilth.storage.progress import BatchProgressTracker
from tilth.storage.table import BatchTable, Table

TIME_ORDER = ("timestamp_dt", "sensor_id")

# Number of sensor hash buckets per date partition, so that a late-arriving row rewrites only some of its files.
_SENSOR_GROUPS = 4


class Store:
    """The published readings, their summaries, per-run data quality results and batch progress.

    Attributes:
        readings: The published readings, each with its ``extras`` and the ``batch_id`` that ingested it.
        hourly_archive: Hourly aggregates of expired readings.
        accounts: Audit records that reconcile the rows of each batch.
        raw: Unprocessed uploaded rows, written by ingest-only runs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.location = root = Location(spark, path)
        readings = table_by_date(
            root / "readings", struct(PUBLISHED_SCHEMA, EXTRAS_SCHEMA, batch_id=BIGINT)
        )
        self.readings = replace(
            readings, split_by=[pmod(F.hash("sensor_id"), _SENSOR_GROUPS)]
        )
        self.daily_summary = table_by_month(root / "daily_summary", STORED_DAILY_SCHEMA)
        self.sensor_summary = Table(
            root / "sensor_summary", STORED_SENSOR_SCHEMA, order_by=SERIES_KEYS
        )
        self.hourly_archive = Table(
            root / "hourly_archive",
            STORED_HOURLY_SCHEMA,
            ["date"],
            [*SERIES_KEYS, "hour_start"],
        )
        self.quality = BatchTable(root / "quality", FINDING_SCHEMA)
        self.accounts = BatchTable(root / "accounts", AUDIT_SCHEMA)
        self.raw = BatchTable(root / "raw", struct(UPLOADED_SCHEMA, EXTRAS_SCHEMA))
        self.file_profiles = BatchTable(
            root / "file_profiles", struct(struct(path=STRING), FILE_PROFILE_SCHEMA)
        )
        self.value_profiles = BatchTable(
            root / "value_profiles", struct(struct(path=STRING), VALUE_PROFILE_SCHEMA)
        )
        self.quarantine = Table(root / "quarantine", QUARANTINE_SCHEMA)
        self.progress = BatchProgressTracker(root / "progress")
        self._conventions = root / "conventions.json"

    def read_dates(self, start_date: date, end_date: date) -> DataFrame:
        """Read the published readings for an inclusive range of local dates, without opening other partitions."""
        partitions = [
            day
            for day in self.readings.partitions()
            if start_date.isoformat() <= day <= end_date.isoformat()
        ]
        return self.readings.read(partitions).where(
            col("date").between(start_date, end_date)
        )

    def conventions(self) -> dict:
        """Return the config all batches share: ``feed`` (batch ID source), ``zone``, ``calibration`` and ``ranges``."""
        return self._conventions.read_json()

    def require(self, feed: str, rules: Rules | None = None) -> None:
        """Raise ``ValueError`` if the store was built with a different feed or different rules."""
        saved_config = self.conventions()
        for name, value in self._described(feed, rules).items():
            if saved_config and saved_config.get(name) != value:
                raise ValueError(
                    f"{self.location.path} was built with {name} {saved_config.get(name)!r}, not {value!r}. "
                    "Recalibrate or rebuild it, or use another output folder."
                )

    def adopt(self, feed: str, rules: Rules | None = None) -> None:
        """Save the config that later batches must match."""
        self._conventions.write_json(self._described(feed, rules))

    @contextmanager
    def changing_rules(self, rules: Rules) -> Iterator[None]:
        """Reject all batches until the ``with`` block succeeds, then require the new calibration and ranges."""
        saved_config = self.conventions()
        if saved_config:
            self._conventions.write_json(
                saved_config
                | {"calibration": "of a recalibration that has not finished"}
            )
        yield
        if saved_config:
            self.adopt(
                saved_config["feed"],
                replace(rules, zone=saved_config.get("zone", rules.zone)),
            )

    def _described(self, feed: str, rules: Rules | None) -> dict:
        if rules is None:
            return {"feed": feed}
        calibration = self._comparable(rules.calibration, Calibration())
        ranges = self._comparable(rules.ranges)
        return {
            "feed": feed,
            "zone": rules.zone,
            "calibration": calibration,
            "ranges": ranges,
        }

    def _comparable(self, rules: RuleSet, noop_rule: tuple | None = None) -> dict | str:
        if isinstance(rules, str):
            digest = (
                self.spark.read.parquet(rules)
                .agg(F.hex(bit_xor(xxhash64("*"))))
                .first()[0]
            )
            return f"of a table with digest {digest}"
        return {name: list(rule) for name, rule in rules.items() if rule != noop_rule}


def table_by_date(location: Location, schema: StructType) -> Table:
    """Return a readings table partitioned by local date, with each file sorted by time and then sensor."""
    return Table(location, schema, partition_by=["date"], order_by=TIME_ORDER)


def table_by_month(location: Location, schema: StructType) -> Table:
    """Return a table of daily rows per series in monthly partitions, each about the size of one day of readings."""
    return Table(
        location,
        schema,
        ["month"],
        ["date", *SERIES_KEYS],
        derived={"month": format_month(col("date"))},
    )
