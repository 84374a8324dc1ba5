"""A folder of archived Parquet tables: past deliveries, a snapshot of the upload folder, and the rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType

from tilth.concurrency import run_concurrently
from tilth.schema import (
    BIGINT,
    DELIVERED_SCHEMA,
    DOUBLE,
    READING_COLUMNS,
    STRING,
    TIMESTAMP,
    struct,
)
from tilth.settings import Rules, RuleSet

SNAPSHOT_SCHEMA = struct(path=STRING, arrived_at=TIMESTAMP, content=BinaryType())
LEDGER_SCHEMA = struct(path=STRING, batch_id=BIGINT, processed_at=TIMESTAMP)
CALIBRATION_SCHEMA = struct(reading_type=STRING, multiplier=DOUBLE, offset_value=DOUBLE)
RANGE_SCHEMA = struct(reading_type=STRING, min_expected=DOUBLE, max_expected=DOUBLE)

# Rule tables with up to this many rows are inlined in the query plan; larger ones are joined.
MAX_INLINED_RULES = 100


@dataclass(frozen=True)
class Archive:
    """Reader for archived tables, each stored at ``<path>/<name>.parquet`` and read with an explicit schema."""

    spark: SparkSession
    path: str

    def deliveries(self) -> DataFrame:
        """Return raw readings with their source file and arrival time."""
        return self._table("readings", DELIVERED_SCHEMA)

    def readings(self) -> DataFrame:
        """Return raw readings without the lineage columns."""
        return self.deliveries().select(*READING_COLUMNS)

    def upload_snapshot(self) -> DataFrame:
        """Return one row per file in the upload folder snapshot, with its binary content."""
        return self._table("landing_files", SNAPSHOT_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return the ledger of upload paths ingested by previous runs."""
        return self._table("ingest_ledger", LEDGER_SCHEMA)

    def calibration(self) -> RuleSet:
        """Return the calibration rules: multiplier and offset by reading type."""
        return self._settings("calibration_rules", CALIBRATION_SCHEMA)

    def ranges(self) -> RuleSet:
        """Return the range rules: minimum and maximum valid value by reading type."""
        return self._settings("range_rules", RANGE_SCHEMA)

    def rules(self) -> Rules:
        """Return the default rules with this archive's calibration and ranges."""
        calibration, ranges = run_concurrently(
            self.spark, self.calibration, self.ranges
        )
        return Rules(calibration=calibration, ranges=ranges)

    def _table(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path_of(table_name))

    def _path_of(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.parquet"

    def _settings(self, table_name: str, schema: StructType) -> RuleSet:
        rows = self._table(table_name, schema).take(MAX_INLINED_RULES + 1)
        if len(rows) > MAX_INLINED_RULES:
            return self._path_of(table_name)
        return {reading_type: (first, second) for reading_type, first, second in rows}
