"""Pure Python reference implementations of rules that SQL cannot express, applied per value or per file."""

from __future__ import annotations

import io
import math
import re
import statistics
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tilth.schema import READING_COLUMNS

_TIME_TEXT = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d):(\d\d)(?:\.\d{1,9})?(?:Z|([+-])(\d\d):?(\d\d))?)?",
    re.ASCII,
)
_UNITS_PER_SECOND = {"ms": 10**3, "us": 10**6, "ns": 10**9}


def parse_time(text: str | None) -> datetime | None:
    """Parse a device timestamp string, truncating to whole seconds. Return None if it is invalid."""
    match = _TIME_TEXT.fullmatch(text or "")
    if not match:
        return None
    *fields, sign, hours, minutes = match.groups("0")
    offset = timedelta(hours=int(hours), minutes=int(minutes))
    if int(minutes) > 59 or offset > timedelta(hours=18):
        return None
    try:
        return datetime(
            *map(int, fields), tzinfo=timezone(-offset if sign == "-" else offset)
        )
    except ValueError:
        return None


def trim_outliers_iteratively(values: list[float]) -> tuple[int, list[float]]:
    """Repeatedly drop three-sigma outliers. Return the number of passes that dropped any, and the remaining values."""
    passes = 0
    while len(values) > 1 and all(map(math.isfinite, values)):
        mean, std = statistics.mean(values), statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * std]
        if len(inliers) == len(values):
            break
        passes, values = passes + 1, inliers
    return passes, values


@dataclass
class Upload:
    """A candidate file for ingestion from an upload directory."""

    path: str
    arrived_at: datetime
    content: bytes

    @cached_property
    def footer(self) -> pq.ParquetFile | None:
        try:
            return pq.ParquetFile(io.BytesIO(self.content))
        except (pa.ArrowException, OSError):
            return None

    @cached_property
    def table(self) -> pa.Table | None:
        try:
            return self.footer and self.footer.read()
        except (pa.ArrowException, OSError):
            return None

    @property
    def num_rows(self) -> int | None:
        return None if self.table is None else self.table.num_rows

    @property
    def missing(self) -> list[str]:
        return sorted(set(READING_COLUMNS) - set(self.footer.schema_arrow.names))

    def kind(self, column: str) -> str:
        type_name = str(self.footer.schema_arrow.field(column).type).removeprefix(
            "dictionary<values="
        )
        prefixes_by_kind = {
            "text": ("string", "large_string"),
            "integer": ("int", "uint"),
            "float": ("float", "double"),
            "decimal": ("decimal",),
            "timestamp": ("timestamp",),
        }
        return next(
            (
                kind
                for kind, prefixes in prefixes_by_kind.items()
                if type_name.startswith(prefixes)
            ),
            "other",
        )

    def is_numeric(self, column: str) -> bool:
        return self.kind(column) in ("integer", "float", "decimal")

    @property
    def verdict(self) -> tuple[str, str | None]:
        if self.table is None:
            return "failed", "unreadable"
        if self.missing:
            return "failed", "missing_columns"
        if not self.num_rows:
            return "skipped", "empty"
        has_compatible_types = (
            self.kind("sensor_id") in ("text", "integer")
            and self.kind("timestamp") in ("text", "timestamp")
            and self.kind("reading_type") == "text"
            and self.is_numeric("value")
            and self.is_numeric("battery_level")
        )
        return ("loaded", None) if has_compatible_types else ("failed", "bad_type")

    @property
    def status(self) -> str:
        return self.verdict[0]

    def rows(self) -> list[tuple[tuple, dict]]:
        """Return each row of a loaded file as a pair of its five reading values and its non-null extra fields."""
        table = self.table
        if self.kind("timestamp") == "timestamp":
            ticks_per_second = _UNITS_PER_SECOND[table["timestamp"].type.unit]
            timestamps = [
                _format_epoch_time(ticks, ticks_per_second)
                for ticks in table["timestamp"].cast(pa.int64()).to_pylist()
            ]
            table = table.drop_columns("timestamp").append_column(
                "timestamp", [timestamps]
            )
        rows = []
        for row in table.to_pylist():
            fields = {
                name: value
                for name, value in row.items()
                if value is not None and value == value
            }
            reading_values = [
                convert(fields.pop(name)) if name in fields else None
                for name, convert in zip(READING_COLUMNS, (str, str, str, float, float))
            ]
            rows.append((tuple(reading_values), fields))
        return rows


def list_candidate_files(data_dir: str) -> list[Upload]:
    files = pq.read_table(Path(data_dir, "landing_files.parquet")).to_pylist()
    return [
        Upload(**file)
        for file in files
        if "/" not in file["path"] and file["path"].endswith(".parquet")
    ]


def list_loaded_files(data_dir: str) -> list[Upload]:
    return [file for file in list_candidate_files(data_dir) if file.status == "loaded"]


def ingest_counts(files: list[Upload]) -> tuple[int, int, int, int]:
    """Return the counts of loaded files, loaded rows, failed files and readable rows in failed files."""
    loaded_row_counts = [file.num_rows for file in files if file.status == "loaded"]
    failed_row_counts = [
        file.num_rows or 0 for file in files if file.status == "failed"
    ]
    return (
        len(loaded_row_counts),
        sum(loaded_row_counts),
        len(failed_row_counts),
        sum(failed_row_counts),
    )


def _format_epoch_time(ticks: int | None, ticks_per_second: int) -> str | None:
    if ticks is None:
        return None
    return (
        datetime(1970, 1, 1) + timedelta(microseconds=ticks * 10**6 // ticks_per_second)
    ).isoformat(" ", "microseconds")
