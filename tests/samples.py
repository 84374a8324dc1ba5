"""Readings, upload files and archives for tests. All data is synthetic, including malformed text and corrupt files."""

from __future__ import annotations

import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilth.schema import DELIVERED_SCHEMA, READING_SCHEMA
from tilth.sources.archive import (
    CALIBRATION_SCHEMA,
    LEDGER_SCHEMA,
    RANGE_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from tilth.storage.location import Location

CALIBRATION = {
    "temperature": (0.5, -25.0),
    "humidity": (1.25, 2.0),
    "": (-1.0, 0.0),
    "rainfall": (0.2, 0.0),
}
RANGES = {
    "temperature": (-20.0, 30.0),
    "humidity": (0.0, 100.0),
    "unbounded": (0.0, 50.0),
    "rainfall": (0.0, 300.0),
}

EDGE_CASE_SENSOR_IDS = [
    "007",
    "7",
    "",
    " s1",
    "S1",
    "a/b=c",
    "खेत",
    "café",
    "café",
    "x" * 400,
    "\U0001f331",
    "～",
]
EDGE_CASE_READING_TYPES = [
    "",
    "Temperature",
    "humidity ",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
]
# Synthetic invalid timestamps: near misses of the accepted formats, and values a faulty clock might send.
UNPARSABLE_TIMES = [
    "",
    "junk",
    "1733011200",
    "01/02/2024 10:00:00",
    "2024-02-30 00:00:00",
    "2023-02-29",
    "0000-01-01 00:00:00",
    "2024-13-01",
    "2024-1-1",
    "2024-11",
    " 2024-11-01 10:00:00",
    "2024-11-01 10:00:00 ",
    "2024-11-01 10:00:00\n",
    "2024-11-01t10:00:00",
    "2024-11-01T10:00:00z",
    "2024-11-01T10:00",
    "2024-11-01T24:00:00",
    "2024-11-01T23:59:60",
    "2024-11-01T10:00:00.",
    "2024-11-01T10:00:00.1234567890",
    "2024-11-01T10:00:00+05",
    "2024-11-01T10:00:00+18:01",
    "2024-11-01T10:00:00+05:60",
    "2024-11-01T10:00:00 UTC",
    "2024-11-01Z",
    "२०२४-११-०१",
    "epoch",
    "clock fault; " * 200,
]


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def reading(
    timestamp: str | None = "2024-01-01 00:00:00",
    value: float | None = 20.0,
    sensor_id: str | None = "s1",
    reading_type: str | None = "temperature",
    battery_level: float | None = 50.0,
) -> tuple:
    return sensor_id, timestamp, reading_type, value, battery_level


def make_arrow_table(
    rows: Iterable[tuple], schema: StructType = READING_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType = READING_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_parquet_bytes(table: pa.Table, **options: object) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer, **options)
    return buffer.getvalue()


def write_upload(
    folder: str | Path, name: str, rows: Iterable[tuple], **extra_columns: Sequence
) -> Path:
    """Write readings to a Parquet file in ``folder`` and return its path."""
    table = make_arrow_table(rows)
    for column, values in extra_columns.items():
        table = table.append_column(column, pa.array(values))
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(to_parquet_bytes(table))
    return path


def inject_json_write_failure(
    monkeypatch: pytest.MonkeyPatch, parent_name: str, opening: bool
) -> None:
    """Fail when the table or log ``parent_name`` is about to mark work as in progress (if ``opening``) or complete."""
    original_write_json = Location.write_json

    def failing_write_json(location: Location, content: dict) -> None:
        if location.parent.name == parent_name and bool(content) == opening:
            raise ConnectionError("made-up outage")
        original_write_json(location, content)

    monkeypatch.setattr(Location, "write_json", failing_write_json)


def write_archive(
    folder: Path,
    deliveries: Iterable[tuple],
    uploads: Mapping[str, bytes],
    ledger: Iterable[tuple] | None = None,
) -> str:
    """Write the five archive tables. Upload arrival times alternate between November and December."""
    snapshot = [
        (path, utc(2024, 11 + n % 2, 1 + n % 28), data)
        for n, (path, data) in enumerate(uploads.items())
    ]
    tables = {
        "readings": make_arrow_table(deliveries, DELIVERED_SCHEMA),
        "landing_files": make_arrow_table(snapshot, SNAPSHOT_SCHEMA),
        "ingest_ledger": make_arrow_table(
            _make_edge_case_ledger() if ledger is None else ledger, LEDGER_SCHEMA
        ),
        "calibration_rules": make_arrow_table(
            [(name, *pair) for name, pair in CALIBRATION.items()], CALIBRATION_SCHEMA
        ),
        "range_rules": make_arrow_table(
            [(name, *pair) for name, pair in RANGES.items()], RANGE_SCHEMA
        ),
    }
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=500)
    return str(folder)


def make_edge_case_deliveries() -> list[tuple]:
    """Generate readings around a DST transition and a month boundary.

    Arrival times span two months, and a third of the rows are duplicates of a single reading.
    """
    rng = random.Random(7)
    rows = []
    for sensor in ("s1", "s2", "s3", "s4"):
        for start in (utc(2024, 11, 2), utc(2024, 11, 29), utc(2024, 12, 16)):
            for hour in range(72):
                if rng.random() < 0.15 or (sensor == "s2" and 10 <= hour < 50):
                    continue
                timestamp = start + timedelta(hours=hour, seconds=rng.uniform(0, 3600))
                battery_level = rng.choice(
                    [round(90 - hour / 2 + rng.random(), 2)] * 8
                    + [None, math.nan, 255.0]
                )
                daily_cycle = 15 * math.sin(hour / 24 * math.tau)
                spike = rng.choice([0] * 80 + [-999, 900])
                for reading_type, value in (
                    ("temperature", 98 + daily_cycle + spike),
                    ("humidity", 50 - daily_cycle),
                ):
                    rows.append(
                        (
                            sensor,
                            _format_timestamp_randomly(timestamp, rng),
                            reading_type,
                            round(rng.gauss(value, 2), 2),
                            battery_level,
                        )
                    )
    for i in range(300):
        sensor = rng.choice([*EDGE_CASE_SENSOR_IDS, None])
        reading_type = rng.choice([*EDGE_CASE_READING_TYPES, "temperature", None])
        timestamp = utc(2024, 11, 28) + timedelta(hours=rng.randrange(200))
        value = rng.choice([float(i), float(i), 0.0, -0.0, None, math.nan])
        rows.append(
            (
                sensor,
                _format_timestamp_randomly(timestamp, rng),
                reading_type,
                value,
                rng.choice([None, math.nan, -1.0, 40.5]),
            )
        )
    rows += [reading(text, 100.0) for text in [*UNPARSABLE_TIMES, None]]
    rows += [
        reading(text, 100.0, "reset")
        for text in ("1969-12-31 23:59:59.9", "1970-01-02", "1970-01-01T04:00:00Z")
    ]
    rows += [reading(text, 100.0, "ahead") for text in ("2024-11-05", "2025-11-05")]
    rows += [
        reading(f"2024-11-10 {hour:02}:00:00", 0.1, "steady", "constant", None)
        for hour in range(24)
    ]
    rows += [
        reading("2024-11-10", value, "wild", "unbounded")
        for value in (1.0, 2.0, math.inf)
    ]
    rows += [reading("2024-11-10", value, "edge") for value in (110.0, 110.5)]
    rows += [
        reading("2024-11-10", 5.0, "once", "single"),
        reading(None, None, "never usable", "no values"),
    ]
    rows += rng.sample(rows, 100)
    rows += [reading("2024-11-30 18:30:00", 101.0, "echo")] * (len(rows) // 2)

    arrival_times = [utc(2024, 11, day, 3) for day in (4, 5, 6, 9)] + [
        utc(2024, 11, 30, 23, 59, 59, 999999)
    ]
    arrival_times += [utc(2024, 12, 1), utc(2024, 12, 2, 2), utc(2024, 12, 20, 18, 30)]
    return [
        (*row, rng.choice(["a", "B", "é", ""]), rng.choice(arrival_times))
        for row in rows
    ]


def make_edge_case_uploads() -> dict[str, bytes]:
    """Return file contents by path, covering the layouts, types, corruption and file names ingestion must handle."""
    file_ids = iter(range(1000))

    def make_file(
        drop: Sequence[str] = (),
        options: Mapping | None = None,
        **overrides: pa.Array | list,
    ) -> bytes:
        file_id = next(file_ids)
        rows = [
            reading(
                f"2024-11-{1 + file_id % 9:02} {hour:02}:00:00", 90.0 + file_id, "007"
            )
            for hour in (1, 2, 5)
        ]
        table = make_arrow_table(rows)
        columns = {
            name: table[name] for name in table.column_names if name not in drop
        } | overrides
        return to_parquet_bytes(pa.table(columns), **(options or {}))

    valid_file = make_file()
    with_farm = pq.read_table(io.BytesIO(valid_file)).append_column(
        "farm", [["north", "south", None]]
    )
    timestamps = [
        datetime(2024, 11, 3, 5, 30, 0, 250000),
        datetime(1969, 12, 31, 23, 59, 59),
        None,
    ]
    large_table = make_arrow_table(
        [
            reading(f"2024-11-05 10:{n // 60:02}:{n % 60:02}", 80.0 + n % 40, "mast")
            for n in range(900)
        ]
    )
    return {
        "plain.parquet": valid_file,
        "rewritten.parquet": make_file(),
        "copy (1).parquet": valid_file,
        "copy in a later batch.parquet": valid_file,
        "copy with farm.parquet": to_parquet_bytes(with_farm),
        "row groups.parquet": to_parquet_bytes(large_table, row_group_size=100),
        "dirty.parquet": make_file(
            timestamp=["junk", None, "2024-11-02"], value=[1.0, math.nan, None]
        ),
        "reordered.parquet": to_parquet_bytes(
            make_arrow_table([reading("2024-11-04")]).select([4, 2, 0, 3, 1])
        ),
        "integers.parquet": make_file(
            sensor_id=[7, None, -1],
            reading_type=["pulses"] * 3,
            value=pa.array([1, 2, 2**64 - 1], pa.uint64()),
        ),
        "narrow.parquet": make_file(
            value=pa.array([0.1, math.nan, 3], pa.float32()),
            battery_level=pa.array([1, 2, 3], pa.int8()),
        ),
        "decimal.parquet": make_file(value=[Decimal("99.10"), Decimal("100.37"), None]),
        "categories.parquet": make_file(
            reading_type=pa.array(["humidity", None, "humidity"]).dictionary_encode()
        ),
        "large text.parquet": make_file(
            sensor_id=pa.array(["a", "b", ""], pa.large_string())
        ),
        "zstd.parquet": make_file(options={"compression": "zstd"}),
        "micros.parquet": make_file(timestamp=pa.array(timestamps, pa.timestamp("us"))),
        "nanos.parquet": make_file(
            timestamp=pa.array([1730611800250000999, -1, None], pa.timestamp("ns"))
        ),
        "zoned.parquet": make_file(
            timestamp=pa.array(timestamps, pa.timestamp("ms", "Asia/Tokyo"))
        ),
        "int96.parquet": make_file(
            timestamp=pa.array(timestamps),
            options={"use_deprecated_int96_timestamps": True},
        ),
        "extras.parquet": make_file(
            farm=[1, 2, None],
            signal_dbm=[-70, None, -80],
            tags=[[1], [], None],
            ok=[True, False, None],
        ),
        "clashing extras.parquet": make_file(
            Value=[1, 2, 3], date=["a", "b", "c"], **{"a.b `c`": [0.5, math.nan, None]}
        ),
        "_hidden.parquet": make_file(),
        ".dotted.parquet": make_file(),
        "it's [a]{b}*?:%20#é\\.parquet": make_file(),
        "no battery.parquet": make_file(drop=["battery_level"]),
        "wrong case.parquet": make_file(
            drop=["sensor_id", "value"], Sensor_ID=["a", "b", "c"]
        ),
        "text measures.parquet": make_file(
            timestamp=["", "a", None],
            value=["1", "2", None],
            battery_level=["x", None, None],
        ),
        "epoch.parquet": make_file(timestamp=[1, 2, None]),
        "dates.parquet": make_file(timestamp=[date(2024, 11, 1)] * 3),
        "all null.parquet": make_file(battery_level=pa.nulls(3)),
        "nested.parquet": make_file(
            value=[[1.0], None, []], battery_level=[True, False, None]
        ),
        "float id.parquet": make_file(sensor_id=[1.5, 2.5, 3.5]),
        "empty.parquet": to_parquet_bytes(make_arrow_table([])),
        "empty, ill typed.parquet": to_parquet_bytes(
            make_arrow_table([]).set_column(3, "value", pa.array([], pa.string()))
        ),
        "empty, incomplete.parquet": to_parquet_bytes(
            make_arrow_table([]).drop_columns("value")
        ),
        "zero bytes.parquet": b"",
        "text.parquet": b"sensor_id,timestamp\n",
        "cut short.parquet": valid_file[:-20],
        "bad pages.parquet": valid_file[:4] + b"\xff" * 60 + valid_file[64:],
        "notes.txt": valid_file,
        "shouting.PARQUET": valid_file,
        "partial.parquet.tmp": valid_file,
        "site=old/nested.parquet": valid_file,
        "folder.parquet/part.parquet": valid_file,
    }


def _make_edge_case_ledger() -> list[tuple]:
    return [
        ("plain.parquet", 3, utc(2024, 11, 1)),
        ("plain.parquet", 3, utc(2024, 11, 1)),
        ("rewritten.parquet", 3, utc(2024, 11, 1)),
        ("rewritten.parquet", 41, utc(2024, 11, 20)),
        ("gone.parquet", 41, utc(2024, 11, 20)),
        ("notes.txt", -2, utc(2024, 10, 1)),
        ("DIRTY.parquet", 3, utc(2024, 11, 1)),
    ]


def _format_timestamp_randomly(timestamp: datetime, rng: random.Random) -> str:
    """Format a timestamp using a randomly chosen accepted format."""
    india = timezone(timedelta(minutes=330))
    newfoundland = timezone(timedelta(minutes=-210))
    return rng.choice(
        [
            f"{timestamp:%Y-%m-%d %H:%M:%S}",
            f"{timestamp:%Y-%m-%dT%H:%M:%S.%f}999Z",
            f"{timestamp.astimezone(india):%Y-%m-%dT%H:%M:%S%z}",
            timestamp.astimezone(newfoundland).isoformat(" ", "milliseconds"),
        ]
    )
