"""Helpers for comparing Spark results with independently computed expected rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

ARCHIVE_TABLES = (
    "readings",
    "landing_files",
    "ingest_ledger",
    "calibration_rules",
    "range_rules",
)


def run_sql(sql: str, data_dir: str | Path, **table_overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query against an archive directory, optionally overriding or adding tables."""
    with duckdb.connect() as connection:
        for name in {*ARCHIVE_TABLES, *table_overrides}:
            path = Path(data_dir, f"{name}.parquet")
            if name in table_overrides:
                connection.register(name, table_overrides[name])
            elif path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(df: DataFrame) -> Counter:
    """Count the occurrences of each row, represented as a tuple with timezone-aware timestamps."""
    return Counter(tuple(row.values()) for row in df.toArrow().to_pylist())


def list_parquet_files(folder: str | Path) -> set[Path]:
    """Recursively list the Parquet part files in a directory."""
    return set(Path(folder).rglob("part-*.parquet"))


class FileSnapshot:
    """Snapshot of Parquet file modification times under a directory, used to detect subsequent writes."""

    def __init__(self, folder: str | Path) -> None:
        self.folder = folder
        self._written_at = {
            path: path.stat().st_mtime_ns for path in list_parquet_files(folder)
        }

    def written(self) -> set[Path]:
        return {
            path
            for path in list_parquet_files(self.folder)
            if self._written_at.get(path) != path.stat().st_mtime_ns
        }

    def untouched(self) -> set[Path]:
        return list_parquet_files(self.folder) - self.written()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-8, atol=1e-8, err_msg=name
            )
        elif not left.equals(right):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    if isinstance(data, DataFrame):
        data = data.withColumns(
            {
                name: to_json(name)
                for name, dtype in data.dtypes
                if dtype.startswith("map")
            }
        )
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = {
        name: table[name].cast(_normalize_type(table[name].type))
        for name in table.column_names
    }
    exact_cols = [
        c
        for c in columns.values()
        if not pa.types.is_floating(c.type) and not pa.types.is_list(c.type)
    ]
    float_cols = [
        column for column in columns.values() if pa.types.is_floating(column.type)
    ]
    # Sort doubles at single precision first, so rounding error only affects the order of otherwise tied rows.
    sort_cols = [
        *exact_cols,
        *[pc.round(column, 9).cast(pa.float32()) for column in float_cols],
        *float_cols,
    ]
    sort_keys = pa.table(
        {str(position): column for position, column in enumerate(sort_cols)}
    )
    return pa.table(columns).take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    """Normalize timestamp types to timezone-naive microseconds and make list elements nullable."""
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
