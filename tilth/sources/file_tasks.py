"""Executor-side ``mapInArrow`` functions for listing, reading and writing upload files.

Spark's built-in Parquet scan cannot validate untrusted files: one unsupported type or corrupt page fails the
whole job, and it silently skips empty files and names that start with ``_`` or ``.``. Tasks therefore open
the files with Arrow, while Spark distributes them across the cluster and handles everything after decoding.

Each scan input row describes one file split and holds either the file's ``content`` or its parent ``folder``.
This module is pickled by value with the tasks, so it imports nothing else from the package.
"""

from __future__ import annotations

import io
import json
import os
import posixpath
import sys
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import cache
from itertools import islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

_ROWS_PER_BATCH = 10_000
_CELLS_PER_BATCH = 1_000_000
_BYTES_PER_BATCH = 8 << 20
_MAX_MILLISECONDS = (2**63 - 1) // 1000
# Arrow raises any of these for corrupt data. On open, only the non-retryable errors point to the file itself.
_DECODING_ERRORS = (pa.ArrowException, OSError, ValueError)
_NON_RETRYABLE_ERRORS = (FileNotFoundError, IsADirectoryError, PermissionError)
_TYPE_KIND_PREDICATES = {
    "text": (pa.types.is_string, pa.types.is_large_string, pa.types.is_string_view),
    "wide integer": (pa.types.is_uint64,),
    "integer": (pa.types.is_integer,),
    "float": (pa.types.is_float32, pa.types.is_float64),
    "other number": (pa.types.is_decimal, pa.types.is_float16),
    "timestamp": (pa.types.is_timestamp,),
    "boolean": (pa.types.is_boolean,),
}


def list_folders(batches: Batches, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield batches with the name, modification time and size of the files directly under each ``folder``."""
    for folder in (name for batch in batches for name in batch["folder"].to_pylist()):
        files = (
            {"path": name, "arrived_at": mtime, "size": size, "folder": folder}
            for name, mtime, size in _iter_files(folder)
        )
        while page := list(islice(files, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(page, schema)


def write_files(
    batches: Batches, schema: pa.Schema, folder: str
) -> Iterator[pa.RecordBatch]:
    """Atomically write each row's ``content`` to its ``path`` under ``folder``."""
    file_system, root = connect(folder)
    for batch in batches:
        for file in batch.to_pylist():
            target = posixpath.normpath(posixpath.join(root, file["path"]))
            if not target.startswith(posixpath.join(root, "")):
                raise ValueError(f"{file['path']!r} does not lie below the folder")
            file_system.create_dir(posixpath.dirname(target))
            temp_path = posixpath.join(root, f".{uuid.uuid4().hex}.tmp")
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(file["content"])
            file_system.move(temp_path, target)
        yield batch.select(schema.names)


def scan_pieces(
    batches: Batches,
    schema: pa.Schema,
    check_pages: bool,
    accepted: Mapping[str, Collection[str]],
) -> Iterator[pa.RecordBatch]:
    """Decode each split once, yielding its data rows and then one row with its scan result in ``finding``.

    A decoding error stops only the affected split and is recorded in its scan result, so a corrupt file may
    already have emitted rows. A storage error fails the task instead, so that Spark retries it.

    Args:
        batches: The file splits to scan.
        schema: ``path``, any data columns to convert, and ``finding``. ``extras`` collects all other columns.
        check_pages: Whether to read the data pages as well as the footer.
        accepted: Required columns and their allowed type kinds. Rows are converted only if the file matches.
    """
    return _coalesce_batches(_scanned(batches, schema, check_pages, accepted))


def _coalesce_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Combine small batches to amortize the fixed cost of sending each one to the JVM."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + batch.num_rows
        num_bytes = num_bytes + batch.get_total_buffer_size()
        if num_rows >= _ROWS_PER_BATCH or num_bytes >= _BYTES_PER_BATCH:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _scanned(
    batches: Batches,
    schema: pa.Schema,
    check_pages: bool,
    accepted: Mapping[str, Collection[str]],
) -> Iterator[pa.RecordBatch]:
    cached_connect = cache(connect)
    for batch in batches:
        scan_results = []
        for piece in batch.to_pylist():
            with _capture_decoding_errors(piece), _open(piece, cached_connect) as file:
                columns = [
                    (column.name, _classify_type(column.type))
                    for column in file.schema_arrow
                ]
                piece |= {
                    "columns": columns,
                    "footer_rows": file.metadata.num_rows,
                    "rows_read": 0,
                }
                kinds = dict(reversed(columns))
                emit_rows = len(schema) > 2 and all(
                    kinds.get(name) in accepted[name] for name in accepted
                )
                for data_batch in _read(file, piece) if check_pages else []:
                    piece["rows_read"] += data_batch.num_rows
                    if emit_rows:
                        yield _convert_batch(data_batch, piece["path"], schema)
            scan_results.append({"path": piece["path"], "finding": piece})
        yield pa.RecordBatch.from_pylist(scan_results, schema)


def connect(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and a path within it."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


class StorageError(Exception):
    """A file system failure that does not imply the file is invalid."""


class _ErrorTrackingFile(io.RawIOBase):
    """File wrapper that records read errors, which Arrow would otherwise report the same way as corrupt data."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.seek = file.seek
        self.tell = file.tell
        self._file = file
        self.failure: OSError | None = None

    def readable(self) -> bool:
        return True

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            self.failure = error
            raise


def _iter_files(folder: str) -> Iterator[tuple[str, int, int]]:
    """Yield each file's name, mtime in microseconds and size. Arrow lists eagerly, so local folders use ``scandir``."""
    file_system, root = connect(folder)
    if not isinstance(file_system, fs.LocalFileSystem):
        entries = file_system.get_file_info(fs.FileSelector(root, allow_not_found=True))
        yield from (
            (entry.base_name, entry.mtime_ns // 1000, entry.size)
            for entry in entries
            if entry.is_file
        )
        return
    with suppress(FileNotFoundError), os.scandir(root) as entries:
        for entry in filter(os.DirEntry.is_file, entries):
            with suppress(FileNotFoundError):
                name = os.fsencode(entry.name).decode(errors="replace")
                yield name, entry.stat().st_mtime_ns // 1000, entry.stat().st_size


@contextmanager
def _capture_decoding_errors(piece: dict) -> Iterator[None]:
    try:
        yield
    except _DECODING_ERRORS as error:
        piece["error"] = str(error)


@contextmanager
def _open(
    piece: dict, connect_fn: Callable[[str], tuple[fs.FileSystem, str]]
) -> Iterator[pq.ParquetFile]:
    try:
        if "content" in piece:
            file = pa.BufferReader(piece["content"])
        else:
            file_system, root = connect_fn(piece["folder"])
            file = file_system.open_input_file(posixpath.join(root, piece["path"]))
    except _NON_RETRYABLE_ERRORS:
        raise
    except _DECODING_ERRORS as error:
        raise StorageError(f"{piece['path']} could not be opened") from error

    with file:
        if file.size() != piece["size"]:
            raise ValueError(f"{piece['path']} has changed since it was listed")
        source = _ErrorTrackingFile(file)
        try:
            yield pq.ParquetFile(
                source,
                coerce_int96_timestamp_unit="us",
                page_checksum_verification=True,
            )
        finally:
            if source.failure:
                raise StorageError(
                    f"{piece['path']} could not be read"
                ) from source.failure


def _read(file: pq.ParquetFile, piece: dict) -> Batches:
    row_groups = range(piece["piece"], file.num_row_groups, piece["pieces"])
    if not row_groups:
        return []
    batch_size = min(
        _ROWS_PER_BATCH, _CELLS_PER_BATCH // (len(piece["columns"]) + 1) + 1
    )
    return file.iter_batches(batch_size, row_groups, use_threads=False)


def _convert_batch(
    part: pa.RecordBatch, path: str, schema: pa.Schema
) -> pa.RecordBatch:
    arrays: dict[str, pa.Array] = {}
    for name, array in zip(part.schema.names, part.columns):
        while name in arrays:
            name += "'"
        arrays[name] = array
    nulls = pa.nulls(part.num_rows)
    columns = [
        (
            _build_extras_map(arrays, part.num_rows, dtype)
            if name == "extras"
            else _cast(arrays.pop(name, nulls), dtype)
        )
        for name, dtype in zip(schema.names[1:-1], schema.types[1:-1])
    ]
    return pa.record_batch(
        [pa.repeat(path, len(part)), *columns, pa.nulls(len(part), schema.types[-1])],
        schema=schema,
    )


def _build_extras_map(
    columns: Mapping[str, pa.Array], rows: int, map_type: pa.MapType
) -> pa.Array:
    """Build a per-row map of column name to string value, sorted by name and omitting nulls and NaNs."""
    if not columns:
        return pa.nulls(rows, map_type)
    names = sorted(columns)
    values = pa.concat_arrays(
        [_cast(_nan_to_null(columns[name]), pa.string()) for name in names]
    )
    valid_mask = (
        values.is_valid().to_numpy(zero_copy_only=False).reshape(len(names), rows).T
    )
    (row_idx, col_idx), counts = np.nonzero(valid_mask), valid_mask.sum(axis=1)
    offsets = pa.array(np.append(0, counts.cumsum()), pa.int32())
    keys = pa.array(names).take(col_idx)
    items = values.take(col_idx * rows + row_idx)
    return pa.MapArray.from_arrays(
        offsets, keys, items, map_type, mask=pa.array(counts == 0)
    )


def _classify_type(data_type: pa.DataType) -> str:
    if pa.types.is_dictionary(data_type):
        return _classify_type(data_type.value_type)
    return next(
        (
            kind
            for kind, checks in _TYPE_KIND_PREDICATES.items()
            if any(check(data_type) for check in checks)
        ),
        "other",
    )


def _cast(cells: pa.Array, target_type: pa.DataType) -> pa.Array:
    if pa.types.is_dictionary(cells.type):
        cells = cells.dictionary_decode()
    if pa.types.is_timestamp(cells.type):
        cells = _to_utc_microseconds(cells)
    elif pa.types.is_decimal(cells.type):
        cells = cells.cast(pa.string())
    elif _classify_type(cells.type) == "other" and not pa.types.is_temporal(cells.type):
        return pa.array(
            [_serialize_cell(cell) if cell.is_valid else None for cell in cells],
            target_type,
        )
    return cells.cast(target_type, safe=False)


def _nan_to_null(cells: pa.Array) -> pa.Array:
    return (
        pc.if_else(pc.is_nan(cells), None, cells)
        if cells.type in (pa.float32(), pa.float64())
        else cells
    )


def _to_utc_microseconds(timestamps: pa.Array) -> pa.Array:
    """Convert to naive UTC microseconds, clamping extreme values so they cannot overflow into plausible ones."""
    unit = timestamps.type.unit
    ticks = timestamps.cast(pa.int64())
    if unit == "ms":
        ticks = pc.min_element_wise(ticks, _MAX_MILLISECONDS, skip_nulls=False)
        ticks = pc.max_element_wise(ticks, -_MAX_MILLISECONDS, skip_nulls=False)
    utc_timestamps = ticks.cast(pa.timestamp(unit))
    if unit == "ns":
        utc_timestamps = pc.floor_temporal(utc_timestamps, unit="microsecond")
    return utc_timestamps.cast(pa.timestamp("us"), safe=False)


def _serialize_cell(cell: pa.Scalar) -> str:
    """Serialize a nested or binary value as JSON, falling back to Arrow's format if Python cannot represent it."""
    try:
        return json.dumps(cell.as_py(), default=str)
    except (ArithmeticError, ValueError):
        return pa.repeat(cell, 1).to_string(container_window=2**30, skip_new_lines=True)
