"""Executor-side copy-on-write update of a single Parquet file, for use with ``applyInArrow``.

Spark identifies the files and groups the updates by file. Row order is preserved, so the existing rows need no shuffle
or sort. This module is pickled by value with the tasks and therefore imports nothing else from the package.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def update_file(
    updates: pa.Table,
    keys: Sequence[str],
    excluded_values: Mapping[str, object],
    dir_uris: tuple[str, str],
    connect: Callable[[str], tuple[fs.FileSystem, str]],
    row_group_size: int,
) -> pa.Table:
    """Write an updated copy of a file, one row group at a time, and return both paths and the remaining row count.

    Args:
        updates: The file's table-relative ``path``, plus the ``keys`` and new values of the rows to update.
        keys: The join keys that match an update to its rows.
        excluded_values: A value per column name. Rows that match any of them are dropped.
        dir_uris: The table and staging directory URIs. Each attempt writes to a unique staged file name.
        connect: Resolves a URI to its file system and path.
        row_group_size: The maximum number of rows to load at once.
    """
    path = updates["path"][0].as_py()
    updates = updates.drop_columns("path")
    copy_path = posixpath.join(
        posixpath.dirname(path), f"updated-{uuid.uuid4().hex}.parquet"
    )
    row_count = 0
    (file_system, table_dir), (_, staging_dir) = map(connect, dir_uris)
    source = posixpath.join(table_dir, path)
    target = posixpath.join(staging_dir, copy_path)
    file_system.create_dir(posixpath.dirname(target))

    read_options = {
        "coerce_int96_timestamp_unit": "us",
        "page_checksum_verification": True,
    }
    with pq.ParquetFile(source, filesystem=file_system, **read_options) as file:
        schema = pa.schema(
            map(_to_utc_field, file.schema_arrow), file.schema_arrow.metadata
        )
        with pq.ParquetWriter(
            target, schema, file_system, compression="snappy", write_page_checksum=True
        ) as writer:
            for batch in file.iter_batches(row_group_size, use_threads=False):
                if filtered_table := _exclude_rows(pa.table(batch), excluded_values):
                    writer.write_table(
                        _apply_updates(filtered_table, updates, keys).cast(schema)
                    )
                    row_count += len(filtered_table)
    return pa.table({"path": [path], "copy": [copy_path], "rows": [row_count]})


def _to_utc_field(field: pa.Field) -> pa.Field:
    """Mark a timestamp field as UTC, because Arrow reads INT96 timestamps as timezone-naive."""
    return (
        field.with_type(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(field.type)
        else field
    )


def _exclude_rows(table: pa.Table, excluded_values: Mapping[str, object]) -> pa.Table:
    for name, value in excluded_values.items():
        is_excluded = pc.equal(table[name], value).fill_null(False)
        if pc.any(is_excluded).as_py():
            table = table.filter(pc.invert(is_excluded))
    return table


def _apply_updates(table: pa.Table, updates: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Apply updates by looking up integer-encoded keys, since Arrow's join loses row order and rejects map columns."""
    key_codes = [pa.scalar(0, pa.int64())] * 2
    for key in keys:
        distinct_values = pc.unique(updates[key])
        key_codes = [
            pc.add_checked(
                pc.multiply_checked(code, len(distinct_values)),
                pc.index_in(side[key], distinct_values),
            )
            for code, side in zip(key_codes, (table, updates))
        ]
    matched = updates.drop_columns(list(keys)).take(pc.index_in(*key_codes))
    for name in matched.column_names:
        table = table.set_column(
            table.schema.get_field_index(name),
            name,
            pc.coalesce(matched[name], table[name]),
        )
    return table
