"""Executor-side ``mapInArrow`` functions for tables with a file per sensor and date.

A **stem** is the path prefix shared by a sensor-day's files, without the sequence number. This module is
pickled by value with the tasks.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterator
from functools import cache
from itertools import count, groupby, takewhile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

from tilth.sources.file_tasks import Batches, connect

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 10_000
_BUFFER_BYTES = 64 << 10
# For files with fewer rows, dictionary encoding and statistics cost more than they save.
_MIN_BATCH_ROWS = 500


def write_parts(
    batches: Batches, schema: pa.Schema, draft: str
) -> Iterator[pa.RecordBatch]:
    """Stage consecutive rows sharing a ``stem`` as a new file under ``draft``, and yield each stem and ``part`` path."""
    file_system, root = connect(draft)
    attempt_id, written_parts = uuid.uuid4().hex, []
    file_system.create_dir(f"{root}/{attempt_id}")
    for stem, stem_batches in groupby(
        _split_batches_by_stem(batches), lambda item: item[0]
    ):
        part, (_, first_batch) = f"{attempt_id}/{len(written_parts)}.parquet", next(
            stem_batches
        )
        options = dict.fromkeys(
            ("use_dictionary", "write_statistics"), len(first_batch) >= _MIN_BATCH_ROWS
        )
        with (
            file_system.open_output_stream(
                f"{root}/{part}", compression=None, buffer_size=_BUFFER_BYTES
            ) as file,
            pq.ParquetWriter(
                file, first_batch.schema, store_schema=False, **options
            ) as writer,
        ):
            writer.write_batch(first_batch)
            for _, batch in stem_batches:
                writer.write_batch(batch)
        written_parts.append({"stem": stem, "part": part})
    yield pa.RecordBatch.from_pylist(written_parts, schema)


def place_parts(
    batches: Batches, schema: pa.Schema, draft: str, table: str, retired: str
) -> Iterator[pa.RecordBatch]:
    """Move each stem's staged ``parts`` into the table and its obsolete files to ``retired``. This is idempotent."""
    file_system, draft = connect(draft)
    table, retired = connect(table)[1], connect(retired)[1]
    ensure_folder = cache(file_system.create_dir)

    def exists(path: str) -> bool:
        return file_system.get_file_info(path).is_file

    def move_if_exists(source: str, target: str) -> None:
        if exists(source):
            ensure_folder(posixpath.dirname(target))
            file_system.move(source, target)

    for batch in batches:
        for stem, parts in zip(batch["stem"].to_pylist(), batch["parts"].to_pylist()):
            files = (f"{stem}-{index}.snappy.parquet" for index in count())
            for part, file in zip(parts, files):
                move_if_exists(f"{draft}/{part}", f"{table}/{file}")
            # Move in reverse order so that file numbers stay contiguous if the task is interrupted.
            for file in reversed(
                list(takewhile(lambda file: exists(f"{table}/{file}"), files))
            ):
                move_if_exists(f"{table}/{file}", f"{retired}/{file}")
        yield batch.select(schema.names)


def read_parts(
    batches: Batches, schema: pa.Schema, table: str
) -> Iterator[pa.RecordBatch]:
    """Read each ``path`` from its ``date`` partition, appending the partition value as a string column."""
    file_system, root = connect(table)
    files = (
        file
        for batch in batches
        for file in zip(batch["date"].to_pylist(), batch["path"].to_pylist())
    )

    def read_row_groups(date: str, paths: Iterator[str]) -> Iterator[pa.Table]:
        for path in paths:
            with file_system.open_input_file(f"{root}/date={date}/{path}") as source:
                file = pq.ParquetFile(source, pre_buffer=False)
                for row_group in range(file.num_row_groups):
                    yield file.read_row_group(row_group, use_threads=False)

    for date, partition_files in groupby(files, lambda file: file[0]):
        for chunk in _coalesce_batches(
            read_row_groups(date, (path for _, path in partition_files))
        ):
            chunk_with_date = chunk.append_column("date", pa.repeat(date, len(chunk)))
            yield from chunk_with_date.select(schema.names).cast(schema).to_batches()


def _coalesce_batches(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Combine small Arrow tables, since sending a batch to Spark costs as much as reading a small file."""
    buffer, num_rows = [], 0
    for table in tables:
        buffer.append(table)
        num_rows += len(table)
        if num_rows >= _ROWS_PER_BATCH:
            yield pa.concat_tables(buffer, promote_options="default").combine_chunks()
            buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_tables(buffer, promote_options="default").combine_chunks()


def _split_batches_by_stem(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        stems = pc.run_end_encode(batch["stem"])
        data_batch = batch.drop_columns("stem")
        start = 0
        for stem, end in zip(stems.values.to_pylist(), stems.run_ends.to_pylist()):
            yield stem, data_batch.slice(start, end - start)
            start = end
