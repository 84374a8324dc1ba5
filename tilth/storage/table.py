"""Plain Parquet tables and the write operations the jobs use. Each table supports one writer at a time.

The first write creates a staging root for the table under the sibling ``_tables`` directory. A non-empty location
without a staging root is not managed by this library and is never written to.

Files and partitions that are removed without a replacement are soft-deleted: they are moved to ``retired`` under
the staging root, where an operator can delete or restore them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tilth.operators.partitioning import copartition_for_join
from tilth.schema import BIGINT, STRING, struct
from tilth.sources.file_tasks import connect
from tilth.storage.location import Location, ManagedFolder
from tilth.storage.parquet import ROW_GROUP_ROWS, parquet_writer
from tilth.storage.update_tasks import update_file

_MAX_CONCURRENT_RENAMES = 8
_UPDATE_TASKS_PER_CORE = 4
_COPY_SCHEMA = struct(path=STRING, copy=STRING, rows=BIGINT)


@dataclass(frozen=True)
class Table:
    """A Snappy Parquet table with an explicit schema, so that an ID such as ``007`` is always read as a string.

    Attributes:
        location: The table's root directory.
        schema: The table's columns, in order.
        partition_by: The partition columns, top level first.
        order_by: The sort order within each file.
        derived: String partition columns computed from the rows and hidden from readers.
        split_by: Low-cardinality expressions that split a partition across files when there is data for many tasks.
        arranged: Whether input is already clustered so that each task holds few table partitions and needs no shuffle.
    """

    location: Location
    schema: StructType
    partition_by: Sequence[str] = ()
    order_by: Sequence[str] = ()
    derived: Mapping[str, Column] = field(default_factory=dict)
    split_by: Sequence[Column] = ()
    arranged: bool = False

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self.location.exists()

    def partitions(self) -> list[str]:
        """Return the existing values of the top-level partition column, as strings."""
        return self.location.partition_values(self.partition_by[0])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct top-level partition values in ``df``. They are dates or months, so the list is short."""
        partitions_df = df.withColumns(dict(self.derived)).select(
            col(self.partition_by[0]).cast("string")
        )
        return [value for (value,) in partitions_df.distinct().collect()]

    def files_of(self, df: DataFrame) -> list[str]:
        """Return the distinct table-relative paths built from the partition columns and ``file_name`` of ``df``."""
        paths_df = df.withColumns(dict(self.derived)).select(self._file_path)
        return sorted(path for (path,) in paths_df.distinct().collect())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given top-level partitions without listing files in the others."""
        return _read_partitions(
            self.location, self._stored_schema, self._folders(partitions)
        ).select(self.schema.names)

    def read_with_positions(
        self, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read like :meth:`read`, adding the ``file_name`` and ``row_index`` at which each row is stored."""
        return self._positioned(self._folders(partitions))

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read the given files, adding a ``file_name`` column."""
        return self._positioned([self.location / file for file in files]).drop(
            "row_index"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self.recover()
        self._writer(df).mode("append").save(self.location.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, including partitions absent from ``df``. A new table is created atomically."""
        if self.exists():
            self._writer(df).mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).save(self.location.path)
        else:
            self.draft(
                lambda staging_dir: self._writer(df).save(staging_dir.path)
            ).move_to(self.location)
        self.state.write_json({})

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which may be derived from this table.

        An interrupted overwrite would lose rows that exist nowhere else, so the new data is staged first and
        :meth:`recover` can complete the write; call it before reading the rows to rewrite. The staged files are then
        renamed over the old ones. The data is written a second time only if a partition ends up with fewer files.
        """
        staging_dir = self.draft(
            lambda staging_dir: self._writer(df).save(staging_dir.path)
        )
        moves = {}
        for folder, paths in groupby(
            _list_part_files(staging_dir, self.partition_by), posixpath.dirname
        ):
            new_files = list(paths)
            old_files = [
                posixpath.join(folder, name)
                for name in _list_part_files(self.location / folder)
            ]
            if len(old_files) > len(new_files):
                self._commit(staging_dir)
                return
            moves |= zip(new_files, [*old_files, *new_files[len(old_files) :]])
        self._commit(staging_dir, moves=moves)

    def replace_files(
        self, files: Collection[str], df: DataFrame, added: DataFrame | None = None
    ) -> None:
        """Overwrite the given files and append additional rows as new files, writing each row only once.

        The files are staged and then renamed into place, which :meth:`recover` can complete if interrupted. Call it
        before reading the rows to replace.

        Args:
            files: Paths as returned by :meth:`files_of`. Files that receive no rows are soft-deleted.
            df: The replacement rows, each with its target ``file_name``. Each file is written by a single task.
            added: Rows to append, split into new files according to their size.
        """
        file_keys = [*self.partition_by, "file_name"]

        def write_staged_files(staging_dir: Location) -> None:
            output_df = (
                df.select(*self.schema.names, "file_name")
                .withColumns(dict(self.derived))
                .repartition(*file_keys)
            )
            if added is not None:
                file_name = concat(
                    lit("part-"),
                    spark_partition_id(),
                    lit(f"-{staging_dir.name[-32:]}.snappy.parquet"),
                )
                output_df = output_df.unionByName(
                    self._balanced(added).withColumn("file_name", file_name)
                )
            parquet_writer(
                output_df.sortWithinPartitions(*file_keys, *self.order_by)
            ).partitionBy(*file_keys).save(staging_dir.path)

        staging_dir = self.draft(write_staged_files)
        moves = {
            path: posixpath.dirname(path).replace("file_name=", "")
            for path in _list_part_files(staging_dir, file_keys)
        }
        self._commit(
            staging_dir, moves=moves, emptied=sorted(set(files) - set(moves.values()))
        )

    def update_files(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        excluded_values: Mapping[str, object],
        added: DataFrame | None = None,
    ) -> None:
        """Update column values, preserving each row's file and order. Commits like :meth:`replace_files`.

        Only the updates are shuffled, to the task that copies their file. If PyArrow cannot access the table's file
        system, the existing rows are shuffled too.

        Args:
            updates_df: New column values by partition, ``file_name`` and ``keys``; null keeps the existing value.
            keys: The join keys that match an update to rows in its file.
            excluded_values: A value per column name. Rows in the updated files that match any of them are deleted.
            added: Rows to append, split into new files according to their size.
        """
        join_keys = [*self.partition_by, "file_name", *keys]
        value_columns = [name for name in updates_df.columns if name not in join_keys]
        if not _is_arrow_accessible(self.location):
            files = self.files_of(updates_df)
            new_values_df = updates_df.select(
                *join_keys, F.struct(*value_columns).alias("_new")
            )
            df = self.read_files(files).join(new_values_df, join_keys, "left")
            df = df.withColumns(
                {name: coalesce(col("_new")[name], name) for name in value_columns}
            )
            for name, value in excluded_values.items():
                df = df.where(~col(name).eqNullSafe(value))
            self.replace_files(files, df, added)
            return

        moves, emptied_files = {}, []

        def write_staged_files(staging_dir: Location) -> None:
            if added is not None:
                self._writer(added).save(staging_dir.path)
                moves.update(
                    (path, path)
                    for path in _list_part_files(staging_dir, self.partition_by)
                )
            dir_uris = self.location.uri, staging_dir.uri
            # Spark would size these tasks by the updates, which are far smaller than the files being rewritten.
            num_tasks = (
                self.location.spark.sparkContext.defaultParallelism
                * _UPDATE_TASKS_PER_CORE
            )
            updates_by_file = (
                updates_df.select(self._file_path, *keys, *value_columns)
                .repartition(num_tasks, "path")
                .groupBy("path")
            )
            copies = updates_by_file.applyInArrow(
                lambda updates: update_file(
                    updates, keys, excluded_values, dir_uris, connect, ROW_GROUP_ROWS
                ),
                _COPY_SCHEMA,
            ).collect()
            moves.update(
                (copy_path, path) for path, copy_path, row_count in copies if row_count
            )
            emptied_files.extend(path for path, _, row_count in copies if not row_count)

        staging_dir = self.draft(write_staged_files)
        self._commit(staging_dir, moves=moves, emptied=sorted(emptied_files))

    def retire(self, partitions: Collection[str]) -> None:
        """Soft-delete the given top-level partitions."""
        _claim_table(self.location)
        self.recover()
        self._retire([folder.name for folder in self._folders(partitions)])

    def recover(self) -> None:
        """Complete any interrupted :meth:`rewrite` or :meth:`replace_files`."""
        state = self.state.read_json()
        if "pending_draft" not in state:
            return
        staging_dir = self.state.parent / state["pending_draft"]
        emptied_files = state.get("emptied", [])
        if "moves" in state:
            _move_existing(
                [
                    (staging_dir / source, self.location / target)
                    for source, target in state["moves"].items()
                ]
            )
            self._retire(emptied_files)
            folders = set(map(posixpath.dirname, emptied_files)) - {""}
            self._retire(
                [
                    folder
                    for folder in folders
                    if not (self.location / folder).children()
                ]
            )
        else:
            self._swap_in(
                _read_partitions(staging_dir, self._stored_schema, [staging_dir])
            )
        self.state.write_json({})

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        A new table is created directly from ``updates_df``. Updates are read more than once, so stage expensive ones.
        """
        self.recover()
        if not self.exists():
            self.overwrite(updates_df)
            return
        existing_df = self.read(
            self.partitions_of(updates_df) if self.partition_by else None
        )
        self.rewrite(merge_fn(existing_df, updates_df))

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows with new ``keys``, replace rows with matching keys and leave the rest unchanged."""
        self.merge(
            updates_df,
            lambda existing_df, new_df: upsert_rows(existing_df, new_df, keys),
        )

    def draft(self, write_fn: Callable[[Location], None]) -> ManagedFolder:
        """Create a staging directory on the table's file system and populate it with ``write_fn``."""
        _claim_table(self.location)
        staging_dir = _get_staging_location(self.location).new_folder("draft")
        try:
            write_fn(staging_dir)
        except Exception:
            staging_dir.remove()
            raise
        return staging_dir

    @property
    def state(self) -> Location:
        """The JSON file in the staging root that records which staged write has yet to be applied."""
        return _get_staging_location(self.location) / "state.json"

    @property
    def _stored_schema(self) -> StructType:
        return struct(self.schema, **dict.fromkeys(self.derived, STRING))

    @property
    def _file_path(self) -> Column:
        folders = [
            concat(lit(f"{name}="), col(name).cast("string"))
            for name in self.partition_by
        ]
        return concat_ws("/", *folders, "file_name").alias("path")

    def _folders(self, partitions: Collection[str] | None) -> list[Location]:
        if partitions is None:
            return [self.location] if self.exists() else []
        existing_partitions = sorted(set(partitions) & set(self.partitions()))
        return [
            self.location / f"{self.partition_by[0]}={value}"
            for value in existing_partitions
        ]

    def _positioned(self, paths: Sequence[Location]) -> DataFrame:
        if not paths:
            return _read_partitions(
                self.location,
                struct(self.schema, file_name=STRING, row_index=BIGINT),
                [],
            )
        df = _read_partitions(self.location, self._stored_schema, paths)
        return df.select(
            *self.schema.names, "_metadata.file_name", "_metadata.row_index"
        )

    def _commit(self, staging_dir: ManagedFolder, **commit_plan: object) -> None:
        self.state.write_json({"pending_draft": staging_dir.name, **commit_plan})
        self.recover()
        staging_dir.remove()

    def _retire(self, paths: Iterable[str]) -> None:
        retired_dir = (_get_staging_location(self.location) / "retired").new_folder(
            "files"
        )
        _move_existing([(self.location / path, retired_dir / path) for path in paths])

    def _swap_in(self, df: DataFrame) -> None:
        writer = replace(self, arranged=False)._writer(df)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.location.path
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that each partition is written to few files, while splitting any too large for one task."""
        split_columns = {
            f"_split_{index}": expr for index, expr in enumerate(self.split_by)
        }
        df = df.select(self.schema.names).withColumns({**self.derived, **split_columns})
        return (
            df
            if self.arranged
            else df.hint("rebalance", *self.partition_by, *split_columns)
        ).drop(*split_columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        _claim_table(self.location)
        df = self._balanced(df)
        if self.order_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.order_by)
        return parquet_writer(df).partitionBy(*self.partition_by)


@dataclass(frozen=True)
class BatchTable:
    """A table with one ``batch_id=N`` partition per batch, which makes batch writes idempotent."""

    location: Location
    schema: StructType

    def batch_ids(self) -> list[int]:
        """Return the stored batch IDs, oldest first."""
        return sorted(map(int, self.location.partition_values("batch_id")))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all batches or a single batch, including the ``batch_id`` column."""
        folder = self.location if batch_id is None else self._folder(batch_id)
        return _read_partitions(
            self.location,
            struct(self.schema, batch_id=BIGINT),
            [folder] if folder.exists() else [],
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write one batch, overwriting any earlier attempt."""
        _claim_table(self.location)
        parquet_writer(df.select(self.schema.names)).save(
            self._folder(batch_id).path, mode="overwrite"
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace all batches with ``df``, which must include a ``batch_id`` column."""
        Table(
            self.location,
            struct(self.schema, batch_id=BIGINT),
            partition_by=["batch_id"],
        ).overwrite(df)

    def _folder(self, batch_id: int) -> Location:
        return self.location / f"batch_id={batch_id}"


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``updates_df`` plus the rows of ``existing_df`` whose keys match no update."""
    partitioned_df, update_keys_df = copartition_for_join(
        existing_df, updates_df.select(*keys), keys
    )
    return partitioned_df.join(update_keys_df, list(keys), "left_anti").unionByName(
        updates_df.select(existing_df.columns)
    )


def _get_staging_location(table_dir: Location) -> Location:
    return table_dir.parent / "_tables" / table_dir.name


def _claim_table(table_dir: Location) -> None:
    staging_root = _get_staging_location(table_dir)
    if staging_root.exists():
        return
    if table_dir.children():
        raise FileExistsError(
            f"{table_dir.path} already holds files that are not a table of this library"
        )
    staging_root.make_folder()


def _is_arrow_accessible(folder: Location) -> bool:
    try:
        file_system, path = connect(folder.uri)
        return file_system.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _list_part_files(root: Location, partition_by: Sequence[str] = ()) -> list[str]:
    """List the Spark part files under ``root`` in order, as relative paths."""
    paths = [""]
    for prefix in [*(f"{name}=" for name in partition_by), "part-"]:
        children = [(path, name) for path in paths for name in (root / path).children()]
        paths = [
            posixpath.join(path, name)
            for path, name in children
            if name.startswith(prefix)
        ]
    return paths


def _move_existing(moves: Sequence[tuple[Location, Location]]) -> None:
    """Move each source to its target, skipping any that an earlier attempt already moved."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(lambda move: move[0].exists() and move[0].move_to(move[1]), moves)
        )


def _read_partitions(
    root: Location, schema: StructType, folders: Sequence[Location]
) -> DataFrame:
    if not folders:
        return root.spark.range(0).select(
            [lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
    return (
        root.spark.read.schema(schema)
        .option("basePath", root.path)
        .parquet(*[folder.path for folder in folders])
    )
