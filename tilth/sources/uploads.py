"""Represent upload files as DataFrame rows, sourced from a folder or a snapshot table of one.

Both sources provide ``path``, ``arrived_at`` and ``size``. Folder listings also include ``folder``, and
snapshots include each file's ``content``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilth.schema import BIGINT, STRING, TIMESTAMP, struct
from tilth.sources import file_tasks
from tilth.storage.location import Location

FILE_SCHEMA = struct(path=STRING, arrived_at=TIMESTAMP, size=BIGINT)

SPLIT_BYTES_CONF = "spark.tilth.pieceBytes"
DEFAULT_SPLIT_BYTES = 64 << 20

# Opening a file takes about as long as decoding this many bytes.
_OPEN_COST_BYTES = 64 << 10
_MIN_SPLIT_BYTES = 4 << 20


def is_candidate() -> Column:
    """Return whether a file is eligible for ingestion: directly under the folder and named ``*.parquet``."""
    return col("path").endswith(".parquet") & ~col("path").contains("/")


def list_candidates(
    folder: Location, triggers_df: DataFrame | None = None
) -> DataFrame:
    """List the candidate files in a folder, returning no rows if it does not exist.

    The folder is listed once, or once per row of ``triggers_df``, which may be a streaming DataFrame.
    Every Spark action repeats the listing, so stage the result.
    """
    triggers_df = (
        folder.spark.range(1, numPartitions=1) if triggers_df is None else triggers_df
    )
    folders_df = triggers_df.select(lit(folder.uri).alias("folder"))
    return run_file_task(
        folders_df, file_tasks.list_folders, struct(FILE_SCHEMA, folder=STRING)
    ).where(is_candidate())


def list_snapshot_candidates(snapshot_df: DataFrame) -> DataFrame:
    """List the candidate files in a snapshot table of ``path``, ``arrived_at`` and ``content``."""
    return snapshot_df.where(is_candidate()).withColumn(
        "size", octet_length("content").cast("long")
    )


def restore_snapshot(snapshot_df: DataFrame, folder: Location) -> None:
    """Write every file in a snapshot under ``folder``."""
    files_df = _ensure_min_parallelism(snapshot_df.select("path", "content"))
    written_df = run_file_task(
        files_df, file_tasks.write_files, struct(path=STRING), folder=folder.uri
    )
    written_df.write.format("noop").mode("append").save()


def plan_file_splits(files_df: DataFrame) -> DataFrame:
    """Distribute files across tasks as one row per split, with split index ``piece`` and split count ``pieces``.

    Large files in a folder are split across several tasks by row group.
    """
    if "content" in files_df.columns:
        snapshot_df = _ensure_min_parallelism(
            files_df.select(*FILE_SCHEMA.names, "content")
        )
        return snapshot_df.withColumns({"pieces": lit(1), "piece": lit(0)})

    spark = files_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_files, cost_bytes = files_df.agg(
        count("*"), coalesce(F.sum(col("size") + _OPEN_COST_BYTES), lit(0))
    ).first()
    max_split_bytes = int(spark.conf.get(SPLIT_BYTES_CONF, str(DEFAULT_SPLIT_BYTES)))
    split_bytes = min(max_split_bytes, max(cost_bytes // parallelism, _MIN_SPLIT_BYTES))
    num_partitions = max(cost_bytes // split_bytes, min(num_files, parallelism), 1)
    num_splits = greatest(ceil(col("size") / split_bytes), lit(1))
    return (
        files_df.select(*FILE_SCHEMA.names, "folder", num_splits.alias("pieces"))
        .withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
        .repartition(num_partitions, "path", "piece")
    )


def run_file_task(
    rows: DataFrame, task: Callable, schema: StructType, **task_kwargs: object
) -> DataFrame:
    """Run a :mod:`~tilth.sources.file_tasks` function with ``mapInArrow``, passing it the Arrow output ``schema``."""
    return rows.mapInArrow(
        partial(task, schema=to_arrow_schema(schema), **task_kwargs), schema
    )


def _ensure_min_parallelism(files_df: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism, since a snapshot with few partitions can still hold many files."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism, "path")
        if files_df.rdd.getNumPartitions() < parallelism
        else files_df
    )
