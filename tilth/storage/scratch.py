"""Stage intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tilth.storage.location import Location, ManagedFolder
from tilth.storage.parquet import parquet_writer

_process_scoped_folders: list[ManagedFolder] = []
_current_scope: ContextVar[list[ManagedFolder]] = ContextVar(
    "scratch_scope", default=_process_scoped_folders
)


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Allocate a folder that is deleted when the enclosing :func:`scratch_scope` ends, or else at process exit."""
    folder = Location(spark, _shared_root(spark)).new_folder(f"tilth-{label}")
    _current_scope.get().append(folder)
    return folder


def stage(df: DataFrame, label: str, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as scratch Parquet and read it back with ``spark``, which defaults to its own session.

    This truncates lineage like a checkpoint, and later scans read only the columns they need.
    """
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark, label)
    parquet_writer(df).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).save(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. All results must be written out before then."""
    folders: list[ManagedFolder] = []
    token = _current_scope.set(folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        _remove_folders(folders)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def _remove_folders(folders: list[ManagedFolder]) -> None:
    # Leftover scratch files are harmless, and a cleanup error would mask the original job failure.
    with suppress(Py4JError, OSError):
        for folder in folders:
            folder.remove()


atexit.register(_remove_folders, _process_scoped_folders)
