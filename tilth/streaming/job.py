"""Shared streaming utilities: the file source, and starting, draining and resuming a query."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tilth.schema import DELIVERED_SCHEMA
from tilth.storage.location import Location
from tilth.storage.scratch import scratch_scope, stage

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Streaming defaults, which the session config can override. Input splits are kept small because each task aggregates
# its whole split before the shuffle, and a split of Spark's default size holds over ten million readings.
_STREAM_CONF = {
    _STATE_STORE_CONF: _ROCKSDB_PROVIDER,
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
}

# By default Spark ignores files more than a week older than the newest one, which could skip late-arriving copies.
_MAX_FILE_AGE = "36500d"

_query_start_lock = threading.Lock()


def read_file_stream(source_dir: Location, max_files: int | None = None) -> DataFrame:
    """Stream readings from the Parquet files that arrive in ``source_dir``, reading each file once.

    Null ``source_file`` and ``arrived_at`` values default to the file's name and modification time. Files are read
    with the declared schema and are not validated individually; for untrusted input see
    :func:`~.ingest.build_upload_stream_job`.
    """
    source_dir.make_folder()
    reader = source_dir.spark.readStream.schema(DELIVERED_SCHEMA).option(
        "pathGlobFilter", "*.parquet"
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return (
        reader.option("maxFileAge", _MAX_FILE_AGE)
        .parquet(source_dir.path)
        .withColumns(
            {
                "source_file": coalesce("source_file", "_metadata.file_name"),
                "arrived_at": coalesce(
                    "arrived_at", "_metadata.file_modification_time"
                ),
            }
        )
    )


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one zero-column row per trigger, for jobs that must run even without new data."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
        .select()
    )


def flag_new_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a stream by ``keys``, setting ``is_new`` for keys not seen in any earlier micro-batch.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to one task, whereas an aggregation combines them
    before the shuffle. A key is new while its first and last batch times are equal. State never expires.
    """
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition. Every run resumes from the checkpoint under ``output``.

    Attributes:
        writer: The stream writer, configured with its sink.
        output: The directory that holds the job's tables and checkpoint.
        result: Reads the output the job has written so far.
        state_partitions: The number of state store partitions, which cannot change after the first run. Defaults
            to the session's number of shuffle partitions.
    """

    writer: DataStreamWriter
    output: Location
    result: Callable[[], DataFrame]
    state_partitions: int | None = None

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that polls for new files every ``interval`` until stopped."""
        return self._start(processingTime=interval)

    def drain(self) -> None:
        """Process all available data, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.writer.trigger(**trigger).option(
            "checkpointLocation", (self.output / "checkpoint").path
        )
        spark = self.output.spark
        conf = {
            key: spark.conf.get(key, default) for key, default in _STREAM_CONF.items()
        }
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _query_start_lock, _temporary_conf(spark, conf):
            return writer.start()


def append_to_table(df: DataFrame, output: Location) -> StreamJob:
    """Build a job that appends a stream to a Parquet table, whose commit log guarantees exactly-once output."""
    table_dir = output / "table"
    table_dir.make_folder()
    writer = df.writeStream.format("parquet").options(
        path=table_dir.path, compression="snappy"
    )
    return StreamJob(
        writer,
        output,
        lambda: output.spark.read.schema(df.schema).parquet(table_dir.path),
    )


def foreach_update_batch(
    agg_df: DataFrame,
    output: Location,
    batch_fn: Callable[[DataFrame, int], None],
    result_fn: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that calls ``batch_fn`` with each micro-batch's updated aggregate rows and its batch ID.

    The rows are cumulative totals rather than deltas, so rewriting them after a failure is idempotent. They are
    staged because evaluating a micro-batch twice would update the aggregation state twice.
    """

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(stage(updates_df, "changes", output.spark), batch_id)

    return StreamJob(
        agg_df.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        result_fn,
    )


@contextmanager
def _temporary_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``conf`` to the session. A query copies the config at startup, so restoring it is safe."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
