"""Streaming ingestion jobs that write raw, deduplicated or published readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.operators.cleaning import nan_as_null
from tilth.plans.publish import process_batch
from tilth.plans.run import run_job
from tilth.schema import PUBLISHED_SCHEMA, READING_COLUMNS, READING_SCHEMA
from tilth.settings import JobSettings, Rules
from tilth.sources.uploads import list_candidates
from tilth.storage.location import Location
from tilth.storage.scratch import scratch_scope
from tilth.storage.store import Store
from tilth.storage.table import BatchTable
from tilth.streaming.job import (
    StreamJob,
    append_to_table,
    flag_new_keys,
    create_heartbeat_stream,
)


def raw_readings(deliveries: DataFrame, output: Location) -> StreamJob:
    """Append every delivered row to a raw table, unchanged except that NaN becomes null."""
    return append_to_table(nan_as_null(deliveries), output)


def first_occurrences(deliveries: DataFrame, output: Location) -> StreamJob:
    """Deduplicate readings, appending only the first occurrence no matter how late a duplicate arrives."""
    table = BatchTable(output / "table", READING_SCHEMA)

    def write_new_readings(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_id, batch_df.where("is_new"))

    flagged_df = flag_new_keys(nan_as_null(deliveries), READING_COLUMNS)
    writer = flagged_df.writeStream.outputMode("update").foreachBatch(
        write_new_readings
    )
    return StreamJob(writer, output, lambda: table.read().drop("batch_id"))


def published_readings(
    deliveries: DataFrame,
    output: Location,
    rules: Rules,
    report_file: Location | None = None,
) -> StreamJob:
    """Stream the full pipeline: transform, quality-check and merge each micro-batch into the store at ``output``."""
    store = Store(output.spark, output.path)
    store.require("stream", rules)
    store.adopt("stream", rules)
    report_file = report_file or output / JobSettings.report_file

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(store, batch_df, batch_id, rules, report_file)

    writer = deliveries.select(*READING_COLUMNS).writeStream.foreachBatch(publish_batch)
    return StreamJob(
        writer, output, lambda: store.readings.read().select(PUBLISHED_SCHEMA.names)
    )


def build_upload_stream_job(spark: SparkSession, settings: JobSettings) -> StreamJob:
    """Stream the full pipeline over a directory of untrusted uploads. Bad files cannot stop it or block a restart.

    Spark's file source skips empty files and never reprocesses a repaired one, so this job streams the directory
    listing instead and uses the ledger to identify new files. Each micro-batch is one run of the scheduled job, so
    the streaming and scheduled jobs can alternate on the same store.
    """
    store = Store(spark, settings.output_dir)

    def publish_batch(candidates_df: DataFrame, _: int) -> None:
        if store.progress.unfinished():
            run_job(spark, settings)
        run_job(spark, settings, candidates=candidates_df)

    writer = list_candidates(
        Location(spark, settings.input_dir), create_heartbeat_stream(spark)
    ).writeStream.foreachBatch(publish_batch)
    return StreamJob(
        writer,
        store.location,
        lambda: store.readings.read().select(PUBLISHED_SCHEMA.names),
    )
