"""Readings partitioned by date with one sensor per file, so that each sensor-day can be replaced independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    lit,
    sha2,
    substring_index,
)
from pyspark.sql.types import ArrayType, StructType

from tilth.schema import STRING, struct
from tilth.sources.file_tasks import list_folders
from tilth.sources.uploads import FILE_SCHEMA, run_file_task
from tilth.storage import sensor_day_tasks
from tilth.storage.location import Location
from tilth.storage.parquet import parquet_writer
from tilth.storage.table import Table

_MANIFEST_SCHEMA = struct(stem=STRING, parts=ArrayType(STRING))
_TASKS_PER_CORE = 2


class SensorDayTable:
    """A table of many small files that are written and moved into place by executor tasks.

    Spark's built-in writer would commit one directory per sensor-day, sequentially. Instead, tasks write files to a
    staging directory, a single manifest commits them all, and tasks rename them into place. Files are named by a hash
    of the sensor ID, because IDs may be empty, too long for a file name, or differ only in case.
    """

    def __init__(self, location: Location, schema: StructType) -> None:
        self.table = Table(location, schema, partition_by=["date"])

    def read(self) -> DataFrame:
        """Read all rows. The files in each date partition are listed again on every action.

        Files are listed and opened on the executors. Spark's built-in scan would keep an entry for each file on the
        driver, and its per-file overhead far exceeds the time needed to decode so few rows.
        """
        location = self.table.location
        schema = self.table.schema
        spark = location.spark
        table_uri = location.uri
        dates = self.table.partitions()
        num_cores = spark.sparkContext.defaultParallelism
        dates_df = spark.range(1).select(
            explode(lit(dates).cast("array<string>")).alias("date")
        )
        folders_df = dates_df.select(
            concat(lit(f"{table_uri}/date="), "date").alias("folder")
        ).repartition(num_cores)
        files_df = (
            run_file_task(folders_df, list_folders, struct(FILE_SCHEMA, folder=STRING))
            .where(col("path").startswith("part-"))
            .select(substring_index("folder", "=", -1).alias("date"), "path")
            .repartition(num_cores * _TASKS_PER_CORE, "date", "path")
            .sortWithinPartitions("date")
        )
        read_schema = struct(
            **{field.name: field.dataType for field in schema if field.name != "date"},
            date=STRING,
        )
        df = run_file_task(
            files_df, sensor_day_tasks.read_parts, read_schema, table=table_uri
        )
        return df.withColumn("date", col("date").cast("date")).select(schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the sensor-days present in ``df``. A sensor-day too large for one task spans several files."""
        self.recover()
        stem = concat(
            lit("date="),
            col("date").cast("string"),
            lit("/part-"),
            sha2("sensor_id", 224),
        )
        sorted_df = (
            df.select(self.table.schema.names)
            .hint("rebalance", "date", "sensor_id")
            .sortWithinPartitions("date", "sensor_id", "timestamp_dt")
            .withColumn("stem", stem)
            .drop("date")
        )

        def write_staged_files(staging_dir: Location) -> None:
            schema = struct(stem=STRING, part=STRING)
            parts_df = run_file_task(
                sorted_df, sensor_day_tasks.write_parts, schema, draft=staging_dir.uri
            )
            manifest_df = parts_df.groupBy("stem").agg(
                collect_list("part").alias("parts")
            )
            parquet_writer(manifest_df).save((staging_dir / "manifest").path)

        staging_dir = self.table.draft(write_staged_files)
        self.table.state.write_json({"pending_manifest": staging_dir.name})
        self.recover()
        staging_dir.remove()

    def recover(self) -> None:
        """Complete any :meth:`replace` that was interrupted after its commit."""
        state_file = self.table.state
        location = self.table.location
        if staging_name := state_file.read_json().get("pending_manifest"):
            staging_dir = state_file.parent / staging_name
            manifest_df = location.spark.read.schema(_MANIFEST_SCHEMA).parquet(
                (staging_dir / "manifest").path
            )
            manifest_df = manifest_df.repartition(
                location.spark.sparkContext.defaultParallelism, "stem"
            )
            uris = {
                "draft": staging_dir.uri,
                "table": location.uri,
                "retired": (state_file.parent / "retired" / staging_name).uri,
            }
            moved_df = run_file_task(
                manifest_df, sensor_day_tasks.place_parts, struct(stem=STRING), **uris
            )
            moved_df.write.format("noop").mode("append").save()
            state_file.write_json({})
