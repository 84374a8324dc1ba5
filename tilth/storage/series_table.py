"""Tables bucketed by series, so that an update rewrites only the files of the affected series."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, pmod, xxhash64

from tilth.schema import SERIES_KEYS
from tilth.storage.table import Table, upsert_rows

SERIES_BUCKETS_CONF = "spark.tilth.seriesBuckets"
MIN_DEFAULT_BUCKETS = 8


class SeriesTable:
    """A table hash-bucketed by series key, with one file per partition and bucket.

    ``spark.tilth.seriesBuckets`` permanently sets the bucket count when the first such table in an output directory
    is opened. Each file is written by a single task, so allow about one bucket per million series. The default is one
    bucket per cluster core, with a minimum of ``MIN_DEFAULT_BUCKETS``.
    """

    def __init__(self, table: Table) -> None:
        self.table = table
        layout_file = table.location.parent / "layout.json"
        default_buckets = max(
            layout_file.spark.sparkContext.defaultParallelism, MIN_DEFAULT_BUCKETS
        )
        configured_buckets = int(
            layout_file.spark.conf.get(SERIES_BUCKETS_CONF, str(default_buckets))
        )
        self._buckets = layout_file.read_json().get(
            "series_buckets", configured_buckets
        )
        layout_file.write_json({"series_buckets": self._buckets})

    def placed(self, df: DataFrame) -> DataFrame:
        """Add a ``file_name`` column with each row's bucket file."""
        bucket = pmod(xxhash64(*SERIES_KEYS), self._buckets)
        return df.withColumn(
            "file_name", concat(lit("part-"), bucket, lit(".snappy.parquet"))
        )

    def files_of(self, df: DataFrame) -> list[str]:
        """Return the bucket files that the rows of ``df`` map to, whether or not those files exist yet."""
        return self.table.files_of(self.placed(df))

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given files in preparation for an update."""
        if files is None:
            return self.table.read()
        self.table.recover()
        return self.table.read_files(
            file for file in files if (self.table.location / file).exists()
        ).drop("file_name")

    def replace(self, files: Collection[str], df: DataFrame) -> None:
        """Overwrite ``files`` and the bucket files that ``df`` maps to, so that they contain only ``df``."""
        self.table.recover()
        self.table.replace_files(files, self.placed(df))

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows with new ``keys``, replace rows with matching keys and leave the rest unchanged."""
        if files := self.files_of(updates_df):
            self.replace(files, upsert_rows(self.read(files), updates_df, keys))
