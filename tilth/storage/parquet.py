"""Shared Parquet writer configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

# Scans cannot split a row group, and readings compress so well that a default-sized one holds many millions of rows.
ROW_GROUP_ROWS = 500_000


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Snappy Parquet writer that caps row group size so that each file can be read in parallel."""
    writer = df.write.format("parquet").option("compression", "snappy")
    return writer.option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
