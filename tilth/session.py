"""A Spark session tuned for these jobs. The library gives the same results in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Unlike the default INT96, this type has min/max statistics, which enable data skipping in time-sorted files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One batch generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tilth", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``conf`` overrides the recommended settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONF, **(conf or {})})
        .getOrCreate()
    )
