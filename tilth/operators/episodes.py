"""Anomaly episodes: runs of consecutive out-of-range readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lead,
    lit,
    unix_seconds,
    when,
)

from tilth.functions.clock import DAY_SECONDS
from tilth.schema import SERIES_KEYS
from tilth.storage.scratch import stage


def anomaly_episodes(
    readings: DataFrame, chunk_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Return one row per maximal run of consecutive timestamps at which a series has an anomalous reading.

    Only a timestamp whose readings are all normal ends an episode; missing data does not. Episodes are therefore
    keyed by the running count of normal timestamps (gaps and islands). The count is computed within time chunks
    and then offset by the totals of earlier chunks, so no task ever sorts a whole series.
    """
    partial_episodes = stage(_chunk_episodes(readings, chunk_seconds), "episodes")
    preceding_chunks = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = (
        partial_episodes.groupBy(*SERIES_KEYS, "chunk")
        .agg(F.max("sound_so_far").alias("sound"))
        .select(
            *SERIES_KEYS,
            "chunk",
            coalesce(F.sum("sound").over(preceding_chunks), lit(0)).alias("carried"),
        )
    )
    return (
        partial_episodes.where(col("anomaly_rows") > 0)
        .join(chunk_offsets, [*SERIES_KEYS, "chunk"])
        .groupBy(*SERIES_KEYS, (col("carried") + col("sound_so_far")).alias("episode"))
        .agg(*_episode_aggregates())
        .drop("episode")
    )


def _chunk_episodes(readings: DataFrame, chunk_seconds: int) -> DataFrame:
    """Aggregate partial episodes within each chunk, keeping the chunk's last group even if it has no anomalies."""
    is_anomalous = col("anomalous_reading")
    timestamp_stats = readings.groupBy(*SERIES_KEYS, "timestamp_dt").agg(
        count_if(is_anomalous).alias("anomaly_rows"),
        F.min(when(is_anomalous, col("value"))).alias("min_value"),
        F.max(when(is_anomalous, col("value"))).alias("max_value"),
    )
    is_normal = col("anomaly_rows") == 0
    chunk_window = Window.partitionBy(*SERIES_KEYS, "chunk").orderBy("timestamp_dt")
    return (
        timestamp_stats.withColumn(
            "chunk", floor(unix_seconds("timestamp_dt") / chunk_seconds)
        )
        .withColumns(
            {
                "sound_so_far": count_if(is_normal).over(
                    chunk_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "ends_chunk": lead("timestamp_dt").over(chunk_window).isNull(),
                "start_time": when(~is_normal, col("timestamp_dt")),
                "end_time": when(~is_normal, col("timestamp_dt")),
            }
        )
        .where(~is_normal | col("ends_chunk"))
        .groupBy(*SERIES_KEYS, "chunk", "sound_so_far")
        .agg(*_episode_aggregates())
    )


def _episode_aggregates() -> list[Column]:
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("anomaly_rows").alias("anomaly_rows"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
