"""Approximate daily, monthly and overall aggregates, computed in a single pass.

Sketches are built per reading type and date, then merged to produce the monthly and overall estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    xxhash64,
)

from tilth.functions.clock import format_month

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Sketch sizes chosen for a rank error of about 0.1% (KLL) and a distinct count standard error of about 0.8% (HLL).
_KLL_K = 4096
_HLL_LG_K = 14


def value_quantiles(readings: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` and approximate quantiles of ``value`` per reading type and period."""
    daily_sketches = readings.groupBy("reading_type", "date").agg(
        count("*").alias("row_count"),
        kll_sketch_agg_double("value", _KLL_K).alias("sketch"),
    )
    period_sketches = _group_by_period(daily_sketches).agg(
        F.sum("row_count").alias("row_count"),
        kll_merge_agg_double("sketch", _KLL_K).alias("sketch"),
    )
    estimates = [
        kll_sketch_get_quantile_double("sketch", lit(q)).alias(name)
        for name, q in QUANTILES.items()
    ]
    return period_sketches.select("reading_type", "period", "row_count", *estimates)


def active_sensors(readings: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` and approximate number of ``active_sensors`` per reading type and period."""
    # Hash the sensor IDs first: the HLL sketch ignores empty strings, which are valid IDs.
    daily_sketches = readings.groupBy("reading_type", "date").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("sensor_id"), _HLL_LG_K).alias("sketch"),
    )
    return _group_by_period(daily_sketches).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_sensors"),
    )


def _group_by_period(daily_sketches: DataFrame) -> GroupedData:
    periods = array(col("date").cast("string"), format_month(col("date")), lit("all"))
    return daily_sketches.withColumn("period", explode(periods)).groupBy(
        "reading_type", "period"
    )
