"""Linear calibration of each series against the other sensors of the same reading type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    var_pop,
)

from tilth.operators.hourly import hourly_means
from tilth.operators.lookup import GroupLookup
from tilth.schema import SERIES_KEYS
from tilth.storage.scratch import stage

MIN_PEERS = 2
MIN_HOURS = 24
MIN_SPAN = 0.001


def fit_peer_calibration(
    readings: DataFrame,
    zone: str,
    min_peers: int = MIN_PEERS,
    min_hours: int = MIN_HOURS,
) -> DataFrame:
    """Fit a least-squares line mapping each series' hourly means to its peers', and report RMSE before and after.

    The peer mean is derived from the hourly fleet total minus the series' own value, which avoids a pairwise
    self-join. Anomalous readings are excluded, as are series with too few hours or near-constant values.
    """
    hourly = stage(
        hourly_means(readings.where(~col("anomalous_reading")), zone).drop(
            "record_count"
        ),
        "hours",
    )
    join_keys = ["reading_type", "hour"]
    fleet_totals = hourly.groupBy(join_keys).agg(
        F.sum("value").alias("fleet_sum"), count("*").alias("sensors")
    )

    value = col("value")
    peer_mean = col("peer_mean")
    fits = (
        GroupLookup(fleet_totals, join_keys, weight="sensors")
        .attach(hourly)
        .where(col("sensors") > min_peers)
        .withColumn("peer_mean", (col("fleet_sum") - value) / (col("sensors") - 1))
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("hours_used"),
            (F.max(value) - F.min(value)).alias("span"),
            regr_slope(peer_mean, value).alias("multiplier"),
            regr_intercept(peer_mean, value).alias("offset_value"),
            sqrt(avg((peer_mean - value) ** 2)).alias("rmse_before"),
            (
                var_pop(peer_mean)
                - regr_slope(peer_mean, value) * covar_pop(peer_mean, value)
            ).alias("unexplained"),
        )
    )
    rmse_after = least(sqrt(greatest("unexplained", lit(0.0))), "rmse_before")
    return (
        fits.where((col("hours_used") >= min_hours) & (col("span") > MIN_SPAN))
        .withColumn("rmse_after", rmse_after)
        .drop("span", "unexplained")
    )
