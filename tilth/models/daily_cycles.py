"""K-means clustering of sensors by their 24-hour reading profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_sort,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tilth.concurrency import run_concurrently
from tilth.functions.clock import hour_of_day
from tilth.functions.numbers import is_finite
from tilth.storage.scratch import stage

DEFAULT_NUM_CLUSTERS = 4

_HOURS = range(24)
_SEEDS = (1, 2, 3)
# Effectively disables the iteration limit. Every iteration lowers the cost, so k-means always converges.
_MAX_ITERATIONS = 2**31 - 1
_MIN_TASKS = 4
_SENSORS_PER_TASK = 200_000


def daily_profiles(
    readings: DataFrame, zone: str, reading_type: str = "temperature"
) -> DataFrame:
    """Return the mean-centred hourly averages of each sensor with non-anomalous readings in all 24 local hours."""
    is_usable = (col("reading_type") == reading_type) & ~col("anomalous_reading")
    return (
        readings.where(is_usable)
        .groupBy("sensor_id", hour_of_day(col("timestamp_dt"), zone).alias("hour"))
        .agg(avg("value").alias("mean"))
        .where(is_finite(col("mean")))
        .groupBy("sensor_id")
        .agg(sort_array(collect_list(struct("hour", "mean")))["mean"].alias("means"))
        .where(F.size("means") == len(_HOURS))
        .withColumn("level", _array_sum(col("means")) / len(_HOURS))
        .select(
            "sensor_id",
            transform("means", lambda mean: mean - col("level")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Return each sensor's ``daily_swing``, k-means cluster (``group_id``) and ``distance`` from the centroid.

    Uses the best of several seeded runs. Clusters are numbered by ascending peak-to-peak amplitude.
    """
    assigned = _assign_clusters(stage(profiles, "profiles"), num_clusters)
    # There is only one centroid per cluster, so they are small enough to collect, rank and broadcast.
    centroid = array(*[avg(col("profile")[hour]) for hour in _HOURS])
    centroids = assigned.groupBy("prediction").agg(centroid.alias("centre"))
    ranked = centroids.agg(
        array_sort(
            collect_list(struct(_peak_to_peak("centre"), "centre", "prediction"))
        ).alias("all")
    )
    clusters = ranked.select(posexplode("all").alias("group_id", "group")).select(
        "group_id", "group.*"
    )

    squared_diffs = zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    return assigned.join(broadcast(clusters), "prediction").select(
        "sensor_id",
        _peak_to_peak("profile").alias("daily_swing"),
        "group_id",
        sqrt(_array_sum(squared_diffs)).alias("distance"),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add each profile's cluster as ``prediction``."""
    num_sensors, num_distinct = profiles.agg(
        count("*"), count_distinct(xxhash64("profile"))
    ).first()
    num_clusters = min(num_clusters, num_distinct)
    if num_clusters < 2:
        return profiles.withColumn("prediction", lit(0))

    # Initialization samples by partition and row order, so derive both from the data to keep clusters reproducible.
    features = profiles.withColumn("features", array_to_vector("profile"))
    num_partitions = max(_MIN_TASKS, num_sensors // _SENSORS_PER_TASK)
    ordered = features.repartition(num_partitions, "sensor_id").sortWithinPartitions(
        "sensor_id"
    )
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            maxIter=_MAX_ITERATIONS,
            tol=1e-6,
        )
        for seed in _SEEDS
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *[partial(estimator.fit, ordered) for estimator in estimators],
    )

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_clusters - num_non_empty, model.summary.trainingCost

    return min(models, key=selection_key).transform(features)


def _peak_to_peak(profile_col: str) -> Column:
    return array_max(profile_col) - array_min(profile_col)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
