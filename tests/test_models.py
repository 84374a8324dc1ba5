"""Test models with no closed-form SQL equivalent using brute-force references, synthetic data and holdout sets."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import brute_force
from tests.compare import assert_same_rows
from tests.samples import CALIBRATION, make_dataframe, reading, utc, write_archive
from tilth.models import baseline
from tilth.models.baseline import Baseline, compute_iterative_bounds
from tilth.models.battery import fit_battery_drain
from tilth.models.daily_cycles import cluster_profiles
from tilth.models.forecast import fit_forecast, forecast_features, predict
from tilth.models.peer_calibration import fit_peer_calibration
from tilth.operators.localize import filter_usable_readings, with_local_date
from tilth.queries import averages

FIRST_FORECAST_DATE = date(2024, 12, 15)


def timestamp_at_hour(hour: int) -> str:
    return (utc(2024, 1, 1) + timedelta(hours=hour)).isoformat()


def test_iterative_bounds_are_numerically_stable_with_extreme_outliers(spark):
    values = [1e9 + step / 100 for step in range(40)] * 2 + [1e30, -1e18, 5e9]
    row = compute_iterative_bounds(
        make_dataframe(spark, [reading(value=value) for value in values])
    ).first()
    assert row[1:4] == (3, 80, 3)
    assert row.type_std == pytest.approx(statistics.stdev(values[:80]), rel=1e-5)


def test_later_iterations_scan_only_ranges_containing_a_bound(spark, monkeypatch):
    rng = random.Random(2)
    row_counts = []
    original_moments = baseline._moments
    values = [
        round(rng.gauss(0, 1) * rng.choice([1] * 30 + [9]), 3) for _ in range(4000)
    ]
    monkeypatch.setattr(
        baseline,
        "_moments",
        lambda df: row_counts.append(df.count()) or original_moments(df),
    )
    row = compute_iterative_bounds(
        make_dataframe(spark, [reading(value=value) for value in values]), ranges=50
    ).first()
    iterations, inliers = brute_force.trim_outliers_iteratively(values)
    assert (row.rounds, row.kept_rows, row.type_std) == (
        iterations,
        len(inliers),
        pytest.approx(statistics.stdev(inliers)),
    )
    assert (
        iterations > 2
        and row_counts[0] == len(set(values))
        and 0 < max(row_counts[1:]) < row_counts[0] / 20
    )


def test_scoring_uses_persisted_baseline(spark, folder):
    new_readings_df = make_dataframe(
        spark, [reading(value=6.0), reading(value=5.0), reading(reading_type="new")]
    )
    with pytest.raises(FileNotFoundError):
        Baseline(folder).score(new_readings_df)
    Baseline(folder).learn(
        make_dataframe(spark, [reading(value=value) for value in (1.0, 2.0, 3.0)])
    )
    scores_df = Baseline(folder).score(new_readings_df).select("z_score", "is_outlier")
    assert set(scores_df.collect()) == {(4.0, True), (3.0, False), (None, False)}


def test_peer_calibration_corrects_injected_gain_and_bias(spark):
    rows = [
        reading(timestamp_at_hour(hour), hour * gain + bias, sensor_id)
        for hour in range(24)
        for sensor_id, gain, bias in (
            ("a", 1.0, 0.0),
            ("b", 1.0, 0.0),
            ("off", 2.0, 6.0),
            ("stuck", 0.0, 9.0),
        )
    ]
    readings_df = filter_usable_readings(make_dataframe(spark, rows)).withColumn(
        "anomalous_reading", col("sensor_id") == "stuck"
    )
    fits = {
        row.sensor_id: row for row in fit_peer_calibration(readings_df, "UTC").collect()
    }
    assert fits.keys() == {"a", "b", "off"}
    fit = fits["off"]
    assert (fit.multiplier, fit.offset_value, fit.rmse_after) == pytest.approx(
        (0.5, -3, 0), abs=1e-6
    )


def test_battery_drain_fit_starts_after_last_replacement(spark):
    levels = {1: 30.0, 2: 20.0, 3: 90.0, 4: 96.0, 5: 94.0, 8: 88.0, 9: 255.0}
    rows = [
        reading(f"2024-01-0{day}", battery_level=level) for day, level in levels.items()
    ]
    (fit,) = fit_battery_drain(
        with_local_date(filter_usable_readings(make_dataframe(spark, rows)), "UTC")
    ).collect()
    assert fit[:3] == ("s1", 3, date(2024, 1, 8))
    assert fit[3:] == pytest.approx((-2.0, 88.0, 44.0))


def test_forecast_has_no_leakage_from_target_date_or_later(spark, fleet_archive):
    daily_df = averages.daily_average(spark, fleet_archive)
    is_holdout = col("date") >= FIRST_FORECAST_DATE
    perturbed_df = daily_df.withColumn(
        "daily_avg_value", when(is_holdout, 1e6).otherwise(col("daily_avg_value"))
    )

    def forecast_first_date(means_df):
        features_df = forecast_features(means_df)
        model = fit_forecast(features_df.where(~is_holdout))
        return predict(
            features_df.where(col("date") == FIRST_FORECAST_DATE), model
        ).drop("actual")

    assert_same_rows(forecast_first_date(perturbed_df), forecast_first_date(daily_df))


@pytest.mark.parametrize("swings", [[5], [1, 1, 9, 9, 9], [1] * 200 + [2, 3, 1e6]])
def test_cluster_count_is_reduced_only_with_too_few_distinct_profiles(spark, swings):
    rows = [
        (str(index), [swing / 2] * 12 + [-swing / 2] * 12)
        for index, swing in enumerate(swings)
    ]
    result_df = cluster_profiles(
        spark.createDataFrame(rows, "sensor_id string, profile array<double>")
    )
    assert sorted(set(result_df.select("group_id", "daily_swing").collect())) == list(
        enumerate(sorted(set(swings)))
    )
