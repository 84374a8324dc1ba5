"""Tests that approximate queries stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, run_sql
from tilth.operators import sketches
from tilth.queries import averages, cleaning
from tilth.queries.cleaning_sql import DISTINCT_READINGS
from tilth.queries.common_sql import RAW_CTES, select_calibrated

PERIODS_SQL = f"""{RAW_CTES}
SELECT reading_type, period, list(value) AS values, count(DISTINCT sensor_id) AS sensors
FROM (SELECT *, unnest([date::VARCHAR, strftime(date, '%Y-%m'), 'all']) AS period FROM ({select_calibrated("usable")}))
GROUP BY ALL
"""


def index_by_period(table):
    return {(row["reading_type"], row["period"]): row for row in table.to_pylist()}


def assert_within_rank_error(estimate, values, quantile, error):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + error) * len(values) + 1


def test_approximate_battery_median(spark, archive):
    result = cleaning.approx_impute_battery(spark, archive).toArrow()
    assert_same_rows(
        result.drop_columns("filled_level"), run_sql(DISTINCT_READINGS, archive)
    )
    levels = result["battery_level"].to_numpy()
    imputed = result["filled_level"].to_numpy()
    is_observed = ~np.isnan(levels)
    assert (imputed[is_observed] == levels[is_observed]).all()
    (median,) = set(imputed[~is_observed])
    assert_within_rank_error(median, levels[is_observed], 0.5, error=0.001)


def test_value_quantiles(spark, archive):
    exact = index_by_period(run_sql(PERIODS_SQL, archive))
    result = index_by_period(averages.approx_value_quantiles(spark, archive).toArrow())
    assert result.keys() == exact.keys()
    for key, row in result.items():
        assert row["row_count"] == len(exact[key]["values"])
        estimates = [row[name] for name in sketches.QUANTILES]
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, sketches.QUANTILES.values()):
            assert_within_rank_error(
                estimate, exact[key]["values"], quantile, error=0.005
            )


def test_active_sensors(spark, archive):
    exact = index_by_period(run_sql(PERIODS_SQL, archive))
    result = index_by_period(averages.approx_active_sensors(spark, archive).toArrow())
    assert result.keys() == exact.keys()
    for key, row in result.items():
        assert row["row_count"] == len(exact[key]["values"])
        assert (
            1
            <= row["active_sensors"]
            == pytest.approx(exact[key]["sensors"], rel=0.05, abs=2)
        )


def test_error_bounds_hold_when_sketches_exceed_capacity_and_merge(spark):
    num_rows = 1_000_000
    readings = spark.range(num_rows).selectExpr(
        "'light' AS reading_type",
        "string(id % 200000) AS sensor_id",
        "double(id) AS value",
        "date_add(DATE '2024-01-01', int(id / 20000)) AS date",
    )
    is_overall = col("period") == "all"
    quantiles = sketches.value_quantiles(readings).where(is_overall).first()
    for name, quantile in sketches.QUANTILES.items():
        assert quantiles[name] == pytest.approx(
            quantile * num_rows, abs=0.005 * num_rows
        )
    assert sketches.active_sensors(readings).where(
        is_overall
    ).first().active_sensors == pytest.approx(200_000, rel=0.05)
