"""One-step-ahead forecasting of a series' daily mean.

The forecast is the previous mean plus a linear combination of three difference features: the mean before it minus
the previous mean, the weekly average minus the previous mean, and the four-week average minus the weekly average.
The coefficients are dimensionless, so one set is fitted per reading type across all of its sensors. A type without
history falls back to a shared prior.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    pandas_udf,
    when,
)

from tilth.functions.numbers import is_finite
from tilth.operators.lookup import GroupLookup
from tilth.schema import SERIES_KEYS, SERIES_DAY_KEYS
from tilth.settings import ROLLING_DAYS

# Maps each feature column to its coefficient before training.
PRIOR_COEFFICIENTS = {"to_day_before": 0.0, "to_week": 0.4, "week_to_month": 0.0}
PRIOR_WEIGHT_DAYS = 50


def forecast_features(daily: DataFrame) -> DataFrame:
    """Build one example per date after a series' first, with the ``actual`` mean, ``previous`` mean and features."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    mean = col("daily_avg_value")
    previous = lag(mean).over(series_window)
    week_avg = avg(mean).over(series_window.rowsBetween(-ROLLING_DAYS, -1))
    month_avg = avg(mean).over(series_window.rowsBetween(-4 * ROLLING_DAYS, -1))
    examples = daily.select(
        *SERIES_DAY_KEYS,
        mean.alias("actual"),
        previous.alias("previous"),
        (lag(mean, 2).over(series_window) - previous).alias("to_day_before"),
        (week_avg - previous).alias("to_week"),
        (month_avg - week_avg).alias("week_to_month"),
    )
    imputed_features = {
        name: when(is_finite(col(name)), col(name)).otherwise(0.0)
        for name in PRIOR_COEFFICIENTS
    }
    return examples.where(col("previous").isNotNull()).withColumns(imputed_features)


def fit_forecast(examples: DataFrame) -> DataFrame:
    """Fit the coefficients (``shares``) of each reading type by ridge regression, shrinking towards the prior.

    Spark aggregates the normal equations; only each type's 3 x 3 system is solved in Python.
    """
    features = [col(name) for name in PRIOR_COEFFICIENTS]
    target = col("actual") - col("previous")
    normal_equations = (
        examples.where(is_finite(target))
        .groupBy("reading_type")
        .agg(
            count("*").alias("examples"),
            array(
                *[F.sum(left * right) for left in features for right in features]
            ).alias("gram"),
            array(*[F.sum(feature * target) for feature in features]).alias("moments"),
        )
    )
    return normal_equations.select(
        "reading_type",
        "examples",
        _solve_ridge("examples", "gram", "moments").alias("shares"),
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``actual``, ``previous`` and ``predicted`` mean of each example."""
    coefficients = coalesce("shares", lit(list(PRIOR_COEFFICIENTS.values())))
    predicted_change = sum(
        coefficients[i] * col(name) for i, name in enumerate(PRIOR_COEFFICIENTS)
    )
    return (
        GroupLookup(model, ["reading_type"], weight="examples")
        .attach(examples)
        .select(
            *SERIES_DAY_KEYS,
            "actual",
            "previous",
            (col("previous") + predicted_change).alias("predicted"),
        )
    )


def _solve_ridge(*columns: str) -> Column:
    prior = np.array(list(PRIOR_COEFFICIENTS.values()))

    def solve(num_examples: int, gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
        if not (np.isfinite(gram).all() and np.isfinite(moments).all()):
            return prior
        gram = gram.reshape(len(prior), len(prior))
        penalty = np.diag(gram.diagonal()) * PRIOR_WEIGHT_DAYS / num_examples
        correction = np.linalg.lstsq(
            gram + penalty, moments - gram @ prior, rcond=None
        )[0]
        # Round off the floating-point noise from Spark's nondeterministic summation order.
        return (prior + correction).round(6)

    @pandas_udf("array<double>")
    def solve_udf(
        num_examples: pd.Series, gram: pd.Series, moments: pd.Series
    ) -> pd.Series:
        return pd.Series(map(solve, num_examples, gram, moments), dtype=object)

    return solve_udf(*columns)
