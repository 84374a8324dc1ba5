"""Conversion from device units to physical units, and range validation of the result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tilth.functions.rules import (
    RULE_COLUMN,
    apply_calibration,
    is_out_of_range,
    get_rule_params,
    with_rule,
)
from tilth.settings import RuleSet


def calibrate(
    readings: DataFrame, calibration: RuleSet, source: str = "value"
) -> DataFrame:
    """Calibrate the ``source`` column into ``value``, preserving the original as ``raw_value``."""
    raw = col(source)
    return (
        with_rule(readings, calibration)
        .withColumns({"raw_value": raw, "value": apply_calibration(raw)})
        .drop(RULE_COLUMN)
    )


def flag_anomalies(readings: DataFrame, ranges: RuleSet) -> DataFrame:
    """Add ``anomalous_reading``, true where the calibrated value is strictly outside its type's range."""
    return (
        with_rule(readings, ranges)
        .withColumn("anomalous_reading", is_out_of_range(col("value")))
        .drop(RULE_COLUMN)
    )


def filter_out_of_range(readings: DataFrame, ranges: RuleSet) -> DataFrame:
    """Return the out-of-range readings with the violated bound's ``side`` (min or max) and value (``expected``)."""
    value, (low, high) = col("value"), get_rule_params()
    violation_cols = {
        "side": when(value < low, "min").otherwise("max"),
        "expected": when(value < low, low).otherwise(high),
    }
    return (
        with_rule(readings, ranges)
        .where(is_out_of_range(value))
        .withColumns(violation_cols)
        .drop(RULE_COLUMN)
    )
