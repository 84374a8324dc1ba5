"""Numeric expressions that safely handle nulls, NaN, infinities and empty groups."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnan, stddev_samp, try_divide, when


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Devices report missing values as either, but Spark aggregates only skip nulls."""
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Check whether the value is finite. False for infinities and NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def sample_std(value: Column) -> Column:
    """Compute a group's sample standard deviation, returning exactly 0 for a constant series.

    Merging partial variances can introduce a small floating-point error. Dividing by it would
    produce false outliers in a constant series.
    """
    is_constant = (count(value) > 1) & (F.max(value) - F.min(value) == 0)
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def valid_std_or_null(std: Column) -> Column:
    """Return the standard deviation if it is usable for z-scores (positive and finite), otherwise null."""
    return when((std > 0) & is_finite(std), std)
