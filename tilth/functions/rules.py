"""Column expressions for calibration and range validation.

A typical small rule set is embedded in the plan as a map literal to avoid a join. A rules table of any size is
joined instead. Both approaches also work on streaming DataFrames.

Each expression references its input as few times as possible. Filtering on the result inlines the whole chain from
capping to flagging, and repeated subexpressions can make the generated method too large for the JVM to compile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_element_at,
)

from tilth.settings import RuleSet

RULE_COLUMN = "_rule"


def with_rule(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``RULE_COLUMN`` with the two rule parameters for each row's reading type, or null if no rule matches."""
    if isinstance(rules, str):
        rules_df = df.sparkSession.read.parquet(rules).toDF("_type", "first", "second")
        lookup_df = rules_df.select(
            "_type", array("first", "second").cast("array<double>").alias(RULE_COLUMN)
        )
        return df.join(lookup_df, col("reading_type") == col("_type"), "left").drop(
            "_type"
        )
    reading_types = lit(list(rules)).cast("array<string>")
    params = lit([[float(param) for param in rule] for rule in rules.values()]).cast(
        "array<array<double>>"
    )
    return df.withColumn(
        RULE_COLUMN,
        try_element_at(map_from_arrays(reading_types, params), col("reading_type")),
    )


def apply_calibration(value: Column) -> Column:
    """Convert the value to physical units using the row's calibration rule, or leave it unchanged if there is none."""
    multiplier, offset = get_rule_params()
    # Default to -0.0, the only offset that preserves every double, including signed zeros.
    return value * coalesce(multiplier, lit(1.0)) + coalesce(offset, lit(-0.0))


def is_out_of_range(value: Column) -> Column:
    """Check whether the value is strictly outside the row's valid range. Never returns null."""
    low, high = get_rule_params()
    # Spark orders NaN above every number, so use "less than" for both bounds to avoid flagging it.
    return coalesce((value < low) | (-value < -high), lit(False))


def get_rule_params() -> tuple[Column, Column]:
    """Return the row's rule parameters: (multiplier, offset) or (lower bound, upper bound)."""
    return col(RULE_COLUMN)[0], col(RULE_COLUMN)[1]
