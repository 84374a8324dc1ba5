"""Transform stage: clean and enrich a batch of raw readings for publishing.

Step order affects the result. Deduplication runs first, so each reading counts once in every statistic. The battery
median is computed before incomplete rows are dropped, and the outlier statistics before rows with unparsable
timestamps are dropped.

The deduplicated batch is staged, so these functions trigger Spark jobs eagerly, and the statistics and all later
steps are narrow scans. The raw batch is read more than once; stage it first unless it is a plain scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds, when

from tilth.concurrency import run_concurrently
from tilth.functions.time_text import try_parse_timestamp, raise_parse_error
from tilth.operators.averages import attach_means
from tilth.operators.calibration import calibrate, flag_anomalies
from tilth.operators.cleaning import (
    battery_median,
    deduplicate,
    drop_incomplete,
    fill_battery,
    is_complete,
)
from tilth.operators.localize import localize
from tilth.operators.outliers import (
    SCORE_COLUMNS,
    capped_value,
    build_statistics_lookup,
    type_statistics,
    with_z_scores,
)
from tilth.operators.partitioning import apply_per_series
from tilth.schema import TRANSFORMED_SCHEMA
from tilth.settings import Rules
from tilth.storage.scratch import stage


def distinct_readings(raw: DataFrame) -> DataFrame:
    """Deduplicate the batch and stage the result."""
    return stage(_deduplicate_per_series(raw), "distinct")


def parsed_readings(raw: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate the batch, add ``timestamp_dt`` (null if unparsable) and stage the result.

    Successfully parsed strings are no longer needed, and blanking them removes the widest column from later scans.
    Timestamps are staged as epoch seconds because Spark's default Parquet timestamp type is wider and is decoded one
    value at a time.
    """
    parsed_ts = try_parse_timestamp(col("timestamp"), rules.timestamp_formats)
    parsed_df = _deduplicate_per_series(raw).withColumn("timestamp_dt", parsed_ts)
    unparsed_text = when(col("timestamp_dt").isNull(), col("timestamp")).otherwise("")
    staged_df = stage(
        parsed_df.withColumns(
            {"timestamp": unparsed_text, "timestamp_dt": unix_seconds("timestamp_dt")}
        ),
        "parsed",
    )
    return staged_df.withColumn("timestamp_dt", timestamp_seconds("timestamp_dt"))


def score(deduped_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop incomplete rows and add z-scores, treating each ``by`` group as a separate batch."""
    complete_df = drop_incomplete(deduped_df)
    return with_z_scores(
        complete_df, build_statistics_lookup(type_statistics(complete_df, by), by)
    )


def clean(raw: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate, impute missing battery levels, drop incomplete rows and cap outliers."""
    return _clean(distinct_readings(raw), rules).select(raw.columns)


class Batch:
    """A batch of raw readings and its intermediate transform results, exposed for auditing.

    Attributes:
        raw: The unmodified input readings.
        distinct: The deduplicated readings from :func:`parsed_readings`.
        cleaned: The complete rows of ``distinct``, with imputed battery levels, capped outliers and z-scores.
    """

    def __init__(self, raw: DataFrame, rules: Rules) -> None:
        self.raw, self.rules = raw, rules
        self.distinct = parsed_readings(raw, rules)
        self.cleaned = _clean(self.distinct, rules)

    def prepared(self) -> DataFrame:
        """Return the cleaned readings with valid timestamps, localized, calibrated and flagged for anomalies."""
        has_valid_ts = col("timestamp_dt").isNotNull()
        if self.rules.strict_timestamps:
            has_valid_ts = when(has_valid_ts | ~is_complete(), True).otherwise(
                raise_parse_error(col("timestamp"))
            )
        return (
            self.cleaned.drop(*SCORE_COLUMNS)
            .where(has_valid_ts)
            .transform(localize, self.rules.zone)
            .transform(calibrate, self.rules.calibration)
            .transform(flag_anomalies, self.rules.ranges)
        )


def prepare(raw: DataFrame, rules: Rules) -> DataFrame:
    """Clean, localize and calibrate readings, then flag anomalies. Later batches never change these results."""
    return Batch(raw, rules).prepared()


def transform(raw: DataFrame, rules: Rules) -> DataFrame:
    """Run :func:`prepare` on the batch and add daily and rolling means per series. Extra columns come last."""
    extra_columns = [
        name for name in raw.columns if name not in TRANSFORMED_SCHEMA.names
    ]
    return attach_means(prepare(raw, rules)).select(
        *TRANSFORMED_SCHEMA.names, *extra_columns
    )


def _deduplicate_per_series(raw: DataFrame) -> DataFrame:
    return apply_per_series(raw, deduplicate, finer=["timestamp"])


def _clean(deduped_df: DataFrame, rules: Rules) -> DataFrame:
    scored_df, median = run_concurrently(
        deduped_df.sparkSession,
        lambda: score(deduped_df),
        lambda: battery_median(deduped_df),
    )
    return (
        fill_battery(scored_df, median)
        .withColumn("value", capped_value(rules.sigmas, rules.low_tail))
        .drop("imputed")
    )
