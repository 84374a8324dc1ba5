"""Audit metrics and row count reconciliation for the transform stage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, first, inline, lit, struct, when

from tilth.functions.numbers import percent
from tilth.functions.time_text import try_parse_timestamp
from tilth.operators.calibration import calibrate, flag_anomalies
from tilth.operators.cleaning import is_complete, nan_as_null
from tilth.operators.outliers import capped_value, is_outlier
from tilth.operators.partitioning import apply_per_series
from tilth.operators.quality import missing_value_rate
from tilth.plans.transform import Batch, parsed_readings, score
from tilth.schema import AUDIT_SCHEMA
from tilth.settings import Rules

_OUTCOME_METRICS = ("cleaned_rows", "unparsable_dropped", "final_rows", "anomalies")
METRICS = (
    "input_rows",
    "duplicates_removed",
    "incomplete_dropped",
    *_OUTCOME_METRICS,
    "outliers",
)


def cleaning_audit(raw: DataFrame, rules: Rules) -> DataFrame:
    """Reconcile a batch's rows as one ``row_count`` per ``metric``. Capped outliers are counted per reading type."""
    return audit_prepared_batch(Batch(raw, rules))


def audit_prepared_batch(batch: Batch) -> DataFrame:
    """Compute :func:`cleaning_audit` for a batch already being prepared, using one extra narrow scan."""
    row_count = col("count")
    cleaned_count = col("cleaned_rows")
    final_count = col("final_rows")
    outcomes_df = _aggregate_outcomes(batch.cleaned, batch.rules)
    contribution_dfs = [
        _metric_contributions(
            batch.raw.groupBy().count(),
            input_rows=row_count,
            duplicates_removed=row_count,
            **dict.fromkeys(_OUTCOME_METRICS, 0),
        ),
        _metric_contributions(
            batch.distinct.groupBy().count(),
            duplicates_removed=-row_count,
            incomplete_dropped=row_count,
        ),
        _metric_contributions(
            outcomes_df,
            incomplete_dropped=-cleaned_count,
            **dict(
                zip(
                    _OUTCOME_METRICS,
                    (
                        cleaned_count,
                        cleaned_count - final_count,
                        final_count,
                        col("anomalies"),
                    ),
                )
            ),
            outliers=col("outlier_rows"),
        ),
    ]
    is_per_type = col("metric") == "outliers"
    return (
        reduce(DataFrame.union, contribution_dfs)
        .groupBy("metric", when(is_per_type, col("reading_type")).alias("reading_type"))
        .agg(F.sum("row_count").alias("row_count"))
        .where(~is_per_type | (col("row_count") > 0))
    )


def rejected_rows(raw: DataFrame, rules: Rules) -> DataFrame:
    """Return the dropped rows counted by :func:`cleaning_audit`, one per distinct reading and ``reason``.

    ``row_count`` is the number of rows dropped for that reason: ``duplicate``, ``incomplete`` or ``unparsable``.
    """
    parsed_ts = try_parse_timestamp(col("timestamp"), rules.timestamp_formats)
    rejection_reason = when(~is_complete(), "incomplete").when(
        parsed_ts.isNull(), "unparsable"
    )
    rejections = array(
        struct(
            lit("duplicate").alias("reason"), (col("_copies") - 1).alias("row_count")
        ),
        struct(
            rejection_reason.alias("reason"), lit(1).cast("long").alias("row_count")
        ),
    )
    return (
        apply_per_series(
            nan_as_null(raw),
            lambda df: df.groupBy(raw.columns).agg(F.count("*").alias("_copies")),
        )
        .select(*raw.columns, inline(rejections))
        .where(col("reason").isNotNull() & (col("row_count") > 0))
    )


def quality_by_batch(raw: DataFrame, batch_column: str, rules: Rules) -> DataFrame:
    """Compute missing value rates, outlier statistics and anomaly rates per batch and reading type.

    All batches are processed in the same pass, but each is cleaned using its own statistics.
    """
    join_keys = [batch_column, "reading_type"]
    scored_df = score(parsed_readings(raw, rules), by=[batch_column])
    outcomes_df = _aggregate_outcomes(
        scored_df.withColumn("value", capped_value(rules.sigmas, rules.low_tail)),
        rules,
        [batch_column],
    )
    return (
        missing_value_rate(raw, batch_column)
        .join(outcomes_df, join_keys, "left")
        .select(
            *join_keys,
            col("total_rows").alias("raw_rows"),
            col("missing_pct").alias("raw_missing_pct"),
            "type_mean",
            "type_std",
            "outlier_rows",
            "final_rows",
            percent(col("anomalies"), col("final_rows")).alias("anomaly_pct"),
        )
        .fillna(0, ["outlier_rows", "final_rows"])
    )


def _metric_contributions(counts_df: DataFrame, **metrics: Column | int) -> DataFrame:
    """Unpivot each row of ``counts_df`` into its contribution to each metric."""
    metric_structs = [
        struct(lit(name).alias("metric"), lit(count).alias("row_count"))
        for name, count in metrics.items()
    ]
    return counts_df.select("*", inline(array(*metric_structs))).to(AUDIT_SCHEMA)


def _aggregate_outcomes(
    capped_df: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    has_valid_ts = col("timestamp_dt").isNotNull()
    return (
        capped_df.transform(calibrate, rules.calibration)
        .transform(flag_anomalies, rules.ranges)
        .groupBy(*by, "reading_type")
        .agg(
            first("type_mean").alias("type_mean"),
            first("type_std").alias("type_std"),
            F.count("*").alias("cleaned_rows"),
            count_if(is_outlier(rules.sigmas)).alias("outlier_rows"),
            count_if(has_valid_ts).alias("final_rows"),
            count_if(has_valid_ts & col("anomalous_reading")).alias("anomalies"),
        )
    )
