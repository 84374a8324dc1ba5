"""Assessment stage: profile a transformed batch in a single pass and build a data quality report.

Findings are informational and never fail a run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct, when

from tilth.operators import quality
from tilth.schema import FINDING_SCHEMA, SERIES_KEYS
from tilth.settings import Rules
from tilth.storage.scratch import stage

_TOTALS = ("total_records", "unique_sensors")
_GAP_METRICS = ("expected_hours", "actual_hours", "missing_hours")


@dataclass(frozen=True)
class QualityReport:
    """Data quality report for one batch. Sections are DataFrames because most grow with the number of sensors."""

    profile: DataFrame
    rules: Rules
    run_time: datetime

    def overview(self) -> DataFrame:
        """Return the row count, sensor count and reading types."""
        return quality.overview(self.profile)

    def type_issues(self) -> DataFrame:
        """Return the columns with unparsable timestamps or non-numeric measurements."""
        return quality.type_issues(self.profile)

    def range_issues(self) -> DataFrame:
        """Return the reading types whose minimum or maximum is outside the configured range."""
        return quality.range_issues(self.profile, self.rules.ranges)

    def time_gaps(self) -> DataFrame:
        """Return the series with missing hours."""
        return self.profile.where(col("missing_hours") > 0).select(
            *SERIES_KEYS, *_GAP_METRICS
        )

    def type_shares(self) -> DataFrame:
        """Return the percentages of missing and anomalous values per reading type."""
        return quality.type_shares(self.profile).withColumnRenamed(
            "missing_pct", "missing_values_pct"
        )

    def time_coverage(self) -> DataFrame:
        """Return the time range covered by each sensor."""
        return quality.time_coverage(self.profile, self.rules.zone)

    def findings(self) -> DataFrame:
        """Union all sections into a DataFrame with one row per section, subject and metric."""
        violation_type = when(col("side") == "min", "min_below").otherwise("max_above")
        range_issues_df = self.range_issues().withColumns(
            {"metric": violation_type, "value": col("actual")}
        )
        type_issues_df = self.type_issues().withColumnsRenamed(
            {"column_name": "metric", "issue": "detail"}
        )
        return _union_findings(
            overview=_unpivot_metrics(self.overview(), numbers=_TOTALS),
            types=type_issues_df,
            ranges=range_issues_df,
            gaps=_unpivot_metrics(self.time_gaps(), numbers=_GAP_METRICS),
            profile=_unpivot_metrics(
                self.type_shares(), numbers=["missing_values_pct", "anomaly_pct"]
            ),
            coverage=_unpivot_metrics(
                self.time_coverage(),
                ["duration_hours"],
                texts=["start_time", "end_time"],
            ),
        )

    def full(self) -> DataFrame:
        """Return :meth:`findings` plus a ``run`` section with the run time and the batch's reading types."""
        run_time_df = self.profile.sparkSession.range(1).withColumn(
            "run_time", lit(self.run_time.isoformat())
        )
        run_metrics_df = _unpivot_metrics(run_time_df, texts=["run_time"])
        reading_types_df = _unpivot_metrics(
            self.profile.select("reading_type").distinct(), texts=["reading_type"]
        )
        return (
            self.findings()
            .union(_union_findings(run=run_metrics_df))
            .union(_union_findings(run=reading_types_df))
        )

    def headline_metrics(self) -> DataFrame:
        """Return totals, then per-type missing and anomaly percentages, as ``rank``, ``metric`` and ``value``."""
        totals_df = self.overview().unpivot(
            lit(0).alias("rank"), _TOTALS, "metric", "value"
        )
        rates_df = self.type_shares().unpivot(
            "reading_type", ["missing_values_pct", "anomaly_pct"], "share", "value"
        )
        return totals_df.unionByName(
            rates_df.select(
                when(col("share") == "missing_values_pct", 1)
                .otherwise(2)
                .alias("rank"),
                concat_ws("_", "share", "reading_type").alias("metric"),
                "value",
            )
        )


def assess(
    readings_df: DataFrame, rules: Rules, run_time: datetime | None = None
) -> QualityReport:
    """Profile a prepared or transformed batch."""
    profile_df = stage(quality.series_profile(readings_df, rules.zone), "profile")
    return QualityReport(profile_df, rules, run_time or datetime.now(timezone.utc))


def _unpivot_metrics(
    section_df: DataFrame, numbers: Sequence[str] = (), texts: Sequence[str] = ()
) -> DataFrame:
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            (col(name) if name in numbers else lit(None)).cast("double").alias("value"),
            (col(name) if name in texts else lit(None)).cast("string").alias("detail"),
        )
        for name in (*numbers, *texts)
    ]
    return section_df.select("*", inline(array(*metric_structs)))


def _union_findings(**sections: DataFrame) -> DataFrame:
    section_dfs = [
        df.withColumn("section", lit(name)).to(FINDING_SCHEMA)
        for name, df in sections.items()
    ]
    return reduce(DataFrame.union, section_dfs)
