"""Compare every query expressible in SQL with its DuckDB reference result on the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, run_sql
from tilth.operators.lookup import BROADCAST_BYTES_CONF
from tilth.operators.partitioning import SKEW_THRESHOLD_CONF
from tilth.queries import (
    averages,
    averages_sql,
    cleaning,
    cleaning_sql,
    coverage,
    coverage_sql,
    deliveries,
    deliveries_sql,
    enrichment,
    enrichment_sql,
    quality,
    quality_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
    uploads,
    uploads_sql,
)
from tilth.queries.catalog import get_all_queries

REFERENCE_SQL = {
    runs.incremental_run: runs_sql.PUBLISHED_MONTHLY_BATCHES,
    runs.full_rebuild: runs_sql.PUBLISHED_IN_NEW_YORK,
    runs.withdraw_batch: runs_sql.PUBLISHED_WITHOUT_NOVEMBER,
    uploads.ledger_audit: uploads_sql.LEDGER_AUDIT,
    deliveries.ingest_summary: deliveries_sql.FILE_SUMMARY,
    deliveries.null_profile: deliveries_sql.NULL_PROFILE,
    deliveries.value_profile: deliveries_sql.VALUE_PROFILE,
    deliveries.resent_files: deliveries_sql.RESENT_FILES,
    deliveries.conflicting_readings: deliveries_sql.CONFLICTING_READINGS,
    deliveries.name_variants: deliveries_sql.NAME_VARIANTS,
    deliveries.clock_faults: deliveries_sql.CLOCK_FAULTS,
    deliveries.late_arrivals: deliveries_sql.LATE_ARRIVALS,
    cleaning.deduplicate: cleaning_sql.DISTINCT_READINGS,
    cleaning.impute_battery: cleaning_sql.IMPUTED_BATTERY,
    cleaning.drop_incomplete: cleaning_sql.COMPLETE_READINGS,
    cleaning.zscore_outliers: cleaning_sql.OUTLIERS,
    cleaning.cap_outliers: cleaning_sql.CAPPED_VALUES,
    cleaning.clean_readings: cleaning_sql.CLEAN_READINGS,
    cleaning.cleaning_audit: cleaning_sql.CLEANING_AUDIT,
    cleaning.rejected_rows: cleaning_sql.REJECTED_ROWS,
    enrichment.normalize_timestamps: enrichment_sql.NORMALIZED_TIMESTAMPS,
    enrichment.calendar_columns: enrichment_sql.CALENDAR_COLUMNS,
    enrichment.calibrate: enrichment_sql.CALIBRATED_VALUES,
    enrichment.flag_anomalies: enrichment_sql.ANOMALY_FLAGS,
    enrichment.transform_readings: enrichment_sql.TRANSFORMED_READINGS,
    averages.daily_average: averages_sql.DAILY_AVERAGE,
    averages.rolling_average: averages_sql.ROLLING_AVERAGE,
    averages.calendar_rolling_average: averages_sql.CALENDAR_ROLLING_AVERAGE,
    averages.hourly_conditions: averages_sql.HOURLY_CONDITIONS,
    averages.fill_hourly_gaps: averages_sql.FILLED_HOURS,
    averages.monthly_summary: averages_sql.MONTHLY_SUMMARY,
    coverage.hourly_counts: coverage_sql.HOURLY_COUNTS,
    coverage.hourly_spine: coverage_sql.HOURLY_SPINE,
    coverage.hourly_presence: coverage_sql.HOURLY_PRESENCE,
    coverage.time_gaps: coverage_sql.TIME_GAPS,
    coverage.outage_intervals: coverage_sql.OUTAGE_INTERVALS,
    coverage.daily_completeness: coverage_sql.DAILY_COMPLETENESS,
    coverage.reporting_cadence: coverage_sql.REPORTING_CADENCE,
    coverage.time_coverage: coverage_sql.TIME_COVERAGE,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.write_report_csv: quality_sql.HEADLINE_METRICS,
    quality.range_issues: quality_sql.RANGE_ISSUES,
    quality.missing_pct: quality_sql.MISSING_SHARE,
    quality.anomaly_pct: quality_sql.ANOMALY_SHARE,
    quality.dataset_overview: quality_sql.DATASET_OVERVIEW,
    quality.quality_by_batch: quality_sql.QUALITY_BY_BATCH,
    quality.sensor_health: quality_sql.SENSOR_HEALTH,
    quality.anomaly_episodes: quality_sql.ANOMALY_EPISODES,
    tables.write_partitioned: tables_sql.DATE_DIGEST,
    tables.read_date_range: tables_sql.DATE_RANGE,
    tables.daily_summary: tables_sql.DAILY_SUMMARY,
    tables.sensor_summary: tables_sql.SENSOR_SUMMARY,
    tables.upsert_daily_summary: tables_sql.DAILY_SUMMARY_OF_MONTHLY_BATCHES,
    tables.upsert_sensor_summary: tables_sql.SENSOR_SUMMARY_OF_MONTHLY_BATCHES,
    tables.recalibrate_history: tables_sql.RECALIBRATION_CHANGES,
    tables.expire_history: tables_sql.HOURLY_HISTORY,
    tables.replace_sensor_days: tables_sql.REPLACED_SENSOR_DAYS,
    streams.stream_ingest: streams_sql.RAW_TABLE,
    streams.stream_deduplicate: cleaning_sql.DISTINCT_READINGS,
    streams.stream_publish: runs_sql.PUBLISHED_MONTHLY_BATCHES,
    streams.stream_anomaly_alerts: streams_sql.ANOMALY_ALERTS,
    streams.stream_silence_alerts: streams_sql.SILENCE_ALERTS,
    streams.stream_hourly_summary: streams_sql.HOURLY_SUMMARY,
    streams.stream_rolling_average: streams_sql.UNCAPPED_ROLLING_AVERAGE,
    streams.stream_time_gaps: coverage_sql.TIME_GAPS,
    streams.stream_sensor_status: streams_sql.SENSOR_STATUS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(spark, archive, query):
    expected = run_sql(REFERENCE_SQL[query], archive)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, archive), expected)


@pytest.mark.parametrize(
    "query",
    [
        enrichment.transform_readings,
        deliveries.conflicting_readings,
        coverage.hourly_counts,
        quality.dataset_overview,
        quality.quality_by_batch,
        runs.incremental_run,
    ],
)
def test_large_and_skewed_data_code_paths_match_sql(
    spark, odd_archive, set_conf, query
):
    set_conf(BROADCAST_BYTES_CONF, 600)
    set_conf(SKEW_THRESHOLD_CONF, 10)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(
        query(spark, odd_archive), run_sql(REFERENCE_SQL[query], odd_archive)
    )


@pytest.mark.parametrize(
    "query", [averages.daily_average, averages.rolling_average, coverage.time_gaps]
)
def test_row_order_matches_sql(spark, odd_archive, query):
    expected = run_sql(REFERENCE_SQL[query], odd_archive).select([0, 1, 2])
    assert (
        query(spark, odd_archive).toArrow().select([0, 1, 2]).to_pylist()
        == expected.to_pylist()
    )


@pytest.mark.parametrize("query", get_all_queries().values())
def test_empty_input_returns_no_rows_except_totals(spark, empty_archive, query):
    result_df = query(spark, empty_archive)
    if query in REFERENCE_SQL:
        assert_same_rows(result_df, run_sql(REFERENCE_SQL[query], empty_archive))
    else:
        expected_totals = {
            uploads.ingest_metrics: [(0, 0, 0, 0)],
            runs.scheduled_runs: [(1, "no_data", 0, 0, 0, 0, 0)],
        }
        assert result_df.collect() == expected_totals.get(query, [])
