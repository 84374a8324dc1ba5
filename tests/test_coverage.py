"""Tests for gaps, completeness, anomaly episodes and the quality report against hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import rows_of
from tests.samples import make_dataframe, reading, utc
from tilth import Rules, assess, prepare
from tilth.operators import gaps
from tilth.operators.deliveries import name_variants
from tilth.operators.episodes import anomaly_episodes
from tilth.operators.health import reporting_cadence
from tilth.operators.hourly import fill_hourly_gaps
from tilth.operators.localize import filter_usable_readings


@pytest.fixture
def three_sensors(spark):
    times = {
        "s1": ["00:20", "00:40", "03:10"],
        "s2": ["00:00", "01:00", "02:00"],
        "s3": ["00:00"],
    }
    return make_dataframe(
        spark,
        [
            reading(f"2024-01-01 {time}:00", sensor_id=sensor)
            for sensor in times
            for time in times[sensor]
        ],
    )


@pytest.mark.parametrize(
    ("zone", "hours"), [("Asia/Kolkata", (4, 3, 1)), ("UTC", (4, 2, 2))]
)
def test_gaps_use_local_hour_boundaries(three_sensors, zone, hours):
    assert gaps.time_gaps(filter_usable_readings(three_sensors), zone).collect() == [
        ("s1", "temperature", *hours)
    ]


def test_outage_ends_at_next_observed_hour(three_sensors):
    outages = gaps.outage_intervals(
        filter_usable_readings(three_sensors), "Asia/Kolkata"
    )
    assert list(rows_of(outages)) == [
        ("s1", "temperature", utc(2024, 1, 1, 1, 30), utc(2024, 1, 1, 2, 30), 1)
    ]


def test_gaps_handle_extreme_timestamp_range(spark):
    readings = filter_usable_readings(
        make_dataframe(spark, [reading("0001-01-02"), reading("9999-12-30")])
    )
    hours = (date(9999, 12, 30) - date(1, 1, 2)).days * 24 + 1
    assert gaps.time_gaps(readings, "UTC").collect() == [
        ("s1", "temperature", hours, 2, hours - 2)
    ]


@pytest.mark.parametrize(
    ("first", "last", "hours"),
    [("03-09", "03-11", [12, 23, 14]), ("11-02", "11-04", [11, 25, 13])],
)
def test_expected_hours_account_for_dst_on_date_without_readings(
    spark, first, last, hours
):
    readings = filter_usable_readings(
        make_dataframe(
            spark, [reading(f"2024-{day} 17:00:00") for day in (first, last)]
        )
    )
    days = (
        gaps.daily_completeness(readings, "America/New_York").orderBy("date").collect()
    )
    assert [day.expected_hours for day in days] == hours
    counts = [
        (day.expected_series, day.silent_series, day.actual_hours) for day in days
    ]
    assert counts == [(1, 0, 1), (1, 1, 0), (1, 0, 1)]


def test_interpolates_gaps_of_at_most_six_hours(spark):
    rows = [reading(f"2024-01-01 {hour:02}:00:00", hour * 2.0) for hour in (0, 7, 15)]
    readings = filter_usable_readings(make_dataframe(spark, rows))
    hourly_rows = fill_hourly_gaps(readings, "UTC").orderBy("hour_start").collect()
    assert [row.value for row in hourly_rows] == [0, 2, 4, 6, 8, 10, 12, 14, 30]
    assert [row.filled for row in hourly_rows] == [False] + [True] * 6 + [False, False]


@pytest.mark.parametrize("chunk_seconds", [1, 7200, 10**9])
def test_episode_spans_gaps_and_chunks_until_anomaly_free_timestamp(
    spark, chunk_seconds
):
    values = [
        (0, 70.0),
        (1, 71.0),
        (1, 20.0),
        (9, -30.0),
        (10, 20.0),
        (11, 20.0),
        (12, 80.0),
        (13, 20.0),
    ]
    readings = prepare(
        make_dataframe(
            spark,
            [reading(f"2024-01-01 {hour:02}:00:00", value) for hour, value in values],
        ),
        Rules(),
    )
    assert sorted(
        row[2:] for row in rows_of(anomaly_episodes(readings, chunk_seconds))
    ) == [
        (utc(2024, 1, 1, 0), utc(2024, 1, 1, 9), 3, -30.0, 71.0),
        (utc(2024, 1, 1, 12), utc(2024, 1, 1, 12), 1, 80.0, 80.0),
    ]


def test_report_sections(three_sensors):
    report = assess(
        prepare(three_sensors, Rules()), Rules(ranges={"temperature": (21, 30)})
    )
    assert report.overview().collect() == [(7, 3, ["temperature"])]
    assert report.type_issues().isEmpty()
    assert report.range_issues().collect() == [("temperature", "min", 20.0, 21.0)]
    assert report.time_gaps().collect() == [("s1", "temperature", 4, 3, 1)]
    assert sorted(report.time_coverage().collect()) == [
        (
            "s1",
            "2024-01-01T05:50:00+05:30",
            "2024-01-01T08:40:00+05:30",
            pytest.approx(17 / 6),
        ),
        ("s2", "2024-01-01T05:30:00+05:30", "2024-01-01T07:30:00+05:30", 2.0),
        ("s3", "2024-01-01T05:30:00+05:30", "2024-01-01T05:30:00+05:30", 0.0),
    ]


def test_report_flags_invalid_column_types_without_failing(three_sensors):
    invalid_readings = prepare(three_sensors, Rules()).withColumns(
        {"timestamp": lit("noon"), "value": lit("warm")}
    )
    issues = (
        assess(invalid_readings, Rules())
        .findings()
        .where(col("section") == "types")
        .select("metric", "detail")
    )
    assert dict(issues.collect()) == {
        "timestamp": "Invalid timestamp format",
        "value": "Value column is not numeric",
    }


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/New_York"])
def test_report_accepts_localized_min_and_max_timestamps(spark, zone):
    rules = Rules(zone=zone)
    prepared = prepare(
        make_dataframe(spark, [reading("9999-12-31 23:59:59"), reading("0001-01-01")]),
        rules,
    )
    assert assess(prepared, rules).type_issues().isEmpty()


def test_reporting_cadence_is_inferred_per_series(spark):
    jitter = [0, 20, -15, 40, 5]
    missing_steps = {4, 11, 12}
    offset_seconds = {
        "quarterly": [
            900 * step + jitter[step % 5]
            for step in range(20)
            if step not in missing_steps
        ]
        * 2,
        "six-hourly": [21600 * step for step in (0, 1, 2, 3, 9)],
        "odd": [0, 420, 840],
        "once": [0],
    }
    start = utc(2024, 1, 1, 21, 10)
    rows = [
        reading(f"{start + timedelta(seconds=offset)}", sensor_id=sensor)
        for sensor in offset_seconds
        for offset in offset_seconds[sensor]
    ]
    cadence = reporting_cadence(
        filter_usable_readings(make_dataframe(spark, rows))
    ).drop("reading_type")
    assert sorted(cadence.collect()) == [
        ("odd", 420, 3, 0),
        ("quarterly", 900, 17, 3),
        ("six-hourly", 21600, 5, 5),
    ]


def test_names_padded_with_unicode_whitespace_are_variants(spark):
    padded_names = ["s1\u00a0", "\u3000S1"]
    variants = name_variants(
        make_dataframe(
            spark, [reading(sensor_id=name) for name in ["s1", "s1", *padded_names]]
        )
    )
    assert dict(variants.select("name", "usual_name").collect()) == dict.fromkeys(
        padded_names, "s1"
    )
