"""Tests for parsing device timestamps and deriving local dates and hours."""

from __future__ import annotations

from datetime import date, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, nullif, timestamp_seconds

from tests import brute_force
from tests.compare import rows_of
from tests.samples import UNPARSABLE_TIMES, make_dataframe, reading, utc
from tilth.functions.clock import hour_number, hour_of_day, hour_start
from tilth.functions.time_text import (
    is_valid_timestamp,
    extract_utc_offset,
    format_local_timestamp,
    try_parse_timestamp,
)
from tilth.operators.localize import (
    count_unparsable,
    localize,
    parse_timestamps,
    with_calendar,
)

ZONES = [
    "Asia/Kolkata",
    "Asia/Kathmandu",
    "America/New_York",
    "America/St_Johns",
    "Pacific/Kiritimati",
    "UTC",
]

timestamp_like_text = st.from_regex(
    r"(19|20)[0-9]{2}-[01][0-3]-[0-3][0189]"
    r"([ Tt][012][034]:[056][09]:[056][09](\.[0-9]{0,10})?(Z|[+-][01][589]:?[036]0)?)?",
    fullmatch=True,
)


@pytest.mark.parametrize(
    ("text", "zone", "local"),
    [
        ("2024-01-01T18:29:59.999", "Asia/Kolkata", "2024-01-01T23:59:59+0530"),
        ("2024-01-01 18:30:00", "Asia/Kolkata", "2024-01-02T00:00:00+0530"),
        ("2023-12-31 20:00:00", "Asia/Kolkata", "2024-01-01T01:30:00+0530"),
        ("2024-01-02T00:00:00+0530", "Asia/Kolkata", "2024-01-02T00:00:00+0530"),
        ("2024-02-29", "Asia/Kolkata", "2024-02-29T05:30:00+0530"),
        ("2024-01-01T00:00:00.999999999-00:30", "UTC", "2024-01-01T00:30:00+0000"),
        ("2024-01-01T00:00:00+18:00", "UTC", "2023-12-31T06:00:00+0000"),
        ("1969-12-31 23:59:59.9Z", "UTC", "1969-12-31T23:59:59+0000"),
        ("2024-11-03 05:30:00", "America/New_York", "2024-11-03T01:30:00-0400"),
        ("2024-11-03 06:30:00", "America/New_York", "2024-11-03T01:30:00-0500"),
        ("2024-01-01 00:00:00", "America/St_Johns", "2023-12-31T20:30:00-0330"),
    ],
)
def test_local_timestamp_and_calendar_columns(spark, text, zone, local):
    localized_df = with_calendar(
        localize(parse_timestamps(make_dataframe(spark, [reading(text)])), zone)
    )
    day = date.fromisoformat(local[:10])
    expected = (local, day, day.year, day.month, day.day)
    assert localized_df.select(
        "timestamp", "date", "year", "month", "day"
    ).collect() == [expected]


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/St_Johns"])
def test_localize_is_idempotent_under_local_mean_time(spark, zone):
    localized_df = localize(
        parse_timestamps(
            make_dataframe(spark, map(reading, ["1900-01-01", "1850-06-30 18:06:45"]))
        ),
        zone,
    )
    assert rows_of(localize(parse_timestamps(localized_df), zone)) == rows_of(
        localized_df
    )


def test_unparsable_rows_are_dropped_and_counted(spark):
    readings = make_dataframe(
        spark, map(reading, [*UNPARSABLE_TIMES, None, "2024-01-01"])
    )
    assert parse_timestamps(readings).select("timestamp").collect() == [("2024-01-01",)]
    assert count_unparsable(readings) == len(UNPARSABLE_TIMES) + 1


@pytest.mark.parametrize("text", ["junk", None])
def test_strict_parsing_raises_on_unparsable_timestamp(spark, text):
    assert (
        parse_timestamps(make_dataframe(spark, [reading()]), strict=True).count() == 1
    )
    with pytest.raises(Exception, match="Unparsable timestamp"):
        parse_timestamps(
            make_dataframe(spark, [reading(), reading(text)]), strict=True
        ).count()


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(timestamp_like_text, min_size=40, max_size=80))
def test_parsing_matches_python_reference(spark, timestamp_strings):
    timestamp_col = col("timestamp")
    parsed_df = make_dataframe(spark, map(reading, timestamp_strings)).select(
        timestamp_col,
        is_valid_timestamp(timestamp_col),
        try_parse_timestamp(timestamp_col),
    )
    for original, is_valid, instant in rows_of(parsed_df):
        assert instant == brute_force.parse_time(original)
        assert is_valid == (instant is not None)


@pytest.mark.parametrize("zone", ZONES)
def test_local_time_matches_zoneinfo_across_dst_transitions(spark, zone):
    starts = (utc(2024, 3, 9), utc(2024, 11, 2))
    instants = [
        start + timedelta(minutes=17 * step, seconds=step)
        for start in starts
        for step in range(200)
    ]
    localized_df = localize(
        parse_timestamps(
            make_dataframe(
                spark, [reading(instant.isoformat()) for instant in instants]
            )
        ),
        zone,
    )
    timestamp_col = col("timestamp_dt")
    result = localized_df.select(
        timestamp_col,
        try_parse_timestamp(col("timestamp")),
        "timestamp",
        "date",
        hour_of_day(timestamp_col, zone),
        hour_start(hour_number(timestamp_col, zone), zone),
    )
    expected = set()
    for instant in instants:
        local = instant.astimezone(ZoneInfo(zone))
        start_of_hour = instant - timedelta(minutes=local.minute, seconds=local.second)
        expected.add(
            (
                instant,
                instant,
                f"{local:%Y-%m-%dT%H:%M:%S%z}",
                local.date(),
                local.hour,
                start_of_hour,
            )
        )
    assert set(rows_of(result)) == expected


def test_extract_utc_offset_does_not_format_timestamp_for_null_check(spark, capsys):
    timestamp_col = timestamp_seconds(nullif(col("id"), lit(1)))
    offsets = spark.range(2).select(
        extract_utc_offset(
            format_local_timestamp(timestamp_col, "America/St_Johns")
        ).alias("offset")
    )
    offsets.explain()
    assert "isnull(concat" not in capsys.readouterr().out
    assert offsets.collect() == [(-12_600,), (None,)]
