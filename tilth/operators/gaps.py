"""Gap detection and completeness of each series by local clock hour.

A series is expected to report in every hour from its first reading to its last. One wrong year in a timestamp
makes that span huge, so only the operators that list individual hours materialize it.
Observed hours are packed into 64-hour bitmask blocks to reduce shuffle size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from tilth.functions.clock import hour_number, hour_start, local_date, local_midnight
from tilth.functions.numbers import percent
from tilth.schema import SERIES_KEYS, SERIES_DAY_KEYS

_BLOCK_BITS = 6
_BLOCK_HOURS = 1 << _BLOCK_BITS


def hour_blocks(readings: DataFrame, zone: str, *aggregates: Column) -> DataFrame:
    """Return one row per series and 64-hour block that has a reading, with any additional ``aggregates``.

    This is a single aggregation with a fixed-size result, so it also works on a streaming DataFrame.
    """
    return (
        readings.withColumn("hour", hour_number(col("timestamp_dt"), zone))
        .groupBy(*SERIES_KEYS, shiftright("hour", _BLOCK_BITS).alias("block"))
        .agg(*_observed_hour_aggregates(), *aggregates)
    )


def hour_coverage(blocks: DataFrame, *aggregates: Column) -> DataFrame:
    """Count expected, actual and missing hours per series in :func:`hour_blocks`, with additional ``aggregates``."""
    expected = F.max("last_hour") - F.min("first_hour") + 1
    actual = F.sum(bit_count("hour_bits"))
    return blocks.groupBy(*SERIES_KEYS).agg(
        expected.alias("expected_hours"),
        actual.alias("actual_hours"),
        (expected - actual).alias("missing_hours"),
        *aggregates,
    )


def series_with_gaps(blocks: DataFrame) -> DataFrame:
    """Return the rows of :func:`hour_coverage` with at least one missing hour."""
    return hour_coverage(blocks).where(col("missing_hours") > 0)


def time_gaps(readings: DataFrame, zone: str) -> DataFrame:
    """Return the series with gaps, ordered by ``missing_hours`` descending."""
    return series_with_gaps(hour_blocks(readings, zone)).orderBy(
        desc("missing_hours"), *SERIES_KEYS
    )


def hourly_spine(readings: DataFrame, zone: str) -> DataFrame:
    """Return one row per series and ``expected_hour``."""
    return hourly_presence(readings, zone).drop("present")


def hourly_presence(readings: DataFrame, zone: str) -> DataFrame:
    """Return one row per series and ``expected_hour``, with ``present`` true if that hour has a reading."""
    blocks = _fill_missing_blocks(hour_blocks(readings, zone)).repartition(
        *SERIES_KEYS, "block"
    )
    return _explode_hours(blocks).select(
        *SERIES_KEYS,
        hour_start(col("hour"), zone).alias("expected_hour"),
        _is_observed().alias("present"),
    )


def hour_steps(readings: DataFrame, zone: str) -> DataFrame:
    """Return each observed ``hour`` number of a series, except its last, and the ``step`` in hours to the next one."""
    hours = _explode_hours(hour_blocks(readings, zone).repartition(*SERIES_KEYS)).where(
        _is_observed()
    )
    step = lead("hour").over(Window.partitionBy(*SERIES_KEYS).orderBy("hour")) - col(
        "hour"
    )
    return hours.select(*SERIES_KEYS, "hour", step.alias("step")).where(
        col("step").isNotNull()
    )


def outage_intervals(readings: DataFrame, zone: str) -> DataFrame:
    """Return one row per run of consecutive missing hours, from ``gap_start`` to ``gap_end`` (exclusive)."""
    return (
        hour_steps(readings, zone)
        .where(col("step") > 1)
        .select(
            *SERIES_KEYS,
            hour_start(col("hour") + 1, zone).alias("gap_start"),
            hour_start(col("hour") + col("step"), zone).alias("gap_end"),
            (col("step") - 1).alias("missing_hours"),
        )
    )


def daily_completeness(readings: DataFrame, zone: str) -> DataFrame:
    """Compute fleet-wide expected and actual series-hours per reading type and local date.

    Series are counted only on their start and end dates. A running sum of those counts gives the
    number of series expected on every date, including dates with no readings.
    """
    date_window = Window.partitionBy("reading_type").orderBy("observed_date")
    next_date = lead("observed_date").over(date_window)
    observed_days = _daily_fleet_counts(readings, zone).withColumns(
        {
            "continuing": F.sum(col("starting") - col("ending")).over(date_window),
            "next_date": next_date,
        }
    )

    last_date = when(col("continuing") > 0, date_sub("next_date", 1)).otherwise(
        col("observed_date")
    )
    days_since = explode(sequence(lit(0), datediff(last_date, "observed_date")))
    date_spine = observed_days.withColumn("days_since", days_since).select(
        "reading_type",
        date_add("observed_date", col("days_since")).alias("date"),
        "continuing",
        *[
            when(col("days_since") == 0, col(name)).otherwise(0).alias(name)
            for name in ("reporting", "ending", "hours_outside_span", "actual_hours")
        ],
    )

    expected_series = col("continuing") + col("ending")
    first_hour, end_hour = _date_hour_bounds(col("date"), zone)
    expected_hours = expected_series * (end_hour - first_hour) - col(
        "hours_outside_span"
    )
    return date_spine.select(
        "reading_type",
        "date",
        expected_series.alias("expected_series"),
        (expected_series - col("reporting")).alias("silent_series"),
        expected_hours.alias("expected_hours"),
        "actual_hours",
        percent(col("actual_hours"), expected_hours).alias("completeness_pct"),
    )


def _daily_fleet_counts(readings: DataFrame, zone: str) -> DataFrame:
    """Count the reporting, starting and ending series and their hours, per reading type and observed date."""
    event_time = col("timestamp_dt")
    series_window = Window.partitionBy(*SERIES_KEYS)
    series_days = (
        readings.withColumns(
            {
                "date": local_date(event_time, zone),
                "hour": hour_number(event_time, zone),
            }
        )
        .groupBy(*SERIES_DAY_KEYS)
        .agg(*_observed_hour_aggregates())
        .withColumns(
            {
                "starts": col("date") == F.min("date").over(series_window),
                "ends": col("date") == F.max("date").over(series_window),
            }
        )
    )
    first_hour, end_hour = _date_hour_bounds(col("date"), zone)
    hours_before_start = when(col("starts"), col("first_hour") - first_hour).otherwise(
        0
    )
    hours_after_end = when(col("ends"), end_hour - 1 - col("last_hour")).otherwise(0)
    return series_days.groupBy("reading_type", col("date").alias("observed_date")).agg(
        count("*").alias("reporting"),
        count_if("starts").alias("starting"),
        count_if("ends").alias("ending"),
        F.sum(hours_before_start + hours_after_end).alias("hours_outside_span"),
        F.sum(bit_count("hour_bits")).alias("actual_hours"),
    )


def _date_hour_bounds(date: Column, zone: str) -> tuple[Column, Column]:
    """Return the first hour numbers of ``date`` and the next date. With DST they are not always 24 apart."""
    return (
        hour_number(local_midnight(date, zone), zone),
        hour_number(local_midnight(date_add(date, 1), zone), zone),
    )


def _fill_missing_blocks(observed_blocks: DataFrame) -> DataFrame:
    """Add empty blocks between a series' observed ones, and set the series' overall first and last hour on each row."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    last_block = coalesce(
        lead("block").over(series_window.orderBy("block")) - 1, col("block")
    )
    return (
        observed_blocks.select(
            *SERIES_KEYS,
            "hour_bits",
            F.min("first_hour").over(series_window).alias("first_hour"),
            F.max("last_hour").over(series_window).alias("last_hour"),
            col("block").alias("observed_block"),
            last_block.alias("last_block"),
        )
        .withColumn("block", explode(sequence("observed_block", "last_block")))
        .withColumn(
            "hour_bits",
            when(col("block") == col("observed_block"), col("hour_bits")).otherwise(0),
        )
    )


def _explode_hours(blocks: DataFrame) -> DataFrame:
    block_start = shiftleft("block", _BLOCK_BITS)
    hours = sequence(
        greatest(block_start, "first_hour"),
        least(block_start + _BLOCK_HOURS - 1, "last_hour"),
    )
    return blocks.withColumn("hour", explode(hours))


def _observed_hour_aggregates() -> list[Column]:
    return [
        bit_or(_hour_bit()).alias("hour_bits"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    ]


def _is_observed() -> Column:
    return col("hour_bits").bitwiseAND(_hour_bit()) != 0


def _hour_bit() -> Column:
    return expr(f"shiftleft(1L, int(pmod(hour, {_BLOCK_HOURS})))")
