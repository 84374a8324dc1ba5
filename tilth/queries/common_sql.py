"""Shared CTEs and expressions for the reference SQL. All instants are timezone-naive UTC timestamps."""

from __future__ import annotations

READING_COLUMNS_SQL = "sensor_id, timestamp, reading_type, value, battery_level"
SERIES_KEYS_SQL = "sensor_id, reading_type"
CUTOFF = "TIMESTAMP '2024-12-01'"
ARRIVAL_MONTH = "strftime(arrived_at, '%Y-%m')"

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:?[0-5]\d)?)?"
_OFFSET_PATTERN = r"^.{19}[.0-9]*([+-])(\d\d):?(\d\d)$"


def build_raw_ctes(zone: str = "Asia/Kolkata") -> str:
    """Build a WITH clause defining ``raw`` (all rows, with UTC and local timestamps if parsable) and ``usable``."""
    return f"""
WITH delivered AS (
    SELECT sensor_id, timestamp, reading_type,
           CASE WHEN NOT isnan(value) THEN value END AS value,
           CASE WHEN NOT isnan(battery_level) THEN battery_level END AS battery_level,
           source_file, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           regexp_extract(timestamp, '{_OFFSET_PATTERN}', ['sign', 'hours', 'minutes']) AS zone
    FROM readings
), offsets AS (
    SELECT * EXCLUDE (zone),
           coalesce(if(zone.sign = '-', -1, 1) * (try_cast(zone.hours AS INT) * 60 + try_cast(zone.minutes AS INT)), 0)
               AS offset_minutes
    FROM delivered
), instants AS (
    SELECT * EXCLUDE (offset_minutes),
           CASE WHEN regexp_full_match(timestamp, '{_TIMESTAMP_PATTERN}') AND abs(offset_minutes) <= 18 * 60
                     AND timestamp NOT LIKE '0000%'
                THEN try_cast(left(timestamp, 19) AS TIMESTAMP) - to_minutes(offset_minutes) END AS timestamp_dt
    FROM offsets
), raw AS (
    SELECT *, timezone('{zone}', timezone('UTC', timestamp_dt)) AS wall, wall::DATE AS date,
           timestamp_dt - to_seconds(minute(wall) * 60 + second(wall)) AS hour_start
    FROM instants
), usable AS (
    SELECT * FROM raw
    WHERE sensor_id IS NOT NULL AND reading_type IS NOT NULL AND value IS NOT NULL AND timestamp_dt IS NOT NULL
)"""


def build_cleaned_ctes(
    zone: str = "Asia/Kolkata", batch: str = "0", extras: str = "NULL"
) -> str:
    """Extend :func:`build_raw_ctes` with ``uniq``, ``complete``, ``scored`` and ``cleaned``, computed per ``batch``.

    The SQL expression ``extras`` is part of the deduplication key.
    """
    return f"""{build_raw_ctes(zone)}, uniq AS (
    SELECT DISTINCT {batch} AS batch, {extras} AS extras, {READING_COLUMNS_SQL}, timestamp_dt, wall, date, hour_start FROM raw
), medians AS (
    SELECT batch, median(battery_level) AS battery_median FROM uniq GROUP BY batch
), complete AS (
    SELECT * FROM uniq
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL AND value IS NOT NULL
), statistics AS (
    SELECT batch, reading_type, avg(value) AS type_mean, {stddev_expr("value")} AS type_std
    FROM complete GROUP BY batch, reading_type
), scored AS (
    SELECT *, CASE WHEN type_std > 0 AND isfinite(type_std) THEN (value - type_mean) / type_std END AS z_score
    FROM complete JOIN statistics USING (batch, reading_type)
), cleaned AS (
    SELECT scored.* REPLACE (
               if(abs(z_score) > 3, type_mean + sign(z_score) * 3 * type_std, value) AS value,
               coalesce(battery_level, battery_median) AS battery_level)
    FROM scored JOIN medians USING (batch)
)"""


def build_transformed_ctes(
    zone: str = "Asia/Kolkata", batch: str = "0", extras: str = "NULL"
) -> str:
    """Extend :func:`build_cleaned_ctes` with ``prepared``, ``daily`` and ``transformed``. Means span all batches."""
    return f"""{build_cleaned_ctes(zone, batch, extras)}, prepared AS (
    {select_calibrated("cleaned")} WHERE timestamp_dt IS NOT NULL
), daily AS (
    {select_daily_means("prepared")}
), transformed AS (
    SELECT sensor_id, {format_local_time_expr("timestamp_dt", "wall")} AS timestamp, reading_type, value, battery_level,
           raw_value, anomalous_reading, timestamp_dt, date, daily_avg_value, daily_record_count, rolling_7day_avg
    FROM prepared JOIN daily USING ({SERIES_KEYS_SQL}, date)
)"""


def select_calibrated(table: str) -> str:
    """Build a SELECT on ``table`` with calibrated ``value``, ``raw_value``, range bounds and ``anomalous_reading``."""
    return f"""SELECT *, coalesce(value < min_expected OR value > max_expected, false) AS anomalous_reading
    FROM (
        SELECT {table}.* REPLACE (coalesce(value * multiplier + offset_value, value) AS value),
               {table}.value AS raw_value
        FROM {table} LEFT JOIN calibration_rules USING (reading_type)
    ) LEFT JOIN range_rules USING (reading_type)"""


def select_daily_means(table: str) -> str:
    """Build a SELECT that computes daily and rolling means from ``table``."""
    return f"""SELECT {SERIES_KEYS_SQL}, date, avg(value) AS daily_avg_value, count(*) AS daily_record_count,
           avg(avg(value)) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY date ROWS 6 PRECEDING) AS rolling_7day_avg
    FROM {table} GROUP BY {SERIES_KEYS_SQL}, date"""


def stddev_expr(column: str) -> str:
    """Build a sample standard deviation expression that yields NaN on infinite input, where DuckDB would raise."""
    return (
        f"CASE WHEN count(*) > 1 AND NOT bool_and(isfinite({column})) THEN 'NaN'::DOUBLE "
        f"ELSE stddev_samp({column}) FILTER (isfinite({column})) END"
    )


def format_local_time_expr(utc_ts: str, local_ts: str, separator: str = "") -> str:
    """Build an expression that formats a local timestamp with its UTC offset."""
    offset_minutes = f"abs(date_diff('minute', {utc_ts}, {local_ts}))"
    return (
        f"strftime({local_ts}, '%Y-%m-%dT%H:%M:%S') || if({local_ts} < {utc_ts}, '-', '+') "
        f"|| printf('%02d{separator}%02d', {offset_minutes} // 60, {offset_minutes} % 60)"
    )


RAW_CTES = build_raw_ctes()
CLEANED_CTES = build_cleaned_ctes()
TRANSFORMED_CTES = build_transformed_ctes()
TRANSFORMED_BY_MONTH_CTES = build_transformed_ctes(batch=ARRIVAL_MONTH)
CALENDAR_COLUMNS_SQL = (
    "year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day"
)
