"""Reference SQL for the coverage queries. It spells out every expected hour, which the queries avoid."""

from tilth.operators.health import COMMON_INTERVAL_SECONDS
from tilth.queries.common_sql import (
    RAW_CTES,
    READING_COLUMNS_SQL,
    SERIES_KEYS_SQL,
    format_local_time_expr,
)

_PRESENCE_CTES = f"""{RAW_CTES}, observed AS (
    SELECT DISTINCT {SERIES_KEYS_SQL}, hour_start FROM usable
), spine AS (
    SELECT {SERIES_KEYS_SQL}, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM observed GROUP BY {SERIES_KEYS_SQL}
), presence AS (
    SELECT {SERIES_KEYS_SQL}, spine.hour_start AS expected_hour, observed.hour_start IS NOT NULL AS present
    FROM spine LEFT JOIN observed USING ({SERIES_KEYS_SQL}, hour_start)
)"""

HOURLY_COUNTS = f"""{RAW_CTES}
SELECT {SERIES_KEYS_SQL}, hour_start AS actual_hour, count(*) AS record_count
FROM (SELECT DISTINCT {READING_COLUMNS_SQL}, hour_start FROM usable) GROUP BY ALL
"""

HOURLY_SPINE = f"{_PRESENCE_CTES} SELECT {SERIES_KEYS_SQL}, expected_hour FROM presence"

HOURLY_PRESENCE = f"{_PRESENCE_CTES} SELECT * FROM presence"

TIME_GAPS = f"""{_PRESENCE_CTES}
SELECT {SERIES_KEYS_SQL}, count(*) AS expected_hours, count(*) FILTER (present) AS actual_hours,
       count(*) FILTER (NOT present) AS missing_hours
FROM presence GROUP BY {SERIES_KEYS_SQL} HAVING missing_hours > 0 ORDER BY missing_hours DESC, {SERIES_KEYS_SQL}
"""

OUTAGE_INTERVALS = f"""{_PRESENCE_CTES}, runs AS (
    SELECT *, sum(present::INT) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY expected_hour) AS run FROM presence
)
SELECT {SERIES_KEYS_SQL}, min(expected_hour) AS gap_start, max(expected_hour) + INTERVAL 1 HOUR AS gap_end,
       count(*) AS missing_hours
FROM runs WHERE NOT present GROUP BY {SERIES_KEYS_SQL}, run
"""

DAILY_COMPLETENESS = f"""{_PRESENCE_CTES}
SELECT reading_type, (expected_hour + INTERVAL 330 MINUTE)::DATE AS date,
       count(DISTINCT sensor_id) AS expected_series,
       count(DISTINCT sensor_id) - count(DISTINCT sensor_id) FILTER (present) AS silent_series,
       count(*) AS expected_hours, count(*) FILTER (present) AS actual_hours,
       100 * avg(present::INT) AS completeness_pct
FROM presence GROUP BY ALL
"""

REPORTING_CADENCE = f"""{RAW_CTES}, steps AS (
    SELECT {SERIES_KEYS_SQL}, second - lag(second) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY second) AS step
    FROM (SELECT DISTINCT {SERIES_KEYS_SQL}, epoch(timestamp_dt)::BIGINT AS second FROM usable) QUALIFY step IS NOT NULL
), usual AS (
    SELECT {SERIES_KEYS_SQL}, coalesce(common, middle) AS usual_step_seconds
    FROM (SELECT {SERIES_KEYS_SQL}, quantile_disc(step, 0.5) AS middle FROM steps GROUP BY ALL)
    LEFT JOIN (SELECT unnest({COMMON_INTERVAL_SECONDS}) AS common) ON middle BETWEEN 0.9 * common AND 1.1 * common
)
SELECT {SERIES_KEYS_SQL}, usual_step_seconds, count(*) + 1 AS reports,
       sum(greatest(round(step / usual_step_seconds) - 1, 0))::BIGINT AS missed_reports
FROM steps JOIN usual USING ({SERIES_KEYS_SQL}) GROUP BY ALL
"""

TIME_COVERAGE = f"""{RAW_CTES}
SELECT sensor_id, {format_local_time_expr("min(timestamp_dt)", "min(wall)", ":")} AS start_time,
       {format_local_time_expr("max(timestamp_dt)", "max(wall)", ":")} AS end_time,
       epoch(max(timestamp_dt) - min(timestamp_dt)) / 3600 AS duration_hours
FROM usable GROUP BY sensor_id
"""
