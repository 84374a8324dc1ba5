"""Reference SQL for the file delivery queries."""

from tilth.queries.common_sql import RAW_CTES, READING_COLUMNS_SQL, SERIES_KEYS_SQL

FILE_SUMMARY = """
SELECT source_file, count(*) AS total_records, count(DISTINCT sensor_id) AS unique_sensors,
       count(DISTINCT reading_type) AS unique_reading_types,
       min(timestamp) AS earliest_timestamp, max(timestamp) AS latest_timestamp
FROM readings GROUP BY source_file
"""

NULL_PROFILE = f"""{RAW_CTES}, files AS (
    SELECT source_file, count(*) AS total_rows, count(*) - count(COLUMNS(* EXCLUDE source_file)) AS "missing_\\0"
    FROM (SELECT source_file, {READING_COLUMNS_SQL} FROM raw) GROUP BY source_file
)
SELECT *, list_sum([*COLUMNS('^missing_')])::BIGINT AS missing_cells FROM files
"""

VALUE_PROFILE = f"""{RAW_CTES}
SELECT source_file, reading_type, min(value) AS min_value, max(value) AS max_value, count(*) AS row_count
FROM raw GROUP BY ALL
"""

RESENT_FILES = f"""{RAW_CTES}, ranked AS (
    SELECT source_file, row_number() OVER (PARTITION BY {READING_COLUMNS_SQL} ORDER BY arrived_at, source_file) = 1 AS is_new
    FROM raw
)
SELECT source_file, count(*) AS total_rows, count(*) FILTER (is_new) AS new_rows,
       count(*) FILTER (NOT is_new) AS repeated_rows, NOT bool_or(is_new) AS fully_resent
FROM ranked GROUP BY source_file
"""

CONFLICTING_READINGS = f"""{RAW_CTES}
SELECT {SERIES_KEYS_SQL}, timestamp_dt, count(*) AS row_count, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT {READING_COLUMNS_SQL}, timestamp_dt FROM usable) GROUP BY ALL HAVING count(*) > 1
"""

NAME_VARIANTS = r"""
SELECT column_name, name, count(*) AS row_count,
       first(name) OVER alike AS usual_name, first(count(*)) OVER alike AS usual_row_count
FROM (UNPIVOT readings ON sensor_id, reading_type INTO NAME column_name VALUE name)
GROUP BY column_name, name
WINDOW alike AS (
    PARTITION BY column_name, lower(regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
    ORDER BY -count(*), name
)
QUALIFY name <> usual_name
"""

CLOCK_FAULTS = f"""{RAW_CTES}
SELECT sensor_id,
       CASE WHEN timestamp_dt IS NULL THEN 'unparsable'
            WHEN timestamp_dt > arrived_at + INTERVAL 1 HOUR THEN 'ahead'
            WHEN timestamp_dt < arrived_at - INTERVAL 180 DAY THEN 'behind' END AS fault,
       count(*) AS row_count, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       epoch(min(timestamp_dt - arrived_at)) / 3600 AS min_lead_hours,
       epoch(max(timestamp_dt - arrived_at)) / 3600 AS max_lead_hours
FROM raw WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND fault IS NOT NULL GROUP BY ALL
"""

LATE_ARRIVALS = f"""{RAW_CTES}, lags AS (
    SELECT (arrived_at + INTERVAL 330 MINUTE)::DATE AS arrival_date, date,
           epoch(arrived_at - timestamp_dt) / 3600 AS lag_hours
    FROM raw WHERE timestamp_dt IS NOT NULL
)
SELECT arrival_date, count(*) AS row_count, count(*) FILTER (lag_hours < 0) AS future_rows,
       count(*) FILTER (arrival_date - date >= 2) AS late_rows,
       count(DISTINCT date) FILTER (arrival_date - date >= 2) AS dates_reopened,
       median(lag_hours) AS median_lag_hours, max(lag_hours) AS max_lag_hours
FROM lags GROUP BY arrival_date
"""
