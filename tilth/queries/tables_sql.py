"""Reference SQL for the output of the table queries."""

from tilth.queries.common_sql import (
    CALENDAR_COLUMNS_SQL,
    CUTOFF,
    RAW_CTES,
    SERIES_KEYS_SQL,
    TRANSFORMED_CTES,
    TRANSFORMED_BY_MONTH_CTES,
    stddev_expr,
)

DAILY_SUMMARY_SELECT = f"""
SELECT date, {SERIES_KEYS_SQL}, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       count(*) AS record_count, count(*) FILTER (anomalous_reading) AS anomaly_count,
       avg(battery_level) AS avg_battery_level
FROM prepared GROUP BY ALL
"""

SENSOR_SUMMARY_SELECT = f"""
SELECT {SERIES_KEYS_SQL}, avg(value) AS avg_value, {stddev_expr("value")} AS std_value,
       min(value) AS min_value, max(value) AS max_value, count(*) FILTER (anomalous_reading) AS total_anomalies,
       min(timestamp_dt) AS first_reading, max(timestamp_dt) AS last_reading
FROM prepared GROUP BY ALL
"""

DAILY_SUMMARY = TRANSFORMED_CTES + DAILY_SUMMARY_SELECT
SENSOR_SUMMARY = TRANSFORMED_CTES + SENSOR_SUMMARY_SELECT
DAILY_SUMMARY_OF_MONTHLY_BATCHES = TRANSFORMED_BY_MONTH_CTES + DAILY_SUMMARY_SELECT
SENSOR_SUMMARY_OF_MONTHLY_BATCHES = TRANSFORMED_BY_MONTH_CTES + SENSOR_SUMMARY_SELECT

DATE_DIGEST = f"""{TRANSFORMED_CTES}
SELECT date, {CALENDAR_COLUMNS_SQL}, count(*) AS row_count, count(DISTINCT sensor_id) AS sensor_count,
       count(*) FILTER (anomalous_reading) AS anomaly_count,
       min(timestamp_dt) AS first_reading, max(timestamp_dt) AS last_reading, avg(value) AS avg_value
FROM prepared GROUP BY date
"""

DATE_RANGE = f"""{TRANSFORMED_CTES}
SELECT *, {CALENDAR_COLUMNS_SQL} FROM transformed WHERE date BETWEEN DATE '2024-11-25' AND DATE '2024-12-08'
"""

RECALIBRATION_CHANGES = f"""{TRANSFORMED_CTES}
SELECT {SERIES_KEYS_SQL}, date, count(*) AS record_count, avg(raw_value) AS old_avg_value, avg(value) AS new_avg_value,
       count(*) FILTER (raw_value NOT BETWEEN min_expected AND max_expected) AS old_anomaly_count,
       count(*) FILTER (anomalous_reading) AS new_anomaly_count, any_value(rolling_7day_avg) AS rolling_7day_avg
FROM prepared JOIN daily USING ({SERIES_KEYS_SQL}, date) GROUP BY {SERIES_KEYS_SQL}, date
"""

HOURLY_HISTORY = f"""{TRANSFORMED_CTES}
SELECT {SERIES_KEYS_SQL}, hour_start, date < {CUTOFF} AS archived, count(*) AS record_count,
       count(*) FILTER (anomalous_reading) AS anomaly_count,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM prepared GROUP BY ALL
"""

REPLACED_SENSOR_DAYS = f"""{RAW_CTES}
SELECT date, sensor_id, timestamp_dt, reading_type, value, battery_level FROM usable
QUALIFY arrived_at >= {CUTOFF} OR max(arrived_at) OVER (PARTITION BY date, sensor_id) < {CUTOFF}
"""
