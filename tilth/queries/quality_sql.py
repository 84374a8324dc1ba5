"""Reference SQL for the quality queries."""

from tilth.queries.common_sql import (
    ARRIVAL_MONTH,
    RAW_CTES,
    SERIES_KEYS_SQL,
    TRANSFORMED_CTES,
    TRANSFORMED_BY_MONTH_CTES,
)
from tilth.queries.coverage_sql import TIME_COVERAGE, TIME_GAPS

RANGE_ISSUES = f"""{TRANSFORMED_CTES}
SELECT reading_type, 'min' AS side, min(value) AS actual, min_expected AS expected
FROM prepared WHERE value < min_expected GROUP BY ALL
UNION ALL
SELECT reading_type, 'max', max(value), max_expected FROM prepared WHERE value > max_expected GROUP BY ALL
"""

MISSING_SHARE = f"""{RAW_CTES}
SELECT reading_type, count(*) AS total_rows, count(*) - count(value) AS missing_rows,
       100 * avg((value IS NULL)::INT) AS missing_pct
FROM raw WHERE reading_type IS NOT NULL GROUP BY reading_type
"""

ANOMALY_SHARE = f"""{TRANSFORMED_CTES}
SELECT reading_type, count(*) AS total_rows, count(*) FILTER (anomalous_reading) AS anomaly_rows,
       100 * avg(anomalous_reading::INT) AS anomaly_pct
FROM prepared GROUP BY reading_type
"""

DATASET_OVERVIEW = f"""{TRANSFORMED_CTES}
SELECT count(*) AS total_records, count(DISTINCT sensor_id) AS unique_sensors,
       coalesce(list(DISTINCT reading_type ORDER BY reading_type), []) AS reading_types
FROM prepared
"""

HEADLINE_METRICS = f"""
WITH overview AS ({DATASET_OVERVIEW}), shares AS ({ANOMALY_SHARE})
SELECT 'total_records' AS metric, total_records::DOUBLE AS value FROM overview
UNION ALL SELECT 'unique_sensors', unique_sensors FROM overview
UNION ALL SELECT 'missing_values_pct_' || reading_type, 0 FROM shares
UNION ALL SELECT 'anomaly_pct_' || reading_type, anomaly_pct FROM shares
"""

QUALITY_REPORT = f"""
WITH overview AS ({DATASET_OVERVIEW}), shares AS ({ANOMALY_SHARE}), breaches AS ({RANGE_ISSUES}),
     gaps AS ({TIME_GAPS}), coverage AS ({TIME_COVERAGE})
SELECT 'overview' AS section, NULL::VARCHAR AS sensor_id, NULL::VARCHAR AS reading_type,
       'total_records' AS metric, total_records::DOUBLE AS value, NULL::VARCHAR AS detail FROM overview
UNION ALL SELECT 'overview', NULL, NULL, 'unique_sensors', unique_sensors, NULL FROM overview
UNION ALL SELECT 'ranges', NULL, reading_type, if(side = 'min', 'min_below', 'max_above'), actual, NULL FROM breaches
UNION ALL SELECT 'gaps', {SERIES_KEYS_SQL}, 'expected_hours', expected_hours, NULL FROM gaps
UNION ALL SELECT 'gaps', {SERIES_KEYS_SQL}, 'actual_hours', actual_hours, NULL FROM gaps
UNION ALL SELECT 'gaps', {SERIES_KEYS_SQL}, 'missing_hours', missing_hours, NULL FROM gaps
UNION ALL SELECT 'profile', NULL, reading_type, 'missing_values_pct', 0, NULL FROM shares
UNION ALL SELECT 'profile', NULL, reading_type, 'anomaly_pct', anomaly_pct, NULL FROM shares
UNION ALL SELECT 'coverage', sensor_id, NULL, 'start_time', NULL, start_time FROM coverage
UNION ALL SELECT 'coverage', sensor_id, NULL, 'end_time', NULL, end_time FROM coverage
UNION ALL SELECT 'coverage', sensor_id, NULL, 'duration_hours', duration_hours, NULL FROM coverage
"""

QUALITY_BY_BATCH = f"""{TRANSFORMED_BY_MONTH_CTES}, arrivals AS (
    SELECT {ARRIVAL_MONTH} AS batch, reading_type, count(*) AS raw_rows,
           100 * avg((value IS NULL)::INT) AS raw_missing_pct
    FROM raw WHERE reading_type IS NOT NULL GROUP BY ALL
), capped AS (
    SELECT batch, reading_type, count(*) AS outlier_rows FROM scored WHERE abs(z_score) > 3 GROUP BY ALL
), survivors AS (
    SELECT batch, reading_type, count(*) AS final_rows, 100 * avg(anomalous_reading::INT) AS anomaly_pct
    FROM prepared GROUP BY ALL
)
SELECT batch AS batch_month, reading_type, raw_rows, raw_missing_pct, type_mean, type_std,
       coalesce(outlier_rows, 0) AS outlier_rows, coalesce(final_rows, 0) AS final_rows, anomaly_pct
FROM arrivals
LEFT JOIN statistics USING (batch, reading_type)
LEFT JOIN capped USING (batch, reading_type)
LEFT JOIN survivors USING (batch, reading_type)
"""

SENSOR_HEALTH = f"""{TRANSFORMED_CTES}, sensors AS (
    SELECT sensor_id, count(*) AS raw_rows,
           first(battery_level ORDER BY timestamp_dt DESC, battery_level)
               FILTER (battery_level IS NOT NULL AND timestamp_dt IS NOT NULL) AS last_battery_level
    FROM raw WHERE sensor_id IS NOT NULL GROUP BY sensor_id
), survivors AS (
    SELECT sensor_id, count(*) AS final_rows, count(*) FILTER (anomalous_reading) AS anomaly_rows,
           max(timestamp_dt) AS last_reading
    FROM prepared GROUP BY sensor_id
), gaps AS (
    SELECT sensor_id, sum(missing_hours)::BIGINT AS missing_hours FROM ({TIME_GAPS}) GROUP BY sensor_id
)
SELECT sensor_id, raw_rows, coalesce(final_rows, 0) AS final_rows, coalesce(anomaly_rows, 0) AS anomaly_rows,
       coalesce(missing_hours, 0) AS missing_hours, last_reading, last_battery_level
FROM sensors LEFT JOIN survivors USING (sensor_id) LEFT JOIN gaps USING (sensor_id)
"""

ANOMALY_EPISODES = f"""{TRANSFORMED_CTES}, numbered AS (
    SELECT {SERIES_KEYS_SQL}, timestamp_dt,
           sum((NOT bool_or(anomalous_reading))::INT) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY timestamp_dt) AS episode
    FROM prepared GROUP BY {SERIES_KEYS_SQL}, timestamp_dt
)
SELECT {SERIES_KEYS_SQL}, min(timestamp_dt) AS start_time, max(timestamp_dt) AS end_time, count(*) AS anomaly_rows,
       min(value) AS min_value, max(value) AS max_value
FROM prepared JOIN numbered USING ({SERIES_KEYS_SQL}, timestamp_dt)
WHERE anomalous_reading GROUP BY {SERIES_KEYS_SQL}, episode
"""
