"""Reference SQL for the exact hourly, daily and monthly aggregations."""

from tilth.queries.common_sql import SERIES_KEYS_SQL, TRANSFORMED_CTES

DAILY_AVERAGE = f"""{TRANSFORMED_CTES}
SELECT {SERIES_KEYS_SQL}, date, daily_avg_value, daily_record_count FROM daily ORDER BY {SERIES_KEYS_SQL}, date
"""

ROLLING_AVERAGE = f"""{TRANSFORMED_CTES}
SELECT {SERIES_KEYS_SQL}, date, daily_avg_value, rolling_7day_avg FROM daily ORDER BY {SERIES_KEYS_SQL}, date
"""

CALENDAR_ROLLING_AVERAGE = f"""{TRANSFORMED_CTES}
SELECT {SERIES_KEYS_SQL}, today.date, count(*)::INT AS days_observed, avg(earlier.daily_avg_value) AS calendar_7day_avg
FROM daily today JOIN daily earlier USING ({SERIES_KEYS_SQL})
WHERE today.date - earlier.date BETWEEN 0 AND 6
GROUP BY ALL
"""

HOURLY_CONDITIONS = f"""{TRANSFORMED_CTES}
SELECT sensor_id, hour_start,
       avg(value) FILTER (reading_type = 'temperature') AS temperature,
       avg(value) FILTER (reading_type = 'humidity') AS humidity,
       avg(value) FILTER (reading_type = 'soil_moisture') AS soil_moisture,
       avg(value) FILTER (reading_type = 'light_intensity') AS light_intensity,
       count(*) AS record_count, count(*) FILTER (anomalous_reading) AS anomaly_count
FROM prepared
WHERE reading_type IN ('temperature', 'humidity', 'soil_moisture', 'light_intensity')
GROUP BY sensor_id, hour_start
"""

FILLED_HOURS = f"""{TRANSFORMED_CTES}, hours AS (
    SELECT {SERIES_KEYS_SQL}, hour_start, avg(value) AS value FROM prepared GROUP BY ALL
), neighbours AS (
    SELECT *, lead(value) OVER later AS next_value, epoch(lead(hour_start) OVER later - hour_start) / 3600 AS distance
    FROM hours WINDOW later AS (PARTITION BY {SERIES_KEYS_SQL} ORDER BY hour_start)
)
SELECT *, false AS filled FROM hours
UNION ALL
SELECT {SERIES_KEYS_SQL}, hour_start + to_hours(step), value + (next_value - value) * step / distance, true
FROM (SELECT *, unnest(range(1, distance::INT)) AS step FROM neighbours WHERE distance <= 7)
"""

MONTHLY_SUMMARY = f"""{TRANSFORMED_CTES}
SELECT year(date)::INT AS year, month(date)::INT AS month, reading_type, count(DISTINCT sensor_id) AS sensor_count,
       count(*) AS record_count, count(*) FILTER (anomalous_reading) AS anomaly_count,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM prepared GROUP BY ALL
"""
