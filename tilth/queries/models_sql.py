"""Reference SQL for the models with a closed-form solution."""

from tilth.queries.common_sql import (
    CUTOFF,
    RAW_CTES,
    SERIES_KEYS_SQL,
    TRANSFORMED_CTES,
    build_cleaned_ctes,
)

BASELINE_SCORES = f"""{build_cleaned_ctes(batch=f"arrived_at < {CUTOFF}")}
SELECT sensor_id, timestamp, reading_type, value,
       CASE WHEN type_std > 0 AND isfinite(type_std) THEN (value - type_mean) / type_std END AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_outlier
FROM raw LEFT JOIN (SELECT * FROM statistics WHERE batch) USING (reading_type)
WHERE arrived_at >= {CUTOFF}
  AND sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL AND value IS NOT NULL
"""

PEER_CALIBRATION = f"""{TRANSFORMED_CTES}, hours AS (
    SELECT {SERIES_KEYS_SQL}, hour_start, avg(value) AS x FROM prepared WHERE NOT anomalous_reading GROUP BY ALL
), compared AS (
    SELECT *, avg(x) OVER others AS y FROM hours
    WINDOW others AS (
        PARTITION BY reading_type, hour_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
    QUALIFY count(*) OVER others >= 2
), lines AS (
    SELECT {SERIES_KEYS_SQL}, regr_slope(y, x) AS multiplier, regr_intercept(y, x) AS offset_value
    FROM compared GROUP BY ALL HAVING count(*) >= 24 AND max(x) - min(x) > 0.001
)
SELECT {SERIES_KEYS_SQL}, count(*) AS hours_used, multiplier, offset_value, sqrt(avg((y - x) ** 2)) AS rmse_before,
       sqrt(avg((y - multiplier * x - offset_value) ** 2)) AS rmse_after
FROM compared JOIN lines USING ({SERIES_KEYS_SQL}) GROUP BY {SERIES_KEYS_SQL}, multiplier, offset_value
"""

BATTERY_DRAIN = f"""{RAW_CTES}, days AS (
    SELECT sensor_id, date, avg(battery_level) AS level,
           avg(battery_level) - lag(avg(battery_level)) OVER (PARTITION BY sensor_id ORDER BY date) > 20 AS swap
    FROM raw WHERE sensor_id IS NOT NULL AND date IS NOT NULL AND battery_level BETWEEN 0 AND 100
    GROUP BY sensor_id, date
), kept AS (
    SELECT *, date - DATE '2024-01-01' AS day_number FROM days
    WHERE NOT EXISTS (FROM days later WHERE later.sensor_id = days.sensor_id AND later.swap AND later.date >= days.date)
)
SELECT sensor_id, count(*) AS days_used, max(date) AS last_date, regr_slope(level, day_number) AS slope_per_day,
       regr_intercept(level, day_number) + slope_per_day * max(day_number) AS fitted_level,
       CASE WHEN slope_per_day < -0.001 THEN fitted_level / -slope_per_day END AS days_left
FROM kept GROUP BY sensor_id HAVING count(*) >= 3
"""
