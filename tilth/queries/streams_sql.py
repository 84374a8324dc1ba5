"""Reference SQL for the final output of streaming jobs that have no equivalent batch query."""

from tilth.queries.common_sql import (
    RAW_CTES,
    READING_COLUMNS_SQL,
    SERIES_KEYS_SQL,
    select_calibrated,
    select_daily_means,
)

_MEASURED_CTES = f"{RAW_CTES}, measured AS ({select_calibrated('usable')})"

RAW_TABLE = f"{RAW_CTES} SELECT {READING_COLUMNS_SQL}, source_file, arrived_at FROM raw"

ANOMALY_ALERTS = f"""{_MEASURED_CTES}
SELECT {SERIES_KEYS_SQL}, timestamp_dt, value, if(value < min_expected, 'min', 'max') AS side,
       if(value < min_expected, min_expected, max_expected) AS expected, source_file
FROM measured WHERE anomalous_reading
"""

SILENCE_ALERTS = f"""{RAW_CTES}, contacts AS (
    SELECT {SERIES_KEYS_SQL}, arrived_at AS last_contact, arrived_at + INTERVAL 26 HOUR AS raised_at,
           lead(arrived_at) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY arrived_at) AS cleared_at
    FROM (SELECT DISTINCT {SERIES_KEYS_SQL}, arrived_at FROM usable)
)
SELECT *, if(cleared_at IS NULL, 'open', 'cleared') AS state
FROM contacts WHERE raised_at < coalesce(cleared_at, (SELECT max(arrived_at) FROM raw))
"""

HOURLY_SUMMARY = f"""{_MEASURED_CTES}
SELECT {SERIES_KEYS_SQL}, hour_start, count(*) AS record_count,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM measured GROUP BY ALL
"""

UNCAPPED_ROLLING_AVERAGE = f"{_MEASURED_CTES} {select_daily_means('measured')}"

SENSOR_STATUS = f"""{_MEASURED_CTES}
SELECT {SERIES_KEYS_SQL}, timestamp_dt, value, anomalous_reading, battery_level,
       count(*) OVER (PARTITION BY {SERIES_KEYS_SQL}) AS rows_seen
FROM measured
QUALIFY row_number() OVER (
    PARTITION BY {SERIES_KEYS_SQL} ORDER BY timestamp_dt DESC, arrived_at DESC, raw_value DESC, battery_level DESC NULLS LAST
) = 1
"""
