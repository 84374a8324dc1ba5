"""Reference SQL for the transform stage and its steps."""

from tilth.queries.common_sql import (
    CALENDAR_COLUMNS_SQL,
    RAW_CTES,
    SERIES_KEYS_SQL,
    TRANSFORMED_CTES,
    select_calibrated,
    format_local_time_expr,
    build_raw_ctes,
)

NORMALIZED_TIMESTAMPS = f"""{RAW_CTES}
SELECT {SERIES_KEYS_SQL}, raw.timestamp AS raw_timestamp, {format_local_time_expr("timestamp_dt", "wall")} AS timestamp, timestamp_dt
FROM raw WHERE timestamp_dt IS NOT NULL
"""

CALENDAR_COLUMNS = f"""{build_raw_ctes("America/New_York")}
SELECT {SERIES_KEYS_SQL}, {format_local_time_expr("timestamp_dt", "wall")} AS timestamp, timestamp_dt, date, {CALENDAR_COLUMNS_SQL}
FROM raw WHERE timestamp_dt IS NOT NULL
"""

CALIBRATED_VALUES = f"{RAW_CTES} SELECT sensor_id, timestamp, reading_type, raw_value, value FROM ({select_calibrated('raw')})"

ANOMALY_FLAGS = f"{RAW_CTES} SELECT sensor_id, timestamp, reading_type, value, anomalous_reading FROM ({select_calibrated('raw')})"

TRANSFORMED_READINGS = f"{TRANSFORMED_CTES} SELECT * FROM transformed"
