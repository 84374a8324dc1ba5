"""Reference SQL for the cleaning queries."""

from tilth.queries.common_sql import (
    CLEANED_CTES,
    RAW_CTES,
    READING_COLUMNS_SQL,
    TRANSFORMED_CTES,
)

DISTINCT_READINGS = f"{RAW_CTES} SELECT DISTINCT {READING_COLUMNS_SQL} FROM raw"

IMPUTED_BATTERY = f"""{CLEANED_CTES}
SELECT sensor_id, timestamp, reading_type, value, coalesce(uniq.battery_level, battery_median) AS battery_level,
       uniq.battery_level IS NULL AND battery_median IS NOT NULL AS imputed
FROM uniq JOIN medians USING (batch)
"""

COMPLETE_READINGS = f"""{RAW_CTES}
SELECT {READING_COLUMNS_SQL} FROM raw
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL AND value IS NOT NULL
"""

OUTLIERS = f"{CLEANED_CTES} SELECT {READING_COLUMNS_SQL}, type_mean, type_std, z_score FROM scored WHERE abs(z_score) > 3"

CAPPED_VALUES = f"""{CLEANED_CTES}
SELECT {READING_COLUMNS_SQL},
       if(abs(z_score) > 3, type_mean + sign(z_score) * 3 * type_std, value) AS capped_value,
       if(abs(z_score) > 3, type_mean + 3 * type_std, value) AS capped_upper
FROM scored
"""

CLEAN_READINGS = f"{CLEANED_CTES} SELECT {READING_COLUMNS_SQL} FROM cleaned"

CLEANING_AUDIT = f"""{TRANSFORMED_CTES}, totals AS (
    SELECT (SELECT count(*) FROM raw) AS input_rows,
           (SELECT count(*) FROM raw) - (SELECT count(*) FROM uniq) AS duplicates_removed,
           (SELECT count(*) FROM uniq) - (SELECT count(*) FROM complete) AS incomplete_dropped,
           (SELECT count(*) FROM cleaned) AS cleaned_rows,
           (SELECT count(*) FROM cleaned WHERE timestamp_dt IS NULL) AS unparsable_dropped,
           (SELECT count(*) FROM prepared) AS final_rows,
           (SELECT count(*) FROM prepared WHERE anomalous_reading) AS anomalies
)
SELECT metric, NULL::VARCHAR AS reading_type, row_count
FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME metric VALUE row_count)
UNION ALL
SELECT 'outliers', reading_type, count(*) FROM scored WHERE abs(z_score) > 3 GROUP BY reading_type
"""

REJECTED_ROWS = f"""{CLEANED_CTES}
SELECT {READING_COLUMNS_SQL}, 'duplicate' AS reason, count(*) - 1 AS row_count FROM raw GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT {READING_COLUMNS_SQL}, 'incomplete', 1 FROM (FROM uniq EXCEPT FROM complete)
UNION ALL SELECT {READING_COLUMNS_SQL}, 'unparsable', 1 FROM complete WHERE timestamp_dt IS NULL
"""
