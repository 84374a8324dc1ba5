"""Reference SQL for the readings published by job runs over archived deliveries."""

from tilth.queries.common_sql import (
    CALENDAR_COLUMNS_SQL,
    TRANSFORMED_BY_MONTH_CTES,
    build_transformed_ctes,
)

PUBLISHED_MONTHLY_BATCHES = (
    f"{TRANSFORMED_BY_MONTH_CTES} SELECT *, {CALENDAR_COLUMNS_SQL} FROM transformed"
)

PUBLISHED_IN_NEW_YORK = f"{build_transformed_ctes('America/New_York')} SELECT *, {CALENDAR_COLUMNS_SQL} FROM transformed"

PUBLISHED_WITHOUT_NOVEMBER = f"""
WITH kept AS (FROM readings WHERE strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m') <> '2024-11')
FROM (WITH readings AS (FROM kept) FROM ({PUBLISHED_MONTHLY_BATCHES}))
"""
