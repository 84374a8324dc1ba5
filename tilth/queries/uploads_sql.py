"""Reference SQL for the ledger audit, the only upload query that does not read file contents."""

LEDGER_AUDIT = """
WITH entries AS (
    SELECT path, count(*) AS entries, max(make_timestamp(epoch_us(processed_at))) AS last_processed_at
    FROM ingest_ledger GROUP BY path
), files AS (
    SELECT path, make_timestamp(epoch_us(arrived_at)) AS arrived_at FROM landing_files
), paths AS (
    SELECT path FROM entries UNION SELECT path FROM files WHERE path LIKE '%.parquet' AND path NOT LIKE '%/%'
)
SELECT path,
       CASE WHEN last_processed_at IS NULL THEN 'pending'
            WHEN arrived_at IS NULL THEN 'missing'
            WHEN arrived_at > last_processed_at THEN 'rewritten'
            ELSE 'current' END AS state,
       coalesce(entries.entries, 0) AS entries, arrived_at, last_processed_at
FROM paths LEFT JOIN entries USING (path) LEFT JOIN files USING (path)
"""
