"""Storage layer: Parquet tables, the CSV report, batch progress and scratch storage."""
