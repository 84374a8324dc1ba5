"""Predefined queries over an archive directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables described in :mod:`tilth.sources.archive`. Queries that write or stream use a new
scratch directory and return the data they wrote.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL over views named after the tables. The SQL
is a reference implementation for testing the queries, written for simplicity rather than scale.
"""
