"""Validate upload files individually so that a bad file never fails a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tilth.schema import BIGINT, READING_COLUMNS, STRING, struct
from tilth.sources import file_tasks
from tilth.sources.uploads import FILE_SCHEMA, plan_file_splits, run_file_task

INTEGER_KINDS = ("integer", "wide integer")
NUMBER_KINDS = (*INTEGER_KINDS, "float", "other number")

# The Parquet type kinds that can be cast to each reading column.
ACCEPTED_TYPE_KINDS = {
    "sensor_id": ("text", *INTEGER_KINDS),
    "timestamp": ("text", "timestamp"),
    "reading_type": ("text",),
    "value": NUMBER_KINDS,
    "battery_level": NUMBER_KINDS,
}

_COLUMNS_TYPE = ArrayType(struct(name=STRING, kind=STRING))
_SCAN_RESULT_SCHEMA = struct(
    FILE_SCHEMA,
    folder=STRING,
    columns=_COLUMNS_TYPE,
    footer_rows=BIGINT,
    rows_read=BIGINT,
    error=STRING,
)
_STATUS_SCHEMA = struct(status=STRING, reason=STRING, num_rows=BIGINT, error=STRING)

VALIDATION_RESULT_SCHEMA = struct(
    FILE_SCHEMA, _STATUS_SCHEMA, folder=STRING, columns=_COLUMNS_TYPE
)
QUARANTINE_SCHEMA = struct(struct(path=STRING), _STATUS_SCHEMA)


def scan_splits(
    splits_df: DataFrame,
    data_schema: StructType = struct(),
    accepted_only: bool = False,
    pages: bool = True,
) -> DataFrame:
    """Decode file splits once, returning data rows with their ``path`` and one ``finding`` row per split.

    Args:
        splits_df: Output of :func:`~tilth.sources.uploads.plan_file_splits`.
        data_schema: The columns to convert. If empty, only the ``finding`` rows are returned.
        accepted_only: Omit data rows from files with missing or incompatible reading columns.
        pages: Whether to read the data pages as well as the footers.
    """
    schema = struct(struct(path=STRING), data_schema, finding=_SCAN_RESULT_SCHEMA)
    accepted_kinds = ACCEPTED_TYPE_KINDS if accepted_only else {}
    return run_file_task(
        splits_df,
        file_tasks.scan_pieces,
        schema,
        check_pages=pages,
        accepted=accepted_kinds,
    )


def read_footers(files_df: DataFrame) -> DataFrame:
    """Return each file's top-level ``columns`` and ``footer_rows``, both null if the footer is unreadable."""
    return scan_splits(
        plan_file_splits(files_df).where(col("piece") == 0), pages=False
    ).select("finding.*")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Read and validate every file in full, discarding its data rows. See :func:`get_validation_results`."""
    return get_validation_results(scan_splits(plan_file_splits(files_df)))


def get_validation_results(scanned_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Summarize :func:`scan_splits` output per file: ``status``, ``reason`` (null if loaded) and any ``aggregates``.

    The first matching rule applies: ``unreadable`` (failed), ``missing_columns`` (failed), ``empty`` (skipped),
    ``bad_type`` (failed). Extra columns, column order and dirty values never fail validation.
    """
    file_stats_df = scanned_df.groupBy("path").agg(
        *[
            F.max(f"finding.{name}").alias(name)
            for name in _SCAN_RESULT_SCHEMA.names
            if name not in ("path", "rows_read")
        ],
        F.sum("finding.rows_read").alias("rows_read"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )

    is_readable = col("error").isNull() & (col("rows_read") == col("footer_rows"))
    reason = (
        when(~is_readable, "unreadable")
        .when(size(missing_columns()) > 0, "missing_columns")
        .when(col("footer_rows") == 0, "empty")
        .when(size(incompatible_columns()) > 0, "bad_type")
    )
    status = (
        when(col("reason").isNull(), "loaded")
        .when(col("reason") == "empty", "skipped")
        .otherwise("failed")
    )
    return (
        file_stats_df.withColumns(
            {"reason": reason, "num_rows": when(is_readable, col("footer_rows"))}
        )
        .withColumn("status", status)
        .select(*VALIDATION_RESULT_SCHEMA.names, *aggregates)
    )


def is_loaded() -> Column:
    """Return whether a file passed validation."""
    return col("status") == "loaded"


def missing_columns() -> Column:
    """Return the reading columns missing from a file, matched by exact name and sorted alphabetically."""
    return array_except(lit(sorted(READING_COLUMNS)), col("columns.name"))


def incompatible_columns() -> Column:
    """Return the reading columns in a file that cannot be cast to the expected type."""
    accepted = [
        f"{name}:{kind}"
        for name, kinds in ACCEPTED_TYPE_KINDS.items()
        for kind in kinds
    ]

    def is_incompatible(column: Column) -> Column:
        return column["name"].isin(*READING_COLUMNS) & ~concat_ws(
            ":", column["name"], column["kind"]
        ).isin(accepted)

    return array_distinct(F.filter("columns", is_incompatible)["name"])


def validate_schemas(footers_df: DataFrame) -> DataFrame:
    """Report for each file whether its footer is ``readable``, its ``missing_columns``, and whether it ``passed``."""
    is_readable = col("footer_rows").isNotNull()
    missing = when(is_readable, array_join(missing_columns(), ","))
    return footers_df.select(
        "path",
        is_readable.alias("readable"),
        missing.alias("missing_columns"),
        (is_readable & (missing == "")).alias("passed"),
    )


def summarize_schema_drift(footers_df: DataFrame) -> DataFrame:
    """Return file counts, row counts, and first and last arrival times per column name and type kind."""

    def normalize_column(column: Column) -> Column:
        kind = (
            when(column["kind"].isin(*INTEGER_KINDS), "integer")
            .when(column["kind"].isin("text", "float", "timestamp"), column["kind"])
            .otherwise("other")
        )
        return F.struct(column["name"].alias("column_name"), kind.alias("kind"))

    return (
        footers_df.select(
            "arrived_at",
            "footer_rows",
            inline(array_distinct(transform("columns", normalize_column))),
        )
        .groupBy(
            "column_name",
            "kind",
            col("column_name").isin(*READING_COLUMNS).alias("required"),
        )
        .agg(
            count("*").alias("file_count"),
            F.sum("footer_rows").alias("row_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def ingest_metrics(validation_df: DataFrame) -> DataFrame:
    """Return a single row counting loaded files and their rows, and failed files and their readable rows."""
    is_failed = col("status") == "failed"
    return validation_df.agg(
        count_if(is_loaded()).alias("files_loaded"),
        F.sum(when(is_loaded(), col("num_rows"))).alias("rows_loaded"),
        count_if(is_failed).alias("files_failed"),
        F.sum(when(is_failed, col("num_rows"))).alias("rows_skipped"),
    ).fillna(0)
