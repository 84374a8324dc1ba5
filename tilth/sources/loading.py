"""Load rows from validated upload files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    inline,
    lit,
    map_from_arrays,
    size,
    when,
)

from tilth.functions.time_text import is_malformed_timestamp
from tilth.operators.cleaning import nan_as_null
from tilth.operators.quality import TYPE_ISSUES
from tilth.schema import EXTRAS_SCHEMA, READING_SCHEMA, STRING, struct
from tilth.sources.inspection import (
    incompatible_columns,
    missing_columns,
    scan_splits,
    get_validation_results,
)
from tilth.sources.uploads import plan_file_splits
from tilth.storage.scratch import stage


class DecodedFiles:
    """Files decoded once and staged in scratch storage, providing both validation results and data rows."""

    def __init__(self, files_df: DataFrame, keep_extra_columns: bool = True) -> None:
        data_schema = (
            struct(READING_SCHEMA, EXTRAS_SCHEMA)
            if keep_extra_columns
            else READING_SCHEMA
        )
        self._scanned = stage(
            scan_splits(plan_file_splits(files_df), data_schema, accepted_only=True),
            "uploaded",
        )

    def verdicts(self) -> DataFrame:
        """Return one validation result per file."""
        return get_validation_results(self._scanned.where(col("finding").isNotNull()))

    def rows(self, validation_df: DataFrame) -> DataFrame:
        """Return all rows, with their ``path``, from the files accepted in the persisted ``validation_df``.

        Columns are matched by exact name. Integer IDs and native timestamps are cast to strings, measures are
        cast to doubles, and NaN is replaced with null.
        """
        readings_df = nan_as_null(
            self._scanned.where(col("finding").isNull()).drop("finding")
        )
        # Only a file with a valid footer and corrupt data pages can have emitted rows before failing.
        corrupt_df = validation_df.where(
            (col("reason") == "unreadable") & col("columns").isNotNull()
        ).select("path")
        return (
            readings_df
            if corrupt_df.isEmpty()
            else readings_df.join(stage(corrupt_df, "damaged"), "path", "left_anti")
        )


def with_extra_columns(df: DataFrame, sql_types: Mapping[str, str]) -> DataFrame:
    """Extract the given ``extras`` keys into typed columns, using null where a key is missing or the cast fails."""
    return df.withColumns(
        {
            name: col("extras")[name].try_cast(sql_type)
            for name, sql_type in sql_types.items()
        }
    )


def find_type_issues(files_df: DataFrame) -> DataFrame:
    """Return one row per file and column with an incompatible type or malformed timestamp strings.

    Only readable files with all required columns are reported. ``bad_values`` counts the malformed strings,
    or all non-null values if the column's type is incompatible.
    """
    validation_df = get_validation_results(
        scan_splits(
            plan_file_splits(files_df), struct(**dict.fromkeys(TYPE_ISSUES, STRING))
        ),
        cells=map_from_arrays(lit(list(TYPE_ISSUES)), array(*map(count, TYPE_ISSUES))),
        unparsable=count_if(is_malformed_timestamp(col("timestamp"))),
    )

    name = col("name")
    is_incompatible = array_contains(incompatible_columns(), name)
    has_malformed_timestamps = (
        (name == "timestamp") & (col("kind") == "text") & (col("unparsable") > 0)
    )
    issue_by_column = map_from_arrays(
        lit(list(TYPE_ISSUES)), lit(list(TYPE_ISSUES.values()))
    )
    return (
        validation_df.where(
            col("num_rows").isNotNull() & (size(missing_columns()) == 0)
        )
        .select("*", inline(array_distinct("columns")))
        .where(name.isin(*TYPE_ISSUES) & (is_incompatible | has_malformed_timestamps))
        .select(
            "path",
            name.alias("column_name"),
            issue_by_column[name].alias("issue"),
            when(is_incompatible, col("cells")[name])
            .otherwise(col("unparsable"))
            .alias("bad_values"),
        )
    )
