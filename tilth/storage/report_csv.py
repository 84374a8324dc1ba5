"""Read and write the flat ``metric,value`` report as a single CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilth.schema import DOUBLE, STRING, struct
from tilth.storage.location import Location
from tilth.storage.scratch import create_scratch_folder, scratch_scope

METRICS_SCHEMA = struct(metric=STRING, value=DOUBLE)

# Metric names end in a reading type, whose whitespace, quotes and line breaks must be preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_metrics_csv(metrics_df: DataFrame, report_file: Location) -> None:
    """Overwrite the report with ``metrics_df`` sorted by ``rank``. There are two metrics per reading type."""
    with scratch_scope():
        folder = create_scratch_folder(metrics_df.sparkSession, "report")
        sorted_df = (
            metrics_df.repartition(1)
            .sortWithinPartitions("rank", "metric")
            .select(METRICS_SCHEMA.names)
        )
        sorted_df.write.csv(folder.path, compression="none", **_CSV_OPTIONS)
        (part_file,) = [name for name in folder.children() if name.startswith("part-")]
        report_file.copy_from(folder / part_file)


def read_metrics_csv(report_file: Location) -> DataFrame:
    """Read a report into a DataFrame with ``metric`` and ``value`` columns."""
    return report_file.spark.read.csv(
        report_file.path, METRICS_SCHEMA, multiLine=True, **_CSV_OPTIONS
    )
