"""Test how a series table determines its number of bucket files."""

from __future__ import annotations

from pyspark import SparkContext

from tests.samples import make_dataframe
from tilth.schema import SERIES_SCHEMA
from tilth.storage.series_table import SERIES_BUCKETS_CONF, SeriesTable
from tilth.storage.table import Table


def test_bucket_count_uses_parallelism_or_config_and_is_fixed_after_first_use(
    spark, folder, set_conf, monkeypatch
):
    series_df = make_dataframe(
        spark, [(f"s{index}", "humidity") for index in range(2000)], SERIES_SCHEMA
    )

    def count_bucket_files(output_dir: str) -> int:
        return len(
            SeriesTable(Table(folder / output_dir / "table", SERIES_SCHEMA)).files_of(
                series_df
            )
        )

    monkeypatch.setattr(SparkContext, "defaultParallelism", 40)
    assert count_bucket_files("first") == 40
    set_conf(SERIES_BUCKETS_CONF, 3)
    assert (count_bucket_files("first"), count_bucket_files("second")) == (40, 3)
