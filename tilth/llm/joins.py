"""Skew-aware joins of per-group results onto rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

HEAVY_GROUPS = 1024


def get_heavy_groups(groups: DataFrame, key: str, weight: str) -> DataFrame:
    """Return the top ``HEAVY_GROUPS`` groups by ``weight``. No other exceeds ``1 / HEAVY_GROUPS`` of the total."""
    return groups.orderBy(desc(weight), key).limit(HEAVY_GROUPS)


def attach(rows: DataFrame, groups: DataFrame, key: str, weight: str) -> DataFrame:
    """Left-join ``groups``, which has one fixed-width row per ``key``, onto ``rows``.

    ``weight`` names the column holding each group's row count. To limit skew, the ``HEAVY_GROUPS`` largest groups use
    a broadcast join, so no shuffled join key has more than ``1 / HEAVY_GROUPS`` of the rows. Both inputs are scanned
    more than once and should be materialized.
    """
    heavy_groups = broadcast(get_heavy_groups(groups, key, weight))
    remaining_rows = rows.join(heavy_groups, key, "left_anti")
    return rows.join(heavy_groups, key).unionByName(
        remaining_rows.join(groups, key, "left")
    )
