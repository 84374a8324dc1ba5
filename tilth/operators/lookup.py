"""Skew-tolerant joins of per-group aggregates back onto their source rows."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

from tilth.operators.partitioning import repartition_by_size
from tilth.storage.scratch import stage

BROADCAST_BYTES_CONF = "spark.tilth.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


class GroupLookup:
    """A lookup table with one row of fixed-width aggregates per group, materialized once and reused across joins.

    The table is broadcast if its estimated size is within ``spark.tilth.broadcastBytes``. Otherwise only the skewed
    keys are broadcast: if ``n`` lookup rows fit within the limit, these are the keys that each account for more than
    ``1 / n`` of the source rows, so there are at most ``n`` of them. The remaining keys use a shuffle join.

    Args:
        aggregates: The join keys and aggregate columns, one row per group.
        keys: The join keys.
        weight: The column of ``aggregates`` that holds each group's row count.
    """

    def __init__(self, aggregates: DataFrame, keys: Sequence[str], weight: str) -> None:
        self.keys = list(keys)
        self.table = stage(aggregates, "lookup")

        broadcast_limit = int(
            aggregates.sparkSession.conf.get(
                BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        row_bytes = octet_length(concat_ws("", *keys)) + 8 * (
            len(aggregates.columns) + 1
        )
        size_stats = self.table.agg(F.sum(row_bytes), F.max(row_bytes), F.sum(weight))
        total_bytes, max_row_bytes, total_weight = size_stats.first()
        self._rows, self._heavy = total_weight, None
        if (total_bytes or 0) > broadcast_limit:
            max_broadcast_rows = max(broadcast_limit // max_row_bytes, 1)
            self._heavy = self.table.where(
                col(weight) > total_weight // max_broadcast_rows
            )

    @property
    def is_broadcast(self) -> bool:
        """Whether the entire table is small enough to broadcast, avoiding a shuffle."""
        return self._heavy is None

    def where(self, condition: Column | str) -> GroupLookup:
        """Return a filtered copy of the lookup without staging it or estimating its size again."""
        filtered = copy(self)
        filtered.table = self.table.where(condition)
        filtered._heavy = None if self.is_broadcast else self._heavy.where(condition)
        return filtered

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the aggregate columns onto ``df``; they are null for unmatched rows."""
        if self.is_broadcast:
            return df.join(broadcast(self.table), self.keys, "left")
        skewed = df.join(broadcast(self._heavy), self.keys)
        non_skewed = df.join(
            broadcast(self._heavy.select(self.keys)), self.keys, "left_anti"
        )
        non_skewed, table = (
            repartition_by_size(side, self._rows, *self.keys)
            for side in (non_skewed, self.table)
        )
        return skewed.unionByName(non_skewed.join(table, self.keys, "left"))
