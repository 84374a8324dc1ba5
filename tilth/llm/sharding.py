"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Linked documents are first distributed evenly. Each iteration proposes moving them to the shard that holds most of
their neighbours, and approves as many moves as the shard size limits allow. Unlinked documents do not affect the
edge cut, so they are assigned last to balance the shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    stack,
    struct,
    unhex,
    when,
    xxhash64,
)

from tilth.llm.joins import attach
from tilth.llm.texts import encode_utf8
from tilth.storage.scratch import stage

# Number of hash buckets for running totals, and approximate number of groups in which moves are approved.
_BUCKETS = 8192
_MOVE_GROUPS = 16384


def with_size_and_digest(docs: DataFrame) -> DataFrame:
    """Add the text's ``size`` (UTF-8 bytes plus one for a separator) and SHA-256 ``digest``, treating null as empty."""
    return docs.withColumns(
        {
            "size": length(encode_utf8()).cast("long") + 1,
            "digest": unhex(sha2(encode_utf8(), 256)),
        }
    )


def link_duplicates(docs: DataFrame, key_col: str) -> DataFrame:
    """Return edges (``doc_id``, ``neighbour``) from each duplicate to the smallest id with the same key.

    Values of ``key_col`` should be short. Null keys are ignored.
    """
    doc_keys = docs.select("doc_id", col(key_col).alias("key")).dropna()
    groups = doc_keys.groupBy("key").agg(
        F.min("doc_id").alias("neighbour"), F.count("*").alias("members")
    )
    linked = attach(
        doc_keys, stage(groups.where(col("members") > 1), "groups"), "key", "members"
    )
    return linked.where(col("doc_id") != col("neighbour")).select("doc_id", "neighbour")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = 0.02,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive zero-based position within its shard.

    Every row is assigned exactly once. Rows that share a linked ``doc_id`` move together; other duplicate rows and
    rows with a null id are assigned individually. A null size counts as 1. A group too large for a shard fills one
    and overflows into others. Ties are broken by a hash of the id, so the result does not depend on the input
    partitioning. Existing ``shard`` and ``slot`` columns are replaced.

    Args:
        docs: Rows with ``doc_id`` and ``size``. Other columns pass through several shuffles, so drop the text first.
        links: An edge list with two id columns. Direction, duplicates, self-loops and null or unknown ids are ignored.
        shards: Number of shards.
        slack: Fraction by which a shard's size may deviate from the mean to co-locate neighbours. Only used when
            there are too few unlinked documents to balance the shards.
        tolerance: Convergence threshold. Stop once an iteration reduces the cut by at most this fraction of all edges.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = coalesce(col("size").cast("long"), lit(1)).alias("size")
    df = stage(
        docs.drop("shard", "slot").select("doc_id", size, struct("*").alias("row")),
        "sizes",
    )
    row_count, total_bytes = df.agg(
        F.count("*"), coalesce(F.sum("size"), lit(0))
    ).first()

    assignments, loads = _propagate_labels(
        df, links, shards, total_bytes, slack, tolerance
    )
    joined = stage(
        attach(
            df, assignments.select("doc_id", "rows", "shard"), "doc_id", "rows"
        ).drop("rows"),
        "shards",
    )
    balanced = stage(
        _balance_shards(joined, loads, total_bytes, total_bytes / max(row_count, 1)),
        "shards",
    )
    numbered = _running_total(balanced, lit(1), ["shard"], max(_BUCKETS // shards, 1))
    return numbered.select("row.*", "shard", col("before").alias("slot"))


def approve_move_groups(
    sources: np.ndarray,
    targets: np.ndarray,
    sizes: np.ndarray,
    loads: np.ndarray,
    floor: float,
    capacity: float,
) -> np.ndarray:
    """Return a mask of the groups allowed to move from source to target shard. Input must be in ascending priority.

    All groups are initially approved, so that opposite moves offset each other. A shard that would exceed ``capacity``
    rejects its lowest-priority incoming moves, and one that would fall below ``floor`` rejects its lowest-priority
    outgoing moves. A shard that is already out of bounds may remain so, but cannot get worse.
    """
    shards = len(loads)
    approved = np.ones(len(sizes), dtype=bool)
    new_loads = (
        loads
        + np.bincount(targets, sizes, shards)
        - np.bincount(sources, sizes, shards)
    )
    min_loads = np.minimum(loads, floor)
    max_loads = np.maximum(loads, capacity)
    incoming = [iter(np.flatnonzero(targets == shard)) for shard in range(shards)]
    outgoing = [iter(np.flatnonzero(sources == shard)) for shard in range(shards)]
    while len(
        out_of_bounds := np.flatnonzero(
            (new_loads > max_loads) | (new_loads < min_loads)
        )
    ):
        shard = out_of_bounds[0]
        group = next(
            i
            for i in (incoming if new_loads[shard] > max_loads[shard] else outgoing)[
                shard
            ]
            if approved[i]
        )
        approved[group] = False
        new_loads[sources[group]] += sizes[group]
        new_loads[targets[group]] -= sizes[group]
    return approved


def _propagate_labels(
    df: DataFrame,
    links: DataFrame,
    shards: int,
    total_bytes: int,
    slack: float,
    tolerance: float,
) -> tuple[DataFrame, np.ndarray]:
    """Return the shard assignments of linked documents and their total bytes per shard.

    Each iteration reduces the edge cut, so the loop terminates.
    """
    links = links.toDF("one", "other").where(col("one") != col("other"))
    bidirectional = stack(lit(2), "one", "other", "other", "one").alias(
        "doc_id", "neighbour"
    )
    edges = stage(links.select(bidirectional).distinct(), "edges")
    nodes = df.groupBy("doc_id").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    nodes = stage(
        nodes.join(edges.groupBy("doc_id").agg(F.count("*").alias("degree")), "doc_id"),
        "nodes",
    )
    linked_bytes, total_degree = (
        value or 0 for value in nodes.agg(F.sum("size"), F.sum("degree")).first()
    )

    capacity = max(total_bytes, linked_bytes * (1 + slack)) / shards
    floor = (
        linked_bytes * (1 - slack) / shards if capacity > total_bytes / shards else 0
    )
    assignments = stage(
        _distribute_rows(nodes, np.full(shards, linked_bytes / shards)), "homes"
    )
    loads = _compute_shard_loads(assignments, shards)
    for iteration in count():
        proposals = _propose_moves(
            assignments, edges, iteration, max(_MOVE_GROUPS // shards**2, 1)
        )
        if proposals is None:
            break
        groups = proposals.groupBy("shard", "target", "lot").agg(
            F.sum("size").alias("size"), F.sum("gain").alias("gain")
        )
        groups = groups.withColumn(
            "worth", col("gain") / greatest("size", lit(1))
        ).toArrow()
        groups = groups.sort_by(
            [(name, "ascending") for name in ("worth", "lot", "shard", "target")]
        )
        sources, targets, sizes, gains = (
            groups[name].to_numpy() for name in ("shard", "target", "size", "gain")
        )
        approved = approve_move_groups(sources, targets, sizes, loads, floor, capacity)
        if approved.any():
            approved_keys = df.sparkSession.createDataFrame(
                groups.filter(approved).select(["shard", "target", "lot"])
            )
            moves = proposals.join(
                broadcast(approved_keys), approved_keys.columns
            ).select("doc_id", "target")
            updated = assignments.join(moves, "doc_id", "left").withColumn(
                "shard", coalesce("target", "shard")
            )
            assignments = stage(updated.drop("target"), "homes")
            loads += np.bincount(targets, sizes * approved, shards) - np.bincount(
                sources, sizes * approved, shards
            )
        if gains[approved].sum() <= tolerance * total_degree / 2:
            break
    return assignments, loads


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, iteration: int, num_groups: int
) -> DataFrame | None:
    """Return proposed moves with ``target``, ``gain`` and move group (``lot``), or None if no move reduces the cut.

    When two neighbours are both candidates, only one is proposed, to prevent them from swapping shards indefinitely.
    Even iterations prefer the lower degree, so that a star graph converges in one step. Odd iterations prefer the
    higher degree, so that a hub can leave a full shard.
    """
    neighbours = assignments.select(
        col("doc_id").alias("neighbour"), col("shard").alias("target"), "degree"
    )
    votes = (
        attach(edges, neighbours, "neighbour", "degree")
        .dropna()
        .groupBy("doc_id", "target")
        .count()
    )
    vote_counts = votes.join(assignments, "doc_id").groupBy(
        "doc_id", "shard", "size", "degree"
    )
    vote_counts = vote_counts.agg(
        F.max(
            struct("count", xxhash64("doc_id", "target", lit(iteration)), "target")
        ).alias("best"),
        F.sum(when(col("target") == col("shard"), col("count")).otherwise(0)).alias(
            "at_home"
        ),
    )
    gain = (col("best.count") - col("at_home")).alias("gain")
    candidates = vote_counts.select(
        "doc_id", "shard", "size", "degree", "best.target", gain
    ).where(col("gain") > 0)
    candidates = stage(candidates, "wishes")
    if not candidates.count():
        return None

    doc_hash = xxhash64(lit(iteration), "doc_id")
    rank = struct(col("degree") * (-1 if iteration % 2 else 1), doc_hash, "doc_id")
    ranks = candidates.select(
        col("doc_id").alias("neighbour"), "degree", rank.alias("rival")
    )
    min_ranks = (
        attach(edges, ranks, "neighbour", "degree")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("rival").alias("rival"))
    )
    proposals = candidates.join(min_ranks, "doc_id", "left").where(
        col("rival").isNull() | (rank < col("rival"))
    )
    return stage(
        proposals.drop("rival").withColumn("lot", pmod(doc_hash, lit(num_groups))),
        "requests",
    )


def _balance_shards(
    df: DataFrame, loads: np.ndarray, total_bytes: int, mean_size: float
) -> DataFrame:
    """Distribute unassigned rows over the remaining capacity, large rows first so small ones even out the loads."""
    is_unassigned = col("shard").isNull()
    is_large = col("size") > mean_size
    large_bytes = df.where(is_unassigned & is_large).agg(F.sum("size")).first()[0] or 0

    def compute_quotas(current_loads: np.ndarray, num_bytes: float) -> np.ndarray:
        free_bytes = np.maximum(total_bytes / len(current_loads) - current_loads, 0)
        return free_bytes * num_bytes / max(free_bytes.sum(), 1)

    large = stage(
        _distribute_rows(
            df.where(is_unassigned & is_large), compute_quotas(loads, large_bytes)
        ),
        "shards",
    )
    loads = loads + _compute_shard_loads(large, len(loads))
    small = _distribute_rows(
        df.where(is_unassigned & ~is_large),
        compute_quotas(loads, total_bytes - loads.sum()),
    )
    return df.where(~is_unassigned).unionByName(large).unionByName(small)


def _distribute_rows(df: DataFrame, quotas: np.ndarray) -> DataFrame:
    """Split the rows' cumulative byte range by ``quotas`` and assign each row to the shard containing its midpoint."""
    bounds = lit(np.cumsum(quotas)[:-1])
    midpoint = col("before") + col("size") / 2
    with_offsets = _running_total(df, col("size"), [], _BUCKETS)
    return with_offsets.withColumn(
        "shard", F.size(F.filter(bounds, lambda bound: bound <= midpoint))
    ).drop("before")


def _running_total(
    df: DataFrame, amount: Column, group_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group, in a deterministic pseudo-random order.

    Only the bucket totals are brought into one partition, so no window over the rows spans more than one bucket.
    """
    keys = [*group_cols, "bucket"]
    df = df.withColumn("bucket", pmod(xxhash64("doc_id", "size"), lit(num_buckets)))
    totals = df.groupBy(*keys).agg(F.sum(amount).alias("total"))
    cumulative_total = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("bucket")
    )
    offsets = totals.select(*keys, (cumulative_total - col("total")).alias("before"))
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy("doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("before") + F.sum(amount).over(bucket_window) - amount
    return (
        df.join(broadcast(offsets), keys)
        .withColumn("before", prefix_sum)
        .drop("bucket")
    )


def _compute_shard_loads(df: DataFrame, shards: int) -> np.ndarray:
    totals = df.groupBy("shard").agg(F.sum("size").alias("size")).toArrow()
    return np.bincount(
        totals["shard"].to_numpy(), totals["size"].to_numpy(), shards
    ).astype(float)
