"""Approximate nearest neighbour search by cosine similarity, merging results from one HNSW graph per bounded shard.

Input rows have ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is null or its
vector is null, zero, or has a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically
greatest valid vector. Vectors of different dimensions are never neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tilth.llm.arrays import lengths_to_offsets, get_parent_indices, ranges, rank_in_run
from tilth.llm.hnsw import NO_NODE, HnswGraph
from tilth.llm.joins import attach
from tilth.schema import BIGINT, DOUBLE, INT, struct
from tilth.storage.parquet import parquet_writer
from tilth.storage.scratch import create_scratch_folder, stage

# One row per shard. Identical vectors share a node, and ``id_bounds`` holds each node's offsets into ``ids``.
INDEX_SCHEMA = struct(
    dimension=INT,
    shard=BIGINT,
    ids=ArrayType(BIGINT),
    id_bounds=ArrayType(BIGINT),
    vectors=ArrayType(DOUBLE),
    layer_sizes=ArrayType(INT),
    neighbours=ArrayType(INT),
)

SHARD_BYTES = 32 << 20

_SMALL_SHARD_ROWS = 10_000
_TARGET_SHARDS = 256
_CANDIDATE_SCHEMA = struct(query_id=BIGINT, vec_id=BIGINT, score=DOUBLE)
# Nodes within this distance of the top-k cutoff are also rescored exactly, so rounding error cannot break a tie.
_ROUNDING_TOLERANCE = 1e-4


def build_index(
    vectors: DataFrame,
    folder: str | None = None,
    shard_rows: int | None = None,
    links: int = 16,
    beam: int = 100,
) -> DataFrame:
    """Index all valid vectors, write the graphs to Parquet and return them with ``INDEX_SCHEMA``.

    Args:
        vectors: The rows to index.
        folder: A new output folder for the index. Defaults to a scratch folder.
        shard_rows: The mean number of vectors per shard, which one task holds in memory. Vectors are hash-partitioned
            by id, so duplicate vectors do not cause skew. Every query searches every shard, so by default the shard
            size grows with the input, up to ``SHARD_BYTES``, once there are enough shards for cluster parallelism.
        links: The number of neighbours to select for each new node; at least 2.
        beam: The number of candidates to select those neighbours from.
    """
    if links < 2 or beam < 1 or (shard_rows or 1) < 1:
        raise ValueError("an index needs two links or more, a beam and rows in a shard")
    spark = vectors.sparkSession
    folder = folder or create_scratch_folder(spark, "index").path
    target_rows = greatest(col("rows") / _TARGET_SHARDS, lit(_SMALL_SHARD_ROWS))
    default_shard_rows = least(target_rows, ceil(SHARD_BYTES / 8 / col("dimension")))
    sharded, _ = _assign_groups(vectors, "shard", shard_rows or default_shard_rows)

    def build(rows: pa.Table) -> pa.Table:
        return _build_shard(rows, links, beam)

    graphs = sharded.groupBy("dimension", "shard").applyInArrow(build, INDEX_SCHEMA)
    # Write one row per row group: each row is an entire graph, and a scan loads a full row group into memory.
    parquet_writer(graphs).option("parquet.block.row.count.limit", 1).save(folder)
    return spark.read.schema(INDEX_SCHEMA).parquet(folder)


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 200,
    block_rows: int = 10_000,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact cosine similarity in double precision, and ties go to the smaller id. A query never matches
    its own id, and returns fewer than ``k`` rows if there are not enough candidates.

    Args:
        index: The output of :func:`build_index`.
        queries: The query vectors, in the same format as the indexed vectors.
        k: The number of neighbours to return per query.
        beam: The search beam width in each shard. Larger values are slower but improve recall.
        block_rows: The mean number of queries searched against one shard per UDF call.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    blocks, block_counts = _assign_groups(queries, "block", block_rows)
    shard_counts = index.groupBy("dimension").agg((F.max("shard") + 1).alias("groups"))
    shard_counts = stage(
        shard_counts.join(block_counts.drop("groups"), "dimension"), "shards"
    )
    group_id = explode(sequence(lit(0).cast("long"), col("groups") - 1))
    shard_queries = attach(blocks, shard_counts, "dimension", "rows").select(
        *blocks.columns, group_id.alias("shard")
    )
    graphs = attach(index, block_counts, "dimension", "rows").select(
        *index.columns, group_id.alias("block")
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, max(beam, k + 1))

    keys = ["dimension", "shard", "block"]
    candidates = (
        shard_queries.groupBy(*keys)
        .cogroup(graphs.groupBy(*keys))
        .applyInArrow(search, _CANDIDATE_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return is_finite & exists(vector, lambda component: component != 0)


def _assign_groups(
    vectors: DataFrame, group_column: str, group_rows: Column | int
) -> tuple[DataFrame, DataFrame]:
    """Return the valid vectors with ``dimension`` and a group id, and per-dimension ``rows`` and ``groups`` counts."""
    valid = vectors.where(
        col("vec_id").isNotNull() & _is_valid_vector(col("embedding"))
    )
    valid = valid.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    valid = stage(valid.withColumn("dimension", size("embedding")), "vectors")
    counts = valid.groupBy("dimension").agg(count("*").alias("rows"))
    counts = stage(
        counts.withColumn("groups", ceil(col("rows") / group_rows)), "dimensions"
    )
    group_id = pmod(xxhash64("vec_id"), col("groups")).alias(group_column)
    return (
        attach(valid, counts, "dimension", "rows").select(*valid.columns, group_id),
        counts,
    )


def _to_scaled_matrix(rows: pa.Table, column: str) -> np.ndarray:
    """Return the vectors as a matrix, each scaled by a power of two to avoid overflow without changing cosines."""
    vectors = (
        pc.list_flatten(rows[column])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, rows["dimension"][0].as_py())
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _build_shard(rows: pa.Table, links: int, beam: int) -> pa.Table:
    distinct, inverse = np.unique(
        _to_scaled_matrix(rows, "embedding"), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(distinct))
    vectors = distinct[permutation]
    node_ids = np.argsort(permutation)[inverse.ravel()]
    ids = rows["vec_id"].to_numpy()
    graph = HnswGraph.build(vectors / _norms(vectors)[:, None], links, beam)
    shard = {
        "dimension": rows["dimension"][0].as_py(),
        "shard": rows["shard"][0].as_py(),
        "ids": ids[np.lexsort((ids, node_ids))],
        "id_bounds": lengths_to_offsets(np.bincount(node_ids)),
        "vectors": vectors.ravel(),
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
    }
    return pa.Table.from_pylist([shard], to_arrow_schema(INDEX_SCHEMA))


def _search_shard(block: pa.Table, shard: pa.Table, k: int, beam: int) -> pa.Table:
    """Return the top ``k`` candidates in one shard for each query in a block."""
    schema = to_arrow_schema(_CANDIDATE_SCHEMA)
    if not len(block) or not len(shard):
        return schema.empty_table()
    array_columns = ("ids", "id_bounds", "layer_sizes", "neighbours")
    ids, id_bounds, layer_sizes, neighbours = (
        pc.list_flatten(shard[name]).to_numpy() for name in array_columns
    )
    vectors = _to_scaled_matrix(shard, "vectors")
    norms = _norms(vectors)
    id_counts = np.minimum(np.diff(id_bounds), k + 1)
    graph = HnswGraph(
        (vectors / norms[:, None]).astype(np.float32), layer_sizes.tolist(), neighbours
    )

    results = []
    for start in range(0, len(block), graph.batch):
        batch = block.slice(start, graph.batch)
        queries = _to_scaled_matrix(batch, "embedding")
        query_ids = batch["vec_id"].to_numpy()
        nearest, distances = graph.search(queries / _norms(queries)[:, None], beam)
        rows, slots = np.nonzero(
            (nearest != NO_NODE)
            & (distances <= distances[:, k, None] + _ROUNDING_TOLERANCE)
        )
        nodes = nearest[rows, slots]
        scores = (queries[rows] * vectors[nodes]).sum(axis=1) / (
            _norms(queries)[rows] * norms[nodes]
        )

        pairs = get_parent_indices(id_counts[nodes])
        query_id = query_ids[rows[pairs]]
        vec_id = ids[ranges(id_bounds[nodes], id_counts[nodes])]
        score = scores[pairs]
        order = np.lexsort((vec_id, -score, query_id))
        order = order[(query_id != vec_id)[order]]
        top_k = order[rank_in_run(query_id[order]) < k]
        results.append(
            pa.table([query_id[top_k], vec_id[top_k], score[top_k]], schema=schema)
        )
    return pa.concat_tables(results)
