"""Tests for HNSW nearest neighbour search against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType

from tests.compare import run_sql
from tests.llm.samples import get_corpus_dir, with_conflicting_columns
from tests.samples import make_dataframe
from tilth.llm import queries, queries_sql
from tilth.llm.hnsw import NO_NODE, HnswGraph
from tilth.llm.neighbours import build_index, nearest_neighbours
from tilth.schema import BIGINT, DOUBLE, struct

VECTOR_SCHEMA = struct(vec_id=BIGINT, embedding=ArrayType(DOUBLE))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("spread", [10, 0.01, 0.00001])
def test_graph_is_well_formed_and_has_high_recall_with_narrow_beam(spread):
    rng = np.random.default_rng(1)
    vectors = unit(
        rng.normal(size=(12, 24))[rng.integers(12, size=2100)]
        + rng.normal(0, spread, (2100, 24))
    )
    query_vectors = vectors[2000:]
    graph = HnswGraph.build(vectors[:2000], links=12, beam=60)
    assert graph.layer_sizes == [2000, 166, 13] and graph.neighbours.ndim == 1
    for level, size in enumerate(graph.layer_sizes):
        for node, row in enumerate(graph.layer(level).tolist()):
            neighbours = [neighbour for neighbour in row if neighbour != NO_NODE]
            assert (
                neighbours
                and len(set(neighbours) - {node}) == len(neighbours)
                and max(neighbours) < size
            )

    exact_ids = np.argsort(-query_vectors @ vectors[:2000].T, axis=1)[:, :5]
    approx_ids = graph.search(query_vectors, beam=40)[0][:, :5]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact_ids, approx_ids)
            ]
        )
        > 0.95
    )


def test_sharded_batched_search_matches_exact_ranking_with_duplicate_vectors(
    spark, tmp_path
):
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    vectors[::3] = vectors[0]
    vectors_df = make_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    build_index(vectors_df, str(tmp_path / "index"), shard_rows=150)
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert sorted(
        vec_id for shard in index_df.select("ids").collect() for vec_id in shard.ids
    ) == list(range(600))

    actual = sorted(
        nearest_neighbours(
            index_df, vectors_df.where("vec_id < 40"), k=4, block_rows=15
        ).collect()
    )
    scores = (unit(vectors)[:40, None] * unit(vectors)).sum(axis=2)
    np.fill_diagonal(scores, -np.inf)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :4]
    assert [row[:3] for row in actual] == [
        (query, rank + 1, top_k[query, rank]) for query, rank in np.ndindex(40, 4)
    ]
    assert [row.score for row in actual] == pytest.approx(
        np.take_along_axis(scores, top_k, axis=1).ravel(), abs=1e-14
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [-5.0, 0.0]),
        (3, [1e300, 1e300]),
        (2, [1e-300, -1e-300]),
    ]
    rows = [
        *valid_rows,
        (4, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = with_conflicting_columns(make_dataframe(spark, rows, VECTOR_SCHEMA))
    actual = sorted(
        nearest_neighbours(
            build_index(vectors_df, shard_rows=1), vectors_df, k=5
        ).collect()
    )
    assert {row.vec_id for row in actual[:2]} == {2, 3}
    assert [row[:3] for row in actual[2:]] == [
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 1),
        (3, 2, 2),
    ]
    assert [row.score for row in actual] == pytest.approx(
        [0.5**0.5] * 3 + [0, 0.5**0.5, 0]
    )


def test_empty_table(spark):
    empty_df = make_dataframe(spark, [], VECTOR_SCHEMA)
    assert nearest_neighbours(build_index(empty_df), empty_df, k=5).collect() == []


def test_similar_vectors_query_has_high_recall(spark):
    corpus_dir = get_corpus_dir("sf0.1")
    ground_truth = run_sql(
        queries_sql.EXACT_NEIGHBOURS,
        corpus_dir,
        embeddings=pq.read_table(f"{corpus_dir}/embeddings.parquet"),
    )
    expected = {
        (row["query_id"], row["vec_id"]): row["score"]
        for row in ground_truth.to_pylist()
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.similar_vectors(spark, corpus_dir).collect()
    }
    true_positives = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(true_positives) >= 0.98 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in true_positives
    )
