"""Tests for sharding by balanced label propagation: even sizes, few cut edges and contiguous slots."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    read_column_by_id,
    get_corpus_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_dataframe
from tilth.llm import queries
from tilth.llm.sharding import (
    assign_shards,
    approve_move_groups,
    link_duplicates,
    with_size_and_digest,
)
from tilth.schema import BIGINT, struct

SIZE_SCHEMA = struct(doc_id=BIGINT, size=BIGINT)
LINK_SCHEMA = struct(one=BIGINT, other=BIGINT)


def validate_and_sum_shards(rows: list, num_shards: int) -> np.ndarray:
    """Assert that each shard's slots are contiguous and return the total bytes per shard."""
    for shard in range(num_shards):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    loads = np.bincount(
        [row.shard for row in rows], [row.size for row in rows], num_shards
    )
    assert len(loads) == num_shards
    return loads


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 2), st.integers(1, 9)),
        min_size=1,
        max_size=12,
    ),
    st.lists(st.integers(90, 110), min_size=3, max_size=3),
)
def test_approved_moves_never_push_shard_load_out_of_bounds(move_groups, loads):
    sources, offsets, sizes = np.array(move_groups).T
    targets = (sources + offsets) % 3
    loads = np.array(loads, dtype=float)
    moved_sizes = sizes * approve_move_groups(
        sources, targets, sizes, loads, floor=95, capacity=105
    )
    new_loads = (
        loads
        + np.bincount(targets, moved_sizes, 3)
        - np.bincount(sources, moved_sizes, 3)
    )
    assert (np.minimum(loads, 95) <= new_loads).all() and (
        new_loads <= np.maximum(loads, 105)
    ).all()


def test_full_shards_allow_swaps_and_reject_lowest_priority_move():
    move_groups = np.array([0, 0, 1]), np.array([1, 1, 0]), np.array([5, 5, 5])
    assert approve_move_groups(
        *move_groups, np.array([50.0, 50.0]), floor=0, capacity=50
    ).tolist() == [False, True, True]


def test_query_colocates_duplicate_texts_in_balanced_shards(spark):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_column_by_id(
            get_corpus_dir(), "documents", "text"
        ).items()
    }
    rows = queries.balanced_shards(spark, get_corpus_dir()).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert Counter((*row[:4], row.grown_shard) for row in rows) == Counter(expected)
    loads = validate_and_sum_shards(rows, 16)
    assert np.abs(loads / loads.mean() - 1).max() < 0.02
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(shards_by_text) < len(rows) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )


def test_colocates_cliques_within_load_slack(spark):
    links = [
        link
        for start in range(0, 240, 4)
        for link in combinations(range(start, start + 4), 2)
    ]
    docs = make_dataframe(
        spark, [(doc_id, 10 + doc_id % 7) for doc_id in range(240)], SIZE_SCHEMA
    )
    edge_case_links = [(0, 0), (1, 0), (None, 3), (5, 404)]
    rows = assign_shards(
        docs,
        make_dataframe(spark, links + edge_case_links, LINK_SCHEMA),
        4,
        slack=0.05,
        tolerance=0.03,
    ).collect()
    loads = validate_and_sum_shards(rows, 4)
    shard_by_id = {row.doc_id: row.shard for row in rows}
    assert np.abs(loads / loads.mean() - 1).max() <= 0.05
    assert (
        len(rows) == 240
        and np.mean([shard_by_id[src] != shard_by_id[dst] for src, dst in links]) < 0.15
    )


def test_handles_edge_case_rows_and_group_exceeding_shard_capacity(spark):
    short_rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 1000]
    rows = short_rows + [
        (100 + i, generate_text(100 + i if i % 3 else 100)) for i in range(900)
    ]
    docs = with_size_and_digest(with_conflicting_columns(documents(spark, rows)))
    sharded_rows = assign_shards(
        docs, link_duplicates(docs, "digest"), 8, tolerance=0.05
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert {(row.before, row.bucket, row.row, row.rows) for row in sharded_rows} == {
        ("mine",) * 4
    }
    loads = validate_and_sum_shards(sharded_rows, 8)
    assert np.abs(loads / loads.mean() - 1).max() < 0.02
    duplicates_per_shard = Counter(
        row.shard for row in sharded_rows if row.text == generate_text(100)
    )
    assert (
        max(duplicates_per_shard.values()) * len(generate_text(100).encode())
        > 0.9 * loads.mean()
    )


def test_huge_and_null_sizes_without_links(spark):
    docs = make_dataframe(spark, [(1, 10**12), (2, None), (3, 5)], SIZE_SCHEMA)
    rows = assign_shards(docs, make_dataframe(spark, [], LINK_SCHEMA), 1).collect()
    assert sorted(row[:3] for row in rows) == [(1, 10**12, 0), (2, None, 0), (3, 5, 0)]
    assert sorted(row.slot for row in rows) == [0, 1, 2]


def test_empty_table(spark):
    assert (
        assign_shards(
            make_dataframe(spark, [], SIZE_SCHEMA),
            make_dataframe(spark, [(1, 2)], LINK_SCHEMA),
            16,
        ).collect()
        == []
    )
