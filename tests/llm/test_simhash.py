"""Tests for SimHash grouping against a brute-force pairwise comparison in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.compare import rows_of
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    read_column_by_id,
    get_corpus_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    find_component_roots,
    with_conflicting_columns,
)
from tests.samples import make_arrow_table, make_dataframe
from tilth.llm import queries
from tilth.llm.components import connected_components
from tilth.llm.hamming import find_group_leaders, find_near_pairs
from tilth.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tilth.schema import BIGINT, struct


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(column))) for column in zip(*hash_bits)
        ),
        2,
    )


def make_clustered_fingerprints(count: int, seed: int, centres: int = 4) -> list[int]:
    """Generate distinct fingerprints, each a few bit flips away from a random cluster center."""
    rng = random.Random(seed)
    centroids = [rng.getrandbits(64) for _ in range(centres)]
    fingerprints = set()
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(0, 64, 3), rng.randint(2, 7))
        fingerprints.add(rng.choice(centroids) ^ sum(1 << bit for bit in flipped_bits))
    return rng.sample(sorted(fingerprints), count)


def brute_force_near_pairs(
    fingerprints: list[int], radius: int = 3
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
@pytest.mark.parametrize("bounds", [[0, 300], [0, 1, 2, 64, 65, 129, 190, 300]])
def test_bit_sliced_search_matches_brute_force_per_bucket(radius, bounds):
    fingerprints = make_clustered_fingerprints(298, radius) + [2**64 - 1] * 2
    bucket_ids = np.searchsorted(bounds, range(300), side="right")
    expected = [
        (i, j)
        for i, j in brute_force_near_pairs(fingerprints, radius)
        if bucket_ids[i] == bucket_ids[j]
    ]
    args = np.array(fingerprints, dtype=np.uint64), np.array(bounds), radius
    assert (
        sorted(pair for batch in find_near_pairs(*args) for pair in zip(*batch))
        == expected
    )
    assert dict(enumerate(find_group_leaders(*args))) == find_component_roots(
        range(300), expected
    )


def test_splitting_oversized_buckets_preserves_components(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    fingerprints = make_clustered_fingerprints(500, seed=5, centres=2)
    signed = np.array(fingerprints, dtype=np.uint64).view(np.int64).tolist()
    links = link_fingerprints(
        make_dataframe(spark, zip(signed), struct(fingerprint=BIGINT)), bucket_rows=20
    ).collect()
    expected = find_component_roots(
        signed,
        [(signed[i], signed[j]) for i, j in brute_force_near_pairs(fingerprints)],
    )
    assert find_component_roots(signed, links) == expected
    assert 10 < len(set(expected.values())) < 400


def test_connected_components_of_shuffled_path_star_and_edge_case_links(spark):
    path = random.Random(1).sample(range(24), 24)
    links = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(100, 160)],
        (-5, -7),
        (-7, -5),
        (500, 500),
    ]
    actual = connected_components(
        make_dataframe(spark, [*links, (None, 3)], struct(one=BIGINT, other=BIGINT))
    ).collect()
    expected = find_component_roots({node for link in links for node in link}, links)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_query_matches_brute_force(spark, tmp_path):
    texts = read_column_by_id(get_corpus_dir(), "documents", "text")
    texts |= {
        -1 - i: f"{generate_text(1, 600)} {generate_text(2, i)}" for i in range(60)
    }
    pq.write_table(
        make_arrow_table(texts.items(), DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    ids = list(texts)
    fingerprints = list(map(fingerprint, texts.values()))
    root_by_id = find_component_roots(
        ids, [(ids[i], ids[j]) for i, j in brute_force_near_pairs(fingerprints)]
    )
    expected = [
        (doc_id, f"{value:016x}", root_by_id[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    ]
    assert rows_of(queries.simhash_groups(spark, str(tmp_path))) == Counter(expected)
    assert len(set(root_by_id.values())) < len(set(fingerprints))


def test_groups_edge_case_rows(spark):
    groups = near_duplicate_groups(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    rows = [(doc_id, fingerprint(text)) for doc_id, text in make_edge_case_rows()]
    first_id_by_fingerprint = {value: doc_id for doc_id, value in reversed(rows)}
    expected = [
        (doc_id, value, first_id_by_fingerprint[value]) for doc_id, value in rows
    ]
    assert Counter(
        (doc_id, value % 2**64, group) for doc_id, value, group in groups
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(50, 3000)
    rows = [
        *make_edge_case_rows(),
        (51, long_text + " end"),
        (50, long_text),
        (52, long_text.upper().replace("Ü", "ü").replace(" ", "\n")),
    ]
    duplicate_rows = [
        (2, ""),
        rows[2],
        (9, generate_text(9)),
        (None, generate_text(9)),
        rows[-3],
        rows[-1],
    ]
    expected = documents(spark, (Counter(rows) - Counter(duplicate_rows)).elements())
    docs = with_conflicting_columns(documents(spark, rows))
    assert rows_of(drop_near_duplicates(docs)) == rows_of(
        with_conflicting_columns(expected)
    )


def test_texts_are_shuffled_once_without_sort_when_rows_are_distinct(spark, capsys):
    expected = [
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(3)),
        (4, None),
    ]
    result = drop_near_duplicates(
        documents(
            spark, [*expected, (2, generate_text(1)), (None, generate_text(2)), (5, "")]
        )
    )
    result.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and plan.count("Exchange hashpartitioning") == 2
    assert rows_of(result) == Counter(expected)


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
