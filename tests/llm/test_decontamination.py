"""Tests for block-max WAND against exhaustive BM25 and for benchmark leak detection. All questions are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tests.compare import rows_of
from tests.llm.samples import (
    read_column_by_id,
    get_corpus_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_dataframe
from tilth.llm import queries, wand
from tilth.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    find_leaks,
    split_items,
)
from tilth.schema import BIGINT, STRING, struct

ITEM_SCHEMA = struct(item_id=BIGINT, question=STRING, answer=STRING)
QUESTION = "Which river runs through the old\ncapital of Zembla?"
ITEMS = [
    (1, QUESTION, "The Onhava"),
    (1, QUESTION, "The Onhava"),
    (2, generate_text(-200, 300), generate_text(-201, 100)),
    (None, None, generate_text(-202, 20)),
    (3, "...", ""),
    (4, None, None),
    *[
        (item_id, generate_text(item_id, 30), generate_text(1000 + item_id, 5))
        for item_id in range(300, 340)
    ],
]


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 0.999])
def test_wand_matches_exhaustive_bm25(threshold, monkeypatch):
    monkeypatch.setattr(wand, "_CELLS_AT_ONCE", 2000)
    rng = np.random.default_rng(1)
    entry_ids = np.repeat(np.arange(150), rng.integers(1, 30, 150))
    term_ids = rng.zipf(1.3, len(entry_ids)) % 200
    idf = rng.uniform(0.1, 5, 200)
    term_freqs = np.zeros((150, 200))
    np.add.at(term_freqs, (entry_ids, term_ids), 1)
    impacts = (
        idf
        * term_freqs
        * 2.2
        / (
            term_freqs
            + 1.2 * (0.25 + 0.75 * term_freqs.sum(axis=1, keepdims=True) / 15)
        )
    )
    query_terms = np.vstack(
        [rng.random((80, 200)) < rng.random((80, 1)), term_freqs[:20] > 0]
    )
    scores = query_terms @ impacts.T / impacts.sum(axis=1)

    batches = wand.InvertedIndex(entry_ids, term_ids, idf, mean_length=15).search(
        *np.nonzero(query_terms), threshold
    )
    hits = sorted(hit for batch in batches for hit in zip(*batch))
    assert (
        [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= threshold))) != []
    )
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


def test_detects_injected_items_with_single_or_segmented_index(spark):
    edited_words = generate_text(-200, 300).split()
    edited_words[::20] = ["other"] * 15
    reordered_text = " ".join(sorted(f"{QUESTION} the Onhava".split()))
    texts = [
        f"{generate_text(1, 50_000)} {QUESTION.upper().replace(' ', ' - ')} Answer: the “Onhava”",
        f"{QUESTION} {generate_text(2, 500)} the Onhava",
        f"{' '.join(edited_words)} {generate_text(-201, 100)} {generate_text(-202, 20)}",
        f"{generate_text(3)} the Onhava {generate_text(-200, 40)}",
        reordered_text,
        f"{generate_text(6)} {generate_text(-200, 75)}",
        *[
            f"{generate_text(4, offset)} {QUESTION} The Onhava {generate_text(5, offset % 70)}"
            for offset in range(200)
        ],
    ]
    docs = documents(spark, enumerate(texts))
    items_df = make_dataframe(spark, ITEMS, ITEM_SCHEMA)
    leaks = [
        row.leaks for row in find_leaks(docs, items_df).orderBy("doc_id").collect()
    ]
    assert [[leak[:4] for leak in doc_leaks] for doc_leaks in leaks] == [
        [(1, 1, 1, 1)],
        [(1, 9 / 11, 1, 0)],
        [(None, 1, None, 1), (2, 385 / 400, 0.95, 1)],
        [],
        [],
        [(2, 75 / 400, 0.25, 0)],
        *[[(1, 1, 1, 1)]] * 200,
    ]
    segmented_rows = (
        find_leaks(docs, items_df, ContaminationRules(index_words=1000))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.leaks for row in segmented_rows] == leaks


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = ["One. Two? Three 3.5.\n", "A line\nand more", "Only one.", "", None]
    items_df = split_items(
        make_dataframe(spark, enumerate(texts), struct(item_id=BIGINT, text=STRING))
    ).drop("item_id")
    expected = [
        ("One. Two? ", "Three 3.5.\n"),
        ("A line\n", "and more"),
        ("Only one.", ""),
        ("", ""),
        ("", ""),
    ]
    assert items_df.collect() == expected


def test_drops_contaminated_docs_and_preserves_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (9, QUESTION), (None, QUESTION)])
    )
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(make_dataframe(spark, ITEMS, ITEM_SCHEMA))
    )
    assert rows_of(clean_df) == rows_of(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )


def test_empty_tables(spark):
    assert (
        find_leaks(
            documents(spark, []), make_dataframe(spark, ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert find_leaks(
        documents(spark, [(1, "text")]), make_dataframe(spark, [], ITEM_SCHEMA)
    ).collect() == [(1, "text", [])]


def test_benchmark_leaks_query_matches_substring_search(spark):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        texts = read_column_by_id(get_corpus_dir(), table_name, "text")
        return {
            row_id: " ".join(re.findall(r"\w+", text.lower()))
            for row_id, text in texts.items()
        }

    items = read_normalized_texts("benchmark")
    expected = {
        doc_id: [n for n in sorted(items) if items[n] in text]
        for doc_id, text in read_normalized_texts("documents").items()
    }
    rows = queries.benchmark_leaks(spark, get_corpus_dir()).collect()
    assert {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in rows
    } == expected
    assert all(row.contaminated == bool(row.leaks) for row in rows) and any(
        expected.values()
    )
