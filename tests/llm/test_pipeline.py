"""End-to-end pipeline tests on a corpus with one synthetic case per stage."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import rows_of
from tests.llm.samples import (
    encode_texts,
    sort_and_validate_pieces,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_arrow_table, make_dataframe
from tilth.llm.tokens import pack_ids
from tilth.schema import BIGINT, INT, STRING, struct
from tilth.storage.scratch import create_scratch_folder, stage

SCHEMA = struct(doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT)
BENCHMARK_ITEM = f"{generate_text(-500, 25)}? {generate_text(-501, 6)}."
CLEAN_DOCS = [(doc_id, generate_text(doc_id)) for doc_id in range(100, 200)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id)} zzyzx zzyzx") for doc_id in range(200, 230)
]


def add_metadata_fields(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in rows
    ]


def write_corpus(corpus_dir: Path, rows: list[tuple], items: list[tuple]) -> str:
    labels = [
        (row[0], int(row in TOXIC_DOCS))
        for row in rows
        if row in CLEAN_DOCS + TOXIC_DOCS
    ]
    pq.write_table(
        make_arrow_table(add_metadata_fields(rows), SCHEMA),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(labels, struct(doc_id=BIGINT, toxic=INT)),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table(items, struct(item_id=BIGINT, text=STRING)),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    injected_docs = [
        (1, f"{generate_text(300, 3000)} zzyzx zzyzx zzyzx"),
        (2, generate_text(300, 3000)),
        (3, generate_text(300, 3000) + " again"),
        (4, f"{generate_text(301)} {BENCHMARK_ITEM}"),
        (5, f"{generate_text(302)} write to ann@example.org"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + TOXIC_DOCS + injected_docs,
        [(1, BENCHMARK_ITEM)],
    )


def test_each_stage_consumes_previous_stage_output(
    spark, corpus, tmp_path, monkeypatch
):
    # Isolate the scratch root from other processes, because this test counts leftover directories.
    monkeypatch.setattr(
        "tilth.storage.scratch._shared_root", lambda _: f"file:{tmp_path}"
    )
    scratch_root = create_scratch_folder(spark, "probe").parent
    existing_dirs = set(scratch_root.children())
    pieces = sort_and_validate_pieces(
        corpus_pipeline.run(spark, corpus).collect(), 4096
    )
    packed_by_doc = {piece.doc_id: b"" for piece in pieces}
    for piece in pieces:
        packed_by_doc[piece.doc_id] += piece.ids
    expected = dict(
        [
            *CLEAN_DOCS,
            (2, generate_text(300, 3000)),
            (5, f"{generate_text(302)} write to [EMAIL]"),
        ]
    )
    assert packed_by_doc == {
        doc_id: pack_ids([*ids, 2])
        for doc_id, ids in zip(expected, encode_texts(list(expected.values())))
    }
    assert (
        sum(
            name.startswith("tilth-")
            for name in set(scratch_root.children()) - existing_dirs
        )
        == 1
    )


def test_stages_preserve_schema_for_edge_case_rows(spark, corpus):
    rows = add_metadata_fields([*make_edge_case_rows(), (20, "call +1 555 010 9999")])
    docs = input_df = with_conflicting_columns(make_dataframe(spark, rows, SCHEMA))
    for stage_name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, corpus), stage_name)
        assert docs.dtypes == input_df.dtypes
    output_rows = rows_of(docs.select("doc_id", "text", "n_chars"))
    assert output_rows.total() == len(rows) - 4 and {
        (1, None, 0),
        (20, "call [PHONE]", 12),
    } <= set(output_rows)
    assert (
        corpus_pipeline.pack(spark, docs, corpus).where("start = 0").count()
        == output_rows.total()
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
