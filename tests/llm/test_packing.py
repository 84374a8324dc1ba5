"""Tests for sequence packing: reassembled pieces must exactly match the tokenizer's output."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, normalizers

from tests.llm.samples import (
    WORD_BPE,
    read_column_by_id,
    get_corpus_dir,
    documents,
    encode_texts,
    sort_and_validate_pieces,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tilth.llm import queries, tokens
from tilth.llm.packing import assemble_sequences, pack_documents
from tilth.llm.tokens import (
    load_encoder,
    pack_ids,
    read_tokenizer_definition,
    get_tokenizer_path,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 20_000)
    rng = random.Random(1)
    characters = list(map(chr, range(0x180)))
    fragments = [
        *"   \n'.,Σ́̌ K水J",
        "'s",
        "'LL",
        "the",
        "Ab",
        "12",
        "<|endoftext|>",
        "\U0001f331",
    ]
    texts = [f"{character} A{character}b{character}." for character in characters]
    texts += [
        "".join(rng.choices(characters + fragments * 40, k=9)) for _ in range(3000)
    ]
    encode = load_encoder(read_tokenizer_definition(get_tokenizer_path(name)))
    assert isinstance(encode.__self__, tokens._WordCache)
    for text, ids in zip(texts, encode_texts(texts, get_tokenizer_path(name))):
        assert encode(text.encode()) == pack_ids(ids), repr(text)


def test_fallback_encoder_tokenizes_full_text_without_truncation():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    text = "one two three four"
    tokenizer.normalizer = normalizers.Replace("e t", "-")
    expected = tokenizer.encode(text).ids
    tokenizer.enable_truncation(2)
    assert load_encoder(tokenizer.to_str())(text.encode()) == pack_ids(expected)


def test_edge_case_rows_round_trip(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).repartition(3)
    packed_df = pack_documents(docs, WORD_BPE, end_id=70_000, sequence_tokens=100)
    pieces = sort_and_validate_pieces(packed_df.collect(), 100)
    reassembled = []
    for piece in pieces:
        if piece.start == 0:
            reassembled.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reassembled[-1][0],
            len(reassembled[-1][2]),
        )
        reassembled[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    doc_ids, texts = zip(*make_edge_case_rows())
    expected = [
        (doc_id, len(ids) + 1, *ids, 70_000)
        for doc_id, ids in zip(doc_ids, encode_texts(texts))
    ]
    assert Counter(
        (doc_id, token_count, *ids) for doc_id, token_count, ids in reassembled
    ) == Counter(expected)

    sequences = sorted(
        assemble_sequences(packed_df, pad_id=258, sequence_tokens=100).collect()
    )
    padding = pack_ids([258] * (100 - sequences[-1].tokens))
    assert (
        b"".join(row.ids for row in sequences)
        == b"".join(piece.ids for piece in pieces) + padding
    )
    boundaries = [
        (piece.offset, piece.length, piece.doc_id, piece.start) for piece in pieces
    ]
    assert [boundary for row in sequences for boundary in row.boundaries] == boundaries


def test_tokens_are_not_shuffled(spark, capsys):
    pack_documents(documents(spark, [(1, "text")]), WORD_BPE, end_id=2).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_empty_table(spark):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), WORD_BPE, end_id=2), pad_id=0
        ).collect()
        == []
    )


def test_packed_pieces_query_packs_each_token_exactly_once(spark):
    texts = read_column_by_id(get_corpus_dir("sf0.001"), "documents", "text")
    tokens_by_doc = {
        doc_id: [*ids, 2]
        for doc_id, ids in zip(texts, encode_texts(list(texts.values())))
    }
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in sort_and_validate_pieces(
        queries.packed_pieces(spark, get_corpus_dir("sf0.001")).collect(), 4096
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(token_ids[piece.start : piece.start + piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
