"""Tests for word hashing and the skew-aware join shared by the operators."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from tests.compare import assert_same_rows
from tests.llm.samples import generate_text
from tilth.llm import joins
from tilth.llm.words import Vocabulary, WordHasher

HASHER = WordHasher(stem_lengths=[3])


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aAbé1 ,_\n ’水農", max_size=12), min_size=1, max_size=5))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = HASHER([text.encode() for text in texts])
    expected = [re.findall("[水農]|[abé1]+", text.lower()) for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    all_tokens = [token for tokens in expected for token in tokens]
    assert (
        len(set(zip(all_tokens, words.hashes)))
        == len(set(all_tokens))
        == len(set(words.hashes))
    )


def test_long_text_hashes_match_concatenated_part_hashes():
    parts = [generate_text(seed, 900).encode() for seed in range(40)]
    expected = np.concatenate([HASHER([part]).hashes for part in parts])
    assert (HASHER([b"\n".join(parts)]).hashes == expected).all()


def test_only_words_longer_than_stem_length_share_a_stem():
    words = HASHER([b"farm farmer far"])
    (stems,) = words.stems
    assert stems[0] == stems[1] != words.hashes[2] and stems[2] == 0


def test_vocabulary_lookup_skips_unknown_hashes():
    hashes = np.array([9, 4, 2**63, 4, 5], dtype=np.uint64)
    assert [indices.tolist() for indices in Vocabulary(hashes[1:3]).find(hashes)] == [
        [1, 2, 3],
        [0, 1, 0],
    ]
    assert [indices.tolist() for indices in Vocabulary(hashes[:0]).find(hashes)] == [
        [],
        [],
    ]


def test_attach_matches_left_join_and_avoids_hot_key_skew(spark, set_conf, monkeypatch):
    monkeypatch.setattr(joins, "HEAVY_GROUPS", 3)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", "false")
    join_key = expr("CASE WHEN id % 3 = 0 THEN -1 WHEN id > 9 THEN id % 500 END")
    df = spark.range(6000, numPartitions=8).withColumn("key", join_key)
    key_counts = df.where("key <> 7").groupBy("key").count()
    joined = (
        joins.attach(df, key_counts, "key", "count")
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert_same_rows(joined.drop_columns("task"), df.join(key_counts, "key", "left"))
    assert np.bincount(joined["task"].to_numpy()).max() < 1000
