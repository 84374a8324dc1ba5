"""Tests for the toxicity classifier chain. Made-up words stand in for abusive terms."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import rows_of
from tests.llm.samples import (
    get_corpus_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_dataframe
from tilth.llm import queries
from tilth.llm.corpus import Corpus
from tilth.llm.toxicity import (
    CATEGORY_CUES,
    STEM_LENGTHS,
    ToxicityChain,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    derive_category_labels,
    train_chain,
)
from tilth.llm.training import TrainingSample, minimize
from tilth.llm.words import WordHasher
from tilth.schema import BIGINT, INT, struct

HASHER = WordHasher(STEM_LENGTHS)


def verdicts(chain: ToxicityChain, *texts: str) -> list[list[bool]]:
    return (
        chain.probabilities(HASHER([text.encode() for text in texts])).T >= 0.5
    ).tolist()


@pytest.fixture(scope="module")
def chain(spark) -> ToxicityChain:
    rows, labels = [], []
    for doc_id in range(400):
        rude = int(doc_id % 5 == 0)
        menacing = int(doc_id % 7 == 0)
        rows.append(
            (
                doc_id,
                generate_text(doc_id, 10 + 3 * doc_id)
                + " zzyzx zzyzx" * rude
                + " qwoph qwoph" * menacing,
            )
        )
        labels.append((doc_id, rude, menacing or None, rude | menacing))
    labels = make_dataframe(
        spark, labels, struct(doc_id=BIGINT, rude=INT, menacing=INT, toxic=INT)
    )
    return fit_toxicity(documents(spark, rows), labels, ["rude", "menacing", "toxic"])


def test_each_category_is_learned_and_contributes_to_final_prediction(chain):
    texts = [
        generate_text(900) + suffix for suffix in ("", " ZZYZX, zzyzx!", " qwoph qwoph")
    ]
    assert verdicts(chain, *texts) == [
        [False, False, False],
        [True, False, True],
        [False, True, True],
    ]
    assert (chain.context_weights[-1][-2:] > 1).all()


def test_detects_toxic_passage_at_end_of_long_text(chain):
    long_text = generate_text(901, 30_000)
    assert [
        predictions[-1]
        for predictions in verdicts(chain, long_text, long_text + " zzyzx" * 3)
    ] == [False, True]


def test_overfit_classifier_gets_low_weight_in_next_stage():
    # Each text is repeated many times and shares no words with the others, so labels can only be memorized.
    texts = [b"%d" % i for i in range(10, 70) for _ in range(25)]
    labels = np.array([int(text) % 2 == 0 for text in texts])
    chain = train_chain(
        TrainingSample(texts, {"first": labels, "second": labels}, np.ones(len(texts)))
    )
    assert verdicts(chain, "10", "11") == [[True, True], [False, False]]
    assert chain.context_weights[1][-1] < 1


def test_category_labels_are_derived_only_for_toxic_examples():
    texts = [b"you Zzyzx!", b"qwoph zzyzx", b"in other words", b"about the word zzyzx"]
    sample = TrainingSample(
        texts, {"toxic": np.array([True, True, True, False])}, np.ones(4)
    )
    labels = derive_category_labels(
        sample, {"rude": ["zzyzx"], "menacing": ["qwoph"]}
    ).labels
    assert [(name, np.flatnonzero(mask).tolist()) for name, mask in labels.items()] == [
        ("rude", [0, 1]),
        ("menacing", [1]),
        ("veiled", [2]),
        ("toxic", [0, 1, 2]),
    ]


def test_minimize_converges_on_ill_conditioned_quadratic():
    coefficients = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])
    solution = minimize(
        lambda x: (coefficients @ (x - optimum) ** 2, 2 * coefficients * (x - optimum)),
        3,
    )
    assert solution == pytest.approx(optimum, abs=1e-2)


def test_drops_toxic_rows_and_preserves_edge_case_rows(spark, chain):
    toxic_rows = [(9, "zzyzx zzyzx"), (None, "qwoph qwoph")]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + toxic_rows)
    )
    assert rows_of(drop_toxic(docs, chain)) == rows_of(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    scored = score_toxicity(docs, chain).where(col("p_toxic").between(0, 1))
    assert rows_of(scored.select("rejected")) == Counter(
        {(False,): len(make_edge_case_rows()), (True,): 2}
    )


def test_handles_empty_training_set_and_empty_input(spark):
    empty_docs = documents(spark, [])
    chain = fit_toxicity(
        empty_docs,
        make_dataframe(spark, [], struct(doc_id=BIGINT, toxic=INT)),
        cues=CATEGORY_CUES,
    )
    assert not np.any(verdicts(chain, "", "idiot", generate_text(1)))
    assert drop_toxic(empty_docs, chain).collect() == []


def test_held_out_precision_and_recall(spark):
    corpus = Corpus(spark, get_corpus_dir("sf0.1"))
    held_out = col("doc_id") % 4 == 0
    chain = fit_toxicity(
        corpus.documents(), corpus.labels().where(~held_out), cues=CATEGORY_CUES
    )
    scored = score_toxicity(
        corpus.documents().join(corpus.labels().where(held_out), "doc_id"), chain
    )
    confusion_matrix = rows_of(scored.select("toxic", "rejected"))
    assert confusion_matrix[1, True] > 9 * confusion_matrix[1, False]
    assert confusion_matrix[1, True] > 30 * confusion_matrix[0, True]


def test_query_scores_every_document(spark):
    corpus = Corpus(spark, get_corpus_dir())
    scored = queries.toxicity_scores(spark, corpus.path).withColumnRenamed(
        "toxic", "verdict"
    )
    confusion_matrix = rows_of(
        scored.join(corpus.labels(), "doc_id", "left").select("toxic", "verdict")
    )
    assert confusion_matrix.total() == corpus.documents().count()
    assert (
        confusion_matrix[1, True]
        > confusion_matrix[1, False] + confusion_matrix[0, True]
    )
