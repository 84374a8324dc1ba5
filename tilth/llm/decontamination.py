"""Detect benchmark contamination in training documents.

Benchmark items are stored in a BM25 index, which is queried with every passage of every document. Each candidate is
then verified by measuring the word n-gram overlap of its question and answer with the document. Matching ignores
case, punctuation and whitespace. The corpus is scanned without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    left,
    lit,
    log1p,
    pmod,
    regexp_extract,
    size,
    sort_array,
    substr,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tilth.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    ranges,
    find_run_bounds,
)
from tilth.llm.texts import TextBatches, annotate
from tilth.llm.wand import InvertedIndex
from tilth.llm.words import Vocabulary, WordHasher, HashedWords, ngram_hashes
from tilth.schema import BIGINT, DOUBLE, struct
from tilth.storage.scratch import stage

LEAK_SCHEMA = struct(
    item_id=BIGINT,
    overlap=DOUBLE,
    question_overlap=DOUBLE,
    answer_overlap=DOUBLE,
    score=DOUBLE,
)

Leak = tuple[int | None, float, float | None, float | None, float]


@dataclass(frozen=True)
class ContaminationRules:
    """Settings that determine whether a document contains a benchmark item.

    Attributes:
        stride: Number of words between passage starts. Passages are twice this long and items are indexed in
            entries of at most this length, so a quoted entry always fits entirely within some passage.
        min_score: Minimum BM25 score to retrieve an entry, as a fraction of the entry's score against itself.
        run_words: N-gram size. An item's word matches if it is part of an n-gram that also occurs in the document.
            A shorter question or answer must match in full.
        min_overlap: Minimum fraction of an item's words (question and answer combined) that must match.
        ample_words: Number of matched words that counts as a leak regardless of item length.
        index_words: Approximate number of words per index segment. Tasks receive one segment at a time, so a larger
            benchmark requires multiple passes over the corpus. This does not affect the result.
    """

    stride: int = 64
    min_score: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.5
    ample_words: int = 50
    index_words: int = 1_000_000

    def __post_init__(self) -> None:
        if min(astuple(self)) <= 0:
            raise ValueError("all leak rules must be positive")


def split_items(benchmark_df: DataFrame) -> DataFrame:
    """Split each benchmark item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The answer is the last sentence or line. A single sentence is treated as a question with an empty answer.
    """
    text = coalesce("text", lit(""))
    question = regexp_extract(text, r"(?s)^(.*(?:[.?!:]\s|\n))(?=\s*\S)", 1)
    split_pos = when(question != "", F.length(question)).otherwise(F.length(text))
    return benchmark_df.select(
        "item_id",
        left(text, split_pos).alias("question"),
        substr(text, split_pos + 1).alias("answer"),
    )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark items found in each document, sorted by ``item_id``.

    Each leak describes the item's best match in the document: the fraction of its words matched (``overlap``), the
    same fraction for its question and answer (null for a part with no words), and the BM25 ``score``.

    Null or empty text has no leaks. Items with no words are ignored, duplicate items count once, and null item IDs
    are allowed. All rows and other columns are preserved; an existing ``leaks`` column is replaced.

    Args:
        docs_df: Documents to check.
        items_df: Benchmark items with ``item_id``, ``question`` and ``answer``; see :func:`split_items`.
        rules: Detection thresholds.
    """
    empty_leaks = array().cast(ArrayType(LEAK_SCHEMA))
    result_df = docs_df.drop("leaks").select(
        "text", F.struct("*").alias("row"), empty_leaks.alias("leaks")
    )
    for i, index in enumerate(_build_indexes(items_df, rules)):
        annotated_df = annotate(
            stage(result_df, "leaks") if i else result_df,
            struct(found=ArrayType(LEAK_SCHEMA)),
            index.leaks,
        )
        result_df = annotated_df.withColumn("leaks", concat("leaks", "found")).drop(
            "found"
        )
    return result_df.select("row.*", sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop documents flagged by :func:`find_leaks`, preserving the input columns."""
    annotated_df = find_leaks(
        docs_df.select("text", F.struct("*").alias("row")), items_df, rules
    )
    return annotated_df.where(size("leaks") == 0).select("row.*")


class _ItemIndex:
    """BM25 index over one segment of the benchmark, using statistics from the full benchmark."""

    def __init__(
        self,
        items: pa.Table,
        idf: pa.Table,
        mean_length: float,
        rules: ContaminationRules,
    ) -> None:
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        self.question_words = items["question_words"].to_numpy()
        lengths = pc.list_value_length(items["words"]).to_numpy().astype(np.int64)
        self.bounds = lengths_to_offsets(lengths)
        self.min_overlaps = np.minimum(rules.min_overlap, rules.ample_words / lengths)
        self.words = pc.list_flatten(items["words"]).to_numpy().view(np.uint64)

        terms = idf["term"].to_numpy().view(np.uint64)
        self.vocabulary = Vocabulary(terms)
        entry_counts = -(-lengths // rules.stride)
        word_to_item = get_parent_indices(lengths)
        entries = (
            lengths_to_offsets(entry_counts)[word_to_item]
            + ranges(0, lengths) * entry_counts[word_to_item] // lengths[word_to_item]
        )
        self.item_of_entry = get_parent_indices(entry_counts)
        weights = idf["idf"].to_numpy()[np.argsort(terms)]
        self.index = InvertedIndex(
            entries, self.vocabulary.find(self.words)[1], weights, mean_length
        )

    def leaks(self, batches: TextBatches) -> Iterator[list[list[list[Leak]]]]:
        """Yield one output column per batch, containing the list of leaks for each document."""
        for words in map(WordHasher(), batches):
            best_matches: list[dict[int, tuple]] = [{} for _ in words.bounds[1:]]
            for doc_idx, start, item_idx, score in self._retrieve(words):
                overlap, *part_overlaps = self._verify(
                    words.of(doc_idx), start, item_idx
                )
                if overlap >= self.min_overlaps[item_idx]:
                    best_matches[doc_idx][item_idx] = max(
                        best_matches[doc_idx].get(item_idx, ()),
                        (overlap, score, part_overlaps),
                    )
            yield [
                [
                    [
                        self._leak(item_idx, *match)
                        for item_idx, match in matches.items()
                    ]
                    for matches in best_matches
                ]
            ]

    def _leak(
        self,
        item_idx: int,
        overlap: float,
        score: float,
        part_overlaps: list[float | None],
    ) -> Leak:
        return self.item_ids[item_idx], overlap, *part_overlaps, score

    def _retrieve(self, words: HashedWords) -> Iterator[tuple[int, int, int, float]]:
        """Yield (document index, passage start, item index, score) for passage-entry pairs that meet ``min_score``."""
        stride = self.rules.stride
        vocab_size = len(self.vocabulary)
        lengths = np.diff(words.bounds)
        passage_counts = np.maximum(-(-lengths // stride) - 1, 1)
        passage_offsets = lengths_to_offsets(passage_counts)
        passage_to_doc = get_parent_indices(passage_counts)

        positions, terms = self.vocabulary.find(words.hashes)
        doc_indices = get_parent_indices(lengths)[positions]
        first_passage = passage_offsets[doc_indices]
        last_passage = passage_offsets[doc_indices + 1] - 1
        current_passage = (
            first_passage + (positions - words.bounds[doc_indices]) // stride
        )
        containing_passages = (
            np.maximum(current_passage - 1, first_passage),
            np.minimum(current_passage, last_passage),
        )
        passage_term_keys = np.sort(
            np.concatenate(
                [passage * vocab_size + terms for passage in containing_passages]
            )
        )
        queries = np.divmod(
            passage_term_keys[find_run_bounds(passage_term_keys)[:-1]], vocab_size
        )
        for passages, entries, scores in self.index.search(
            *queries, self.rules.min_score
        ):
            doc_indices = passage_to_doc[passages]
            columns = (
                doc_indices,
                (passages - passage_offsets[doc_indices]) * stride,
                self.item_of_entry[entries],
                scores,
            )
            yield from zip(*(column.tolist() for column in columns))

    def _verify(
        self, doc_words: np.ndarray, start: int, item_idx: int
    ) -> tuple[float, float | None, float | None]:
        """Return the total, question and answer overlap with the passage, extended by the item length on each side."""
        item_words = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]]
        window = doc_words[
            max(start - len(item_words), 0) : start
            + 2 * self.rules.stride
            + len(item_words)
        ]
        parts = (
            item_words[: self.question_words[item_idx]],
            item_words[self.question_words[item_idx] :],
        )
        match_counts = [
            _count_matched_words(part, window, self.rules.run_words) for part in parts
        ]
        question_overlap, answer_overlap = (
            count / len(part) if len(part) else None
            for count, part in zip(match_counts, parts)
        )
        return sum(match_counts) / len(item_words), question_overlap, answer_overlap


def _count_matched_words(
    part_words: np.ndarray, doc_words: np.ndarray, ngram_size: int
) -> int:
    """Count the words in ``part_words`` covered by an n-gram that also occurs in ``doc_words``."""
    n = min(ngram_size, len(part_words))
    if not 0 < n <= len(doc_words):
        return 0
    part_ngrams = ngram_hashes(part_words, n)
    doc_ngrams = np.sort(ngram_hashes(doc_words, n))
    starts = np.flatnonzero(
        doc_ngrams.take(doc_ngrams.searchsorted(part_ngrams), mode="clip")
        == part_ngrams
    )
    return int(np.minimum(starts[1:] - starts[:-1], n).sum()) + n if len(starts) else 0


def _build_indexes(
    items_df: DataFrame, rules: ContaminationRules
) -> Iterator[_ItemIndex]:
    """Compute benchmark-wide statistics and yield one index per segment of about ``index_words`` words."""
    hashed_df = _hash_items(items_df)
    length = size("words")
    num_items, num_words, num_entries = hashed_df.agg(
        F.count("*"), F.sum(length), F.sum(ceil(length / rules.stride))
    ).first()
    num_segments = -(-(num_words or 0) // rules.index_words)
    hashed_df = hashed_df.withColumn(
        "segment", pmod(xxhash64("item_id", "words"), lit(max(num_segments, 1)))
    )
    occurrences_df = hashed_df.select(
        "segment", explode(array_distinct("words")).alias("term")
    )
    idf = log1p((num_items - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias("idf")
    for segment in range(num_segments):
        in_segment = col("segment") == segment
        # Entries of similar length have similar impact scores, so sorting by length keeps block-max bounds tight.
        segment_items = (
            hashed_df.where(in_segment)
            .withColumn("length", length)
            .toArrow()
            .sort_by("length")
        )
        if len(segment_items):
            idf_df = (
                occurrences_df.groupBy("term")
                .agg(idf, F.max(in_segment).alias("needed"))
                .where("needed")
            )
            yield _ItemIndex(
                segment_items, idf_df.toArrow(), num_words / num_entries, rules
            )


def _hash_items(items_df: DataFrame) -> DataFrame:
    """Return distinct non-empty items as ``item_id``, hashed ``words`` and the ``question_words`` count."""

    def hash_batches(batches: TextBatches) -> Iterator[list]:
        hasher = WordHasher()
        for texts in batches:
            words, question_words = hasher(texts), hasher(
                [text.partition(b"\n")[0] for text in texts]
            )
            yield [
                [words.of(i).view(np.int64) for i in range(len(texts))],
                np.diff(question_words.bounds),
            ]

    question = translate(coalesce("question", lit("")), "\n", " ")
    text_df = items_df.select(
        col("item_id").cast("long"), concat_ws("\n", question, "answer").alias("text")
    )
    hashed_df = annotate(
        text_df, struct(words=ArrayType(BIGINT), question_words=BIGINT), hash_batches
    ).drop("text")
    return stage(hashed_df.where(size("words") > 0).distinct(), "items")
