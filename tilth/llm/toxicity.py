"""Multi-label toxicity classification with a chain of logistic regression models over words and word stems.

Each classifier uses the text features and the probabilities predicted by the preceding classifiers. It is trained
on out-of-fold probabilities, so its weights reflect how well those classifiers perform on unseen text.
The last category is the overall toxicity label.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tilth.llm.arrays import lengths_to_offsets, get_parent_indices, find_run_bounds
from tilth.llm.texts import TextBatches, annotate, split_into_batches
from tilth.llm.training import TrainingSample, draw_sample, minimize, sigmoid
from tilth.llm.words import Vocabulary, WordHasher, HashedWords
from tilth.schema import DOUBLE, struct

# Cue words used to assign categories to texts that are already labelled toxic.
CATEGORY_CUES = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("beat", "die", "hurt", "kill", "murder", "shoot", "stab"),
}
STEM_LENGTHS = (3, 5, 7)

_TERMS_PER_LINK = 4096
# G-test critical value for p = 1e-5.
_SIGNIFICANCE_THRESHOLD = 19.5
# Positive-to-negative document frequency ratios: the minimum to select a term, and the one given the baseline penalty.
_MIN_RATIO = 2.0
_TYPICAL_RATIO = 4.0
# Scale factors that allow larger weights for preceding probabilities and the intercept at the same baseline L2 penalty.
_PROBABILITY_SCALE = 16.0
_CONSTANT_SCALE = 10.0


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix of ``log(1 + count)`` values.

    Values are not normalized by document length, so a toxic passage is not diluted by the surrounding text.
    """

    texts: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, words: HashedWords, vocabulary: Vocabulary) -> TermCounts:
        """Count the in-vocabulary words and stems of each text."""
        text_ids = get_parent_indices(np.diff(words.bounds))
        n_terms = max(len(vocabulary), 1)
        matches = map(vocabulary.find, [words.hashes, *words.stems])
        flat_indices = np.sort(
            np.concatenate(
                [text_ids[positions] * n_terms + terms for positions, terms in matches]
            )
        )
        bounds = find_run_bounds(flat_indices)
        rows, terms = np.array(
            np.divmod(flat_indices[bounds[:-1]], n_terms), dtype=np.int32
        )
        return cls(
            len(words.bounds) - 1,
            rows,
            terms,
            np.log1p(np.diff(bounds), dtype=np.float32),
        )

    @classmethod
    def stack(cls, parts: Sequence[TermCounts]) -> TermCounts:
        """Stack the matrices vertically."""
        offsets = lengths_to_offsets([part.texts for part in parts]).tolist()
        columns = zip(
            *[
                (part.rows + offset, part.terms, part.values)
                for part, offset in zip(parts, offsets)
            ]
        )
        return cls(offsets[-1], *map(np.concatenate, columns))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of term weights, returning one value per text."""
        return np.bincount(self.rows, self.values * weights[self.terms], self.texts)


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain.

    Attributes:
        categories: The category predicted by each classifier, in chain order.
        vocabulary: The terms used by at least one classifier.
        term_weights: For each classifier, one weight per term.
        context_weights: For each classifier, the intercept followed by the weights of the log word count
            and of each preceding probability.
    """

    categories: tuple[str, ...]
    vocabulary: Vocabulary
    term_weights: list[np.ndarray]
    context_weights: list[np.ndarray]

    def probabilities(self, words: HashedWords) -> np.ndarray:
        """Predict the probability of each category (rows) for each text (columns)."""
        counts = TermCounts.of(words, self.vocabulary)
        context = _base_context(np.diff(words.bounds))
        for term_coef, context_coef in zip(self.term_weights, self.context_weights):
            context = np.vstack(
                [context, sigmoid(counts.times(term_coef) + context_coef @ context)]
            )
        return context[-len(self.categories) :]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    cues: Mapping[str, Sequence[str]] | None = None,
    n_folds: int = 3,
    max_rows: int = 5000,
    max_bytes: int = 16 << 20,
) -> ToxicityChain:
    """Fit a classifier chain on up to ``max_rows`` labelled documents totalling at most ``max_bytes`` of text.

    See :func:`draw_sample` for how null and duplicate labels are handled. A category with no positive examples
    (e.g. when ``labels`` is empty) scores below 0.5 for every text.

    Args:
        docs: The input documents.
        labels: ``doc_id`` and a 0/1 column for each category.
        categories: The categories in chain order, ending with the overall label.
        cues: Cue words for deriving categories from a binary toxicity label; see :func:`derive_category_labels`.
        n_folds: Number of folds used to compute out-of-fold probabilities.
        max_rows: Maximum number of documents to sample.
        max_bytes: Maximum total size of the sampled texts.
    """
    sample = draw_sample(docs, labels, categories, max_rows, max_bytes)
    return train_chain(
        derive_category_labels(sample, cues) if cues else sample, n_folds
    )


def derive_category_labels(
    sample: TrainingSample, cues: Mapping[str, Sequence[str]]
) -> TrainingSample:
    """Derive category labels from the sample's last label and prepend them to the existing labels.

    A toxic text is assigned to every category with a matching cue word, or to ``veiled`` if none match (e.g. coded
    speech or another language). Cues only categorize toxic examples; they never mark a text as toxic.
    """
    is_toxic = list(sample.labels.values())[-1]
    hasher = WordHasher()
    cue_words = hasher([" ".join(words).encode() for words in cues.values()])
    has_cue = np.zeros((len(cues), len(is_toxic)), dtype=bool)
    for row in np.flatnonzero(is_toxic):
        words = hasher([sample.texts[row]]).hashes
        has_cue[:, row] = [
            np.isin(words, cue_words.of(category)).any()
            for category in range(len(cues))
        ]
    return replace(
        sample,
        labels={
            **dict(zip(cues, has_cue)),
            "veiled": is_toxic & ~has_cue.any(axis=0),
            **sample.labels,
        },
    )


def train_chain(sample: TrainingSample, n_folds: int = 3) -> ToxicityChain:
    """Fit one classifier per label, in the sample's label order."""
    # Append an empty text as a negative example so the negative class is never empty.
    texts = [*sample.texts, b""]
    weights = np.append(sample.weights / sample.weights.min(initial=np.inf), 1)
    labels = [np.append(has_label, False) for has_label in sample.labels.values()]
    fold_ids = _assign_stratified_folds(texts, labels[-1], n_folds)
    vocabulary, counts, context = _extract_features(texts, np.logical_or.reduce(labels))

    classifiers = []
    for position, has_label in enumerate(labels):
        classifiers.append(
            _fit_link(counts, context, has_label, weights, len(vocabulary))
        )
        oof_probs = np.zeros(len(texts))
        for fold in range(n_folds if position + 1 < len(labels) else 0):
            held_out = fold_ids == fold
            term_coef, context_coef = _fit_link(
                counts, context, has_label, weights * ~held_out, len(vocabulary)
            )
            oof_probs[held_out] = sigmoid(
                counts.times(term_coef) + context_coef @ context
            )[held_out]
        context = np.vstack([context, oof_probs])

    term_weights, context_weights = zip(*classifiers)
    used = np.any(term_weights, axis=0)
    pruned_weights = [term_coef[used] for term_coef in term_weights]
    return ToxicityChain(
        tuple(sample.labels),
        Vocabulary(vocabulary.hashes[used]),
        pruned_weights,
        list(context_weights),
    )


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``p_<category>`` column per category and a ``rejected`` flag, in one pass without a shuffle.

    A document is rejected if its probability for the last category is at least ``threshold``. Scores depend only on
    the full text, so duplicate rows get identical scores; null text is treated as empty. All rows and columns are
    preserved, except that existing columns with the same names as the outputs are replaced.
    """

    def predict_batches(batches: TextBatches) -> Iterator[np.ndarray]:
        return map(chain.probabilities, map(WordHasher(STEM_LENGTHS), batches))

    schema = struct(**{f"p_{category}": DOUBLE for category in chain.categories})
    return annotate(docs, schema, predict_batches).withColumn(
        "rejected", col(schema.names[-1]) >= threshold
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows rejected by :func:`score_toxicity`, returning exactly the input columns."""
    scored = score_toxicity(
        docs.select("text", F.struct("*").alias("row")), chain, threshold
    )
    return scored.where(~col("rejected")).select("row.*")


def _assign_stratified_folds(
    texts: Sequence[bytes], is_toxic: np.ndarray, n_folds: int
) -> np.ndarray:
    """Assign each text to a fold, stratifying by class and keeping duplicate texts in the same fold.

    Without stratification, a fold with many toxic texts would be scored by a model trained on few, and the next
    classifier would learn that a low probability means toxic.
    """
    checksums = np.array(list(map(zlib.crc32, texts)))
    fold_ids = np.zeros(len(texts), dtype=int)
    for mask in (is_toxic, ~is_toxic):
        fold_ids[mask] = np.unique(checksums[mask], return_inverse=True)[1] % n_folds
    return fold_ids


def _base_context(word_counts: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(word_counts)), np.log1p(word_counts)])


def _extract_features(
    texts: Sequence[bytes], has_any_label: np.ndarray
) -> tuple[Vocabulary, TermCounts, np.ndarray]:
    """Return a vocabulary of terms repeated in positive examples, plus term counts and context features for all texts."""
    hasher = WordHasher(STEM_LENGTHS)
    hash_batches = [np.empty(0, dtype=np.uint64)]
    for words in map(
        hasher,
        split_into_batches([texts[row] for row in np.flatnonzero(has_any_label)]),
    ):
        hash_batches += [words.hashes.copy(), words.stems[words.stems != 0]]
    terms = np.concatenate(hash_batches)
    hash_batches.clear()
    terms.sort()
    bounds = find_run_bounds(terms)
    vocabulary = Vocabulary(terms[bounds[:-1][np.diff(bounds) > 1]])

    term_counts, word_counts = [], []
    for words in map(hasher, split_into_batches(texts)):
        term_counts.append(TermCounts.of(words, vocabulary))
        word_counts.append(np.diff(words.bounds))
    return (
        vocabulary,
        TermCounts.stack(term_counts),
        _base_context(np.concatenate(word_counts)),
    )


def _select_discriminative_terms(
    counts: TermCounts, has_label: np.ndarray, train_mask: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly more frequent in positive examples (G-test) and their log frequency ratios."""
    class_masks = [has_label & train_mask, ~has_label & train_mask]
    class_sizes = np.array([[max(mask.sum(), 1)] for mask in class_masks])
    doc_freqs = np.array(
        [
            np.bincount(counts.terms[mask[counts.rows]], minlength=n_terms)
            for mask in class_masks
        ]
    )
    g_stats = np.zeros(n_terms)
    for observed in (doc_freqs, class_sizes - doc_freqs):
        expected = class_sizes * observed.sum(axis=0) / class_sizes.sum()
        g_stats += 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)

    rates = (doc_freqs + class_sizes / class_sizes.sum()) / class_sizes
    log_ratios = np.log(rates[0] / rates[1])
    candidates = np.flatnonzero(
        (g_stats > _SIGNIFICANCE_THRESHOLD) & (log_ratios > np.log(_MIN_RATIO))
    )
    selected = candidates[
        np.argsort(-g_stats[candidates], kind="stable")[:_TERMS_PER_LINK]
    ]
    return selected, log_ratios[selected]


def _fit_link(
    counts: TermCounts,
    context: np.ndarray,
    has_label: np.ndarray,
    sample_weights: np.ndarray,
    n_terms: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ridge logistic regression on texts with nonzero weight, penalizing more discriminative terms less."""
    selected, log_ratios = _select_discriminative_terms(
        counts, has_label, sample_weights > 0, n_terms
    )
    feature_ids = np.full(n_terms, -1, dtype=np.int32)
    feature_ids[selected] = np.arange(len(selected))
    indices = np.flatnonzero((feature_ids >= 0)[counts.terms])
    counts = TermCounts(
        counts.texts,
        counts.rows[indices],
        feature_ids[counts.terms[indices]],
        counts.values[indices],
    )
    term_scales = (log_ratios / np.log(_TYPICAL_RATIO)) ** 2
    scales = np.concatenate(
        [term_scales, [_CONSTANT_SCALE, 1], [_PROBABILITY_SCALE] * (len(context) - 2)]
    )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        term_coef, context_coef = np.split(params * scales, [len(selected)])
        logits = counts.times(term_coef) + context_coef @ context
        errors = sample_weights * (sigmoid(logits) - has_label)
        term_gradient = np.bincount(
            counts.terms, counts.values * errors[counts.rows], len(selected)
        )
        value = (
            sample_weights @ (np.logaddexp(0, logits) - has_label * logits)
            + params @ params / 2
        )
        return (
            value,
            np.concatenate([term_gradient, context @ errors]) * scales + params,
        )

    term_weights = np.zeros(n_terms)
    term_weights[selected], context_weights = np.split(
        minimize(loss, len(scales)) * scales, [len(selected)]
    )
    return term_weights, context_weights
