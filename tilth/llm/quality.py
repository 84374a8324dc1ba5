"""Text quality scoring with a byte-level convolutional neural network.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max pooling and a hidden layer.
The hidden activations are then mean- and max-pooled across chunks to produce one probability. Max pooling lets a
single low-quality passage affect the score, wherever it occurs in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tilth.llm.arrays import lengths_to_offsets, get_parent_indices, ranges
from tilth.llm.texts import TextBatches, annotate
from tilth.llm.training import Adam, TrainingSample, draw_sample, sigmoid
from tilth.schema import DOUBLE, struct

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
FILTER_BYTES = 5
FILTERS = 32
HIDDEN_UNITS = 16

# This byte never occurs in UTF-8, so it is safe to use as padding.
_PADDING = 0xFF
_CHUNKS_PER_BATCH = 12
_BATCH_TEXTS = 12
_LEARNING_RATE = 0.02


class Chunks:
    """Overlapping chunks for a batch of texts. Each text's last chunk is aligned to its end; short texts are padded."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        lengths = np.array([len(text) for text in texts])
        last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
        self.counts = -(-last_starts // CHUNK_STRIDE) + 1
        self.firsts = lengths_to_offsets(self.counts)[:-1]
        self.text_of = get_parent_indices(self.counts)
        self.filled = np.minimum(lengths / CHUNK_BYTES, 1)[self.text_of]

        padded = b"".join(text.ljust(CHUNK_BYTES, bytes([_PADDING])) for text in texts)
        self.content = np.frombuffer(padded, dtype=np.uint8)
        relative_starts = np.minimum(
            ranges(0, self.counts) * CHUNK_STRIDE, last_starts[self.text_of]
        )
        self.starts = (
            lengths_to_offsets(last_starts + CHUNK_BYTES)[self.text_of]
            + relative_starts
        )

    def blocks(self) -> Iterator[np.ndarray]:
        """Yield blocks of byte values indexed by (position, chunk), sized to fit the CPU cache."""
        windows = sliding_window_view(self.content, CHUNK_BYTES)
        for start in range(0, len(self.starts), _CHUNKS_PER_BATCH):
            yield windows[self.starts[start : start + _CHUNKS_PER_BATCH]].T.astype(
                np.intp, order="C"
            )


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level convolutional classifier and its weights.

    Attributes:
        filters: Convolution weights, indexed by (kernel offset, byte value, filter).
        hidden: Hidden layer weights for the pooled filter responses, the chunk's non-padding fraction and a bias.
        output: Output layer weights mapping the mean- and max-pooled hidden activations and a bias to the log-odds.
    """

    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Create a randomly initialized network that predicts 0.5 for every text."""
        filters = rng.normal(0, 0.2, (FILTER_BYTES, 256, FILTERS)).astype(np.float32)
        filters[:, _PADDING] = 0
        hidden = rng.normal(0, FILTERS**-0.5, (FILTERS + 2, HIDDEN_UNITS))
        return cls(
            filters, hidden - hidden.mean(axis=0), np.zeros(2 * HIDDEN_UNITS + 1)
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability that each text is high quality."""
        chunks = Chunks(texts)
        max_responses = np.concatenate(
            [self._responses(block).max(axis=0) for block in chunks.blocks()]
        )
        _, _, pooled = self._combine(max_responses, chunks)
        return sigmoid(pooled @ self.output)

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss with respect to ``filters``, ``hidden`` and ``output``."""
        chunks = Chunks(texts)
        max_indices = np.concatenate(
            [self._responses(block).argmax(axis=0) for block in chunks.blocks()]
        )
        # For each kernel offset, the flat indices of the weights that contributed to each maximum response.
        weight_indices = [
            chunks.content[chunks.starts[:, None] + max_indices + offset].astype(
                np.intp
            )
            * FILTERS
            + np.arange(FILTERS)
            for offset in range(FILTER_BYTES)
        ]
        max_responses = sum(
            weights.take(indices)
            for weights, indices in zip(self.filters, weight_indices)
        )
        inputs, activations, pooled = self._combine(max_responses, chunks)

        errors = (sigmoid(pooled @ self.output) - labels) / len(texts)
        is_maximum = activations == pooled[chunks.text_of, HIDDEN_UNITS:-1]
        tie_counts = np.add.reduceat(is_maximum, chunks.firsts, dtype=np.int64)[
            chunks.text_of
        ]
        grad_mean_pool = (
            self.output[:HIDDEN_UNITS] / chunks.counts[chunks.text_of, None]
        )
        grad_max_pool = self.output[HIDDEN_UNITS:-1] * is_maximum / tie_counts
        grad_preactivations = (
            errors[chunks.text_of, None]
            * (grad_mean_pool + grad_max_pool)
            * (1 - activations**2)
        )
        grad_responses = (
            (grad_preactivations @ self.hidden[:FILTERS].T) * (max_responses > 0)
        ).ravel()
        grad_filters = np.stack(
            [
                np.bincount(idx.ravel(), grad_responses, 256 * FILTERS)
                for idx in weight_indices
            ]
        )
        return [
            grad_filters.reshape(self.filters.shape),
            inputs.T @ grad_preactivations,
            errors @ pooled,
        ]

    def _responses(self, block: np.ndarray) -> np.ndarray:
        num_positions = CHUNK_BYTES - FILTER_BYTES + 1
        responses = self.filters[0].take(block[:num_positions], axis=0)
        for offset in range(1, FILTER_BYTES):
            responses += self.filters[offset].take(
                block[offset : offset + num_positions], axis=0
            )
        return responses

    def _combine(
        self, max_responses: np.ndarray, chunks: Chunks
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = np.column_stack(
            [np.maximum(max_responses, 0), chunks.filled, np.ones(len(max_responses))]
        )
        activations = np.tanh(inputs @ self.hidden)
        means = np.add.reduceat(activations, chunks.firsts) / chunks.counts[:, None]
        maxima = np.maximum.reduceat(activations, chunks.firsts)
        return (
            inputs,
            activations,
            np.column_stack([means, maxima, np.ones(len(means))]),
        )


def train_network(
    sample: TrainingSample, label_col: str = "quality", steps: int = 400, seed: int = 0
) -> ByteNetwork:
    """Train a network on a sample by backpropagation. Return an untrained network if the sample is empty."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    labels = sample.labels[label_col]
    class_indices = [
        indices
        for indices in (np.flatnonzero(labels), np.flatnonzero(~labels))
        if len(indices)
    ]
    optimizer = Adam([network.filters, network.hidden, network.output])
    for step in range(steps if class_indices else 0):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_TEXTS // 2) for indices in class_indices]
        )
        gradients = network.gradients(
            [sample.texts[row] for row in batch], labels[batch]
        )
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / steps))
    if len(class_indices) == 2:
        # Batches are class-balanced, so adjust the output bias to restore the true class prior.
        network.output[-1] += np.log(
            sample.weights[labels].sum() / sample.weights[~labels].sum()
        )
    return network


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
) -> ByteNetwork:
    """Train a quality model on at most ``max_rows`` labelled documents, totalling at most ``max_bytes`` of text.

    ``labels`` must contain ``doc_id`` and ``label_col``, where 1 means high quality. See :func:`draw_sample` for how
    null and duplicate labels are handled. If there are no labels, every text scores 0.5.
    """
    return train_network(
        draw_sample(docs, labels, [label_col], max_rows, max_bytes), label_col
    )


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability that the whole text is high quality, in one pass without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. Null text is scored as empty text, which
    is one chunk of padding. All rows and other columns are preserved; an existing ``score`` is replaced.
    """

    def score_batches(batches: TextBatches) -> Iterator[list[np.ndarray]]:
        return ([network.probabilities(texts)] for texts in batches)

    return annotate(docs, struct(score=DOUBLE), score_batches)
