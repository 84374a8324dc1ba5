"""Shared classifier training utilities: bounded sampling of labelled documents, and optimizers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    length,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tilth.llm.texts import encode_utf8
from tilth.storage.scratch import scratch_scope, stage


@dataclass(frozen=True)
class TrainingSample:
    """Labelled texts held in memory.

    Attributes:
        texts: The full texts, encoded as UTF-8.
        labels: A boolean array per label, with one element per text.
        weights: Sample weights: the number of labelled documents each text represents.
    """

    texts: list[bytes]
    labels: dict[str, np.ndarray]
    weights: np.ndarray


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    names: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> TrainingSample:
    """Draw a deterministic sample of up to ``max_rows`` labelled documents totalling at most ``max_bytes`` of text.

    Both classes of the last label are sampled equally until one is exhausted, so a minority class is well represented.
    Rows missing that label or a matching document are ignored; other null labels are treated as 0. Duplicate IDs are
    deduplicated by taking the maximum of each label and of the text. Texts are never truncated: any text larger than
    a quarter of ``max_bytes`` is excluded.

    Args:
        docs: The input documents.
        labels: ``doc_id`` and a 0/1 or boolean column for each of ``names``.
        names: The label columns to read.
        max_rows: Maximum number of documents to sample.
        max_bytes: Maximum total size of the sampled texts.
    """
    target = names[-1]
    with scratch_scope():
        flags = struct(
            *[
                F.max(coalesce(col(name).cast("int"), lit(0)) != 0).alias(name)
                for name in names
            ]
        )
        doc_labels = (
            labels.where(col(target).isNotNull())
            .groupBy("doc_id")
            .agg(flags.alias("flags"))
        )
        doc_labels = stage(
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
            "labels",
        )
        is_positive = col("flags")[target]
        n_positive, n_negative = doc_labels.agg(
            count_if(is_positive), count_if(~is_positive)
        ).first()

        id_hash = shiftrightunsigned(xxhash64("doc_id"), 1).cast("double")
        ranked = doc_labels.withColumn(
            "turn", id_hash * when(is_positive, n_positive).otherwise(n_negative)
        )
        sampled = broadcast(ranked.orderBy("turn", "doc_id").limit(max_rows))
        texts = docs.select("doc_id", encode_utf8().alias("text")).join(
            sampled, "doc_id"
        )
        texts = texts.where(length("text") <= max_bytes // 4)
        texts = stage(
            texts.groupBy(*sampled.columns).agg(F.max("text").alias("text")), "sample"
        )

        sizes = (
            texts.select("turn", length("text").alias("size")).toArrow().sort_by("turn")
        )
        overflow_keys = sizes["turn"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > max_bytes
        ]
        within_budget = (
            texts.where(col("turn") < float(overflow_keys[0]))
            if len(overflow_keys)
            else texts
        )
        table = (
            within_budget.toArrow()
            .sort_by([("turn", "ascending"), ("doc_id", "ascending")])
            .flatten()
        )

    sample_labels = {
        name: table[f"flags.{name}"].to_numpy().astype(bool) for name in names
    }
    classes = sample_labels[target].astype(int)
    weights = (
        np.array([n_negative, n_positive])[classes]
        / np.bincount(classes, minlength=2)[classes]
    )
    return TrainingSample(table["text"].to_pylist(), sample_labels, weights)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Stochastic gradient descent with adaptive moments (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self.parameters = parameters
        self._moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step to every parameter."""
        self._steps += 1
        for parameter, gradient, (mean, mean_square) in zip(
            self.parameters, gradients, self._moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            scale = np.sqrt(mean_square / (1 - 0.999**self._steps)) + 1e-8
            parameter -= learning_rate * mean / (1 - 0.9**self._steps) / scale


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Return the parameters that minimize a strictly convex objective, using L-BFGS initialized at zero.

    ``objective`` must return its value and gradient. Iteration stops once the relative improvement is at most 1e-6.
    """
    params = np.zeros(n_params)
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        params += step
        if value - trial[0] <= 1e-6 * max(abs(value), 1):
            return params
        history.append((step, trial[1] - gradient))
        value, gradient = trial


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - (grad_delta @ direction) / (step @ grad_delta)
        ) * step
    return direction
