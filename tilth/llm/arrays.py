"""NumPy helpers for ragged arrays: variable-length lists stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.typing import ArrayLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive elements that match on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def rank_in_run(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its run of equal keys."""
    return ranges(0, np.diff(find_run_bounds(keys)))


def slice_by_budget(costs: ArrayLike, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most ``budget``. An oversized item gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(cumulative_costs) - 1:
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, side="right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop
