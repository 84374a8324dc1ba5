"""A BM25 inverted index that finds all entries meeting a score threshold with block-max WAND (Ding and Suel, 2011).

Posting lists are split into blocks aligned on entry IDs, and each block stores its maximum impact. Summing these
maxima over a query's terms prunes most blocks without reading a posting. In the remaining blocks, WAND advances one
cursor per term and scores only entries whose upper bound meets the threshold. The search is vectorized across queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tilth.llm.arrays import ranges, find_run_bounds, slice_by_budget

BLOCK_ENTRIES = 16

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75
_CELLS_AT_ONCE = 1 << 18
# Upper bounds and scores are summed in different orders, so allow for floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class InvertedIndex:
    """Postings with BM25 impacts, normalized so that an entry scores 1 for a query containing all of its terms.

    This lets a single threshold apply to both long and short entries.

    Args:
        entries: The zero-based entry ID of each word, across all entries.
        terms: The zero-based term ID of each of those words.
        idf: The inverse document frequency of each term. Must be positive.
        mean_length: The mean entry length in words.
    """

    def __init__(
        self,
        entries: np.ndarray,
        terms: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
    ) -> None:
        lengths = np.bincount(entries)
        self._blocks = len(lengths) // BLOCK_ENTRIES + 1
        stride = self._blocks * BLOCK_ENTRIES
        # Postings are sorted by term and entry, so a cursor can seek to any entry with one binary search.
        self._postings, term_freqs = np.unique(
            terms * stride + entries, return_counts=True
        )
        terms, entries = np.divmod(self._postings, stride)
        length_norm = _BM25_K1 * (
            1 - _BM25_B + _BM25_B * lengths[entries] / mean_length
        )
        impacts = idf[terms] * term_freqs * (_BM25_K1 + 1) / (term_freqs + length_norm)
        self._impacts = impacts / np.bincount(entries, impacts)[entries]

        self._block_bounds = find_run_bounds(self._postings // BLOCK_ENTRIES)
        block_starts = self._block_bounds[:-1]
        self._block_numbers = entries[block_starts] // BLOCK_ENTRIES
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._term_bounds = np.searchsorted(
            terms[block_starts], np.arange(len(idf) + 1)
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield batches of (query, entry, score) for all pairs scoring at least ``threshold``, which must be positive.

        ``queries`` and ``terms`` are parallel arrays listing the distinct terms of each query, sorted by query.
        """
        bounds = find_run_bounds(queries)
        block_counts = np.diff(self._term_bounds)[terms]
        for batch in slice_by_budget(
            np.add.reduceat(block_counts, bounds[:-1]) + self._blocks, _CELLS_AT_ONCE
        ):
            batch_bounds = bounds[batch.start : batch.stop + 1]
            term_slice = slice(batch_bounds[0], batch_bounds[-1])
            # A cell is a (query, block) pair; a term block holds one term's postings within one block.
            cell_offsets = np.repeat(
                np.arange(len(batch_bounds) - 1) * self._blocks, np.diff(batch_bounds)
            )
            term_blocks = ranges(
                self._term_bounds[terms[term_slice]], block_counts[term_slice]
            )
            cells = (
                np.repeat(cell_offsets, block_counts[term_slice])
                + self._block_numbers[term_blocks]
            )
            is_candidate = (
                np.bincount(cells, self._block_maxima[term_blocks])
                >= threshold - _ROUNDING_TOLERANCE
            )

            candidate_cells = np.flatnonzero(is_candidate)
            selected = np.flatnonzero(is_candidate[cells])
            groups = (np.cumsum(is_candidate) - 1)[cells[selected]]
            for group, offset, score in self._walk(
                groups, len(candidate_cells), term_blocks[selected], threshold
            ):
                query, block = np.divmod(candidate_cells[group], self._blocks)
                yield queries[
                    batch_bounds[query]
                ], block * BLOCK_ENTRIES + offset, score

    def _walk(
        self,
        groups: np.ndarray,
        n_groups: int,
        term_blocks: np.ndarray,
        threshold: float,
    ) -> Iterator[Hits]:
        """Run WAND on ``n_groups`` cells at once, with one cursor per term block. ``groups`` maps cursors to cells."""
        cursors = self._block_bounds[term_blocks]
        ends = self._block_bounds[term_blocks + 1]
        maxima = self._block_maxima[term_blocks]
        group_ids = np.arange(n_groups)
        while len(cursors):
            offsets = self._postings[cursors] % BLOCK_ENTRIES
            max_scores = np.bincount(
                groups * BLOCK_ENTRIES + offsets, maxima, len(group_ids) * BLOCK_ENTRIES
            )
            # The pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
            pivots = (
                max_scores.reshape(-1, BLOCK_ENTRIES).cumsum(axis=1)
                < threshold - _ROUNDING_TOLERANCE
            ).sum(axis=1)
            has_pivot = pivots < BLOCK_ENTRIES
            active = np.flatnonzero(has_pivot[groups])
            cursors = cursors[active]
            ends = ends[active]
            maxima = maxima[active]
            offsets = offsets[active]
            group_ids = group_ids[has_pivot]
            pivots = pivots[has_pivot]
            groups = (np.cumsum(has_pivot) - 1)[groups[active]]

            targets = self._postings[cursors] - offsets + pivots[groups]
            before_pivot = np.flatnonzero(offsets < pivots[groups])
            cursors[before_pivot] = np.searchsorted(
                self._postings, targets[before_pivot]
            )
            on_pivot = np.flatnonzero(
                self._postings.take(cursors, mode="clip") == targets
            )
            scores = np.bincount(
                groups[on_pivot], self._impacts[cursors[on_pivot]], len(group_ids)
            )
            if (is_hit := scores >= threshold).any():
                yield group_ids[is_hit], pivots[is_hit], scores[is_hit]

            cursors[on_pivot] += 1
            active = np.flatnonzero(cursors < ends)
            cursors = cursors[active]
            ends = ends[active]
            maxima = maxima[active]
            groups = groups[active]
