"""Bit-sliced Hamming distance search over 64-bit fingerprints, with 64 comparisons per machine word.

Each block of 64 fingerprints is transposed into 64 bit planes, where plane ``b`` holds bit ``b`` of every fingerprint.
A single XOR then compares one bit of a probe against the whole block. The 64 distances accumulate in a bit-sliced
counter with one word per binary digit, and a block is pruned once all of them exceed the search radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tilth.llm.arrays import get_parent_indices, ranges, slice_by_budget

LANES = 64

_ALL_LANES_MASK = ~np.uint64(0)
_LANE_PREFIX_MASKS = np.array(
    [(1 << lanes) - 1 for lanes in range(LANES + 1)], dtype=np.uint64
)
_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 1 << 14


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the bits along the last axis into 64-bit words, least significant bit first."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )[..., 0]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, with one row per bit and one column per block of 64 fingerprints."""
    blocks = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).reshape(
        -1, LANES, 64
    )
    return pack_bits(blocks.transpose(2, 0, 1))


def find_near_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all same-bucket pairs with a Hamming distance of at most ``radius``, in bounded batches.

    Bucket ``i`` is ``fingerprints[offsets[i]:offsets[i + 1]]``. Small buckets share blocks.
    """
    planes = to_bit_planes(fingerprints)
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    probes = np.flatnonzero(bucket_ends - np.arange(len(bucket_ends)) > 1)
    first_blocks = (probes + 1) // LANES
    block_counts = (bucket_ends[probes] - 1) // LANES - first_blocks + 1
    for batch in slice_by_budget(block_counts, _BLOCKS_PER_BATCH):
        probe = probes[batch][get_parent_indices(block_counts[batch])]
        block = ranges(first_blocks[batch], block_counts[batch])
        lane_start, lane_end = np.clip(
            [probe + 1 - block * LANES, bucket_ends[probe] - block * LANES], 0, LANES
        )
        candidate_masks = _LANE_PREFIX_MASKS[lane_end] & ~_LANE_PREFIX_MASKS[lane_start]
        match_indices, match_masks = _compare(
            fingerprints[probe], planes, block, candidate_masks, radius
        )
        hit, lane = np.nonzero(unpack_bits(match_masks))
        yield probe[match_indices[hit]], block[match_indices[hit]] * LANES + lane


def find_group_leaders(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component of same-bucket near-duplicates."""
    roots = np.arange(len(fingerprints))
    for left, right in find_near_pairs(fingerprints, offsets, radius):
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots


def _compare(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block and return the matching probe indices and lane masks."""
    num_digits = max(radius.bit_length(), 1)
    # Bias the counters so they overflow exactly when the distance exceeds the radius.
    bias = (1 << num_digits) - 1 - radius
    counter = [
        np.full(
            len(probes), _ALL_LANES_MASK if bias >> digit & 1 else 0, dtype=np.uint64
        )
        for digit in range(num_digits)
    ]
    indices = np.arange(len(probes))
    for bit in range(0, 64, 2):
        low_diff, high_diff = (
            planes[b].take(blocks) ^ -((probes >> np.uint64(b)) & np.uint64(1))
            for b in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the least significant digit and propagates a single carry.
        partial_sum = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (partial_sum & counter[0])
        counter[0] ^= partial_sum
        for digit in range(1, num_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks, *counter = (
                array[active]
                for array in (indices, probes, blocks, lane_masks, *counter)
            )
            if not len(active):
                break
    return indices, lane_masks
