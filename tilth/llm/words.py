"""Vectorized tokenization of text batches into 64-bit word hashes.

A word is a lowercased run of letters and digits. In scripts without spaces, each character is a word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tilth.llm.arrays import lengths_to_offsets

_CHUNK_SIZE = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_FILTER_BITS = 20

# Code point range covering kana and CJK ideographs.
_CJK_RANGE = slice(0x3040, 0xA000)
_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)


@dataclass(frozen=True)
class HashedWords:
    """Concatenated word hashes for a batch of texts.

    Attributes:
        hashes: One hash per word.
        stems: For each stem length, the hash of each word's prefix, or 0 if the word is no longer than the stem.
        bounds: Word offsets. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.
    """

    hashes: np.ndarray
    stems: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of the text at ``text_index``."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]


class WordHasher:
    """A polynomial rolling hasher over code points that computes each word's hash from two prefix sums."""

    def __init__(self, stem_lengths: Sequence[int] = ()) -> None:
        self.stem_lengths = stem_lengths
        self._classes = np.char.isalnum(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        ).astype(np.uint8)
        self._classes[_CJK_RANGE] *= _IDEOGRAPH
        self._powers = np.cumprod(np.full(_CHUNK_SIZE, _HASH_BASE, dtype=np.uint64))
        self._inverses = np.cumprod(
            np.full(_CHUNK_SIZE, pow(_HASH_BASE, -1, 1 << 64), dtype=np.uint64)
        )

    def __call__(self, texts: Sequence[bytes]) -> HashedWords:
        lowercased = [text.decode(errors="replace").lower() for text in texts]
        starts, hashes = [], []
        for offset, chunk in _iter_text_chunks(" ".join(lowercased)):
            word_starts, chunk_hashes = self._hash(chunk)
            starts.append(word_starts + offset)
            hashes.append(chunk_hashes)
        bounds = np.searchsorted(
            np.concatenate(starts),
            lengths_to_offsets([len(text) + 1 for text in lowercased]),
        )
        hash_matrix = np.concatenate(hashes, axis=1)
        return HashedWords(hash_matrix[0], hash_matrix[1:], bounds)

    def _hash(self, chunk: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(chunk.encode("utf-32-le"), dtype="<u4")
        char_classes = self._classes.take(code_points)
        in_word = char_classes != _SEPARATOR
        is_boundary = np.ones(len(code_points) + 1, dtype=bool)
        is_boundary[1:-1] = (char_classes[1:] != _LETTER) | (
            char_classes[:-1] != _LETTER
        )
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1

        prefix_sums = np.zeros(len(code_points) + 1, dtype=np.uint64)
        np.cumsum(code_points * self._powers[: len(code_points)], out=prefix_sums[1:])
        start_sums = prefix_sums[starts]
        inverse_powers = self._inverses[starts]
        hashes = [mix_hashes((prefix_sums[ends] - start_sums) * inverse_powers)]
        for length in self.stem_lengths:
            # Take the bitwise complement so a stem does not collide with a word that has the same spelling.
            stems = mix_hashes(
                ~(
                    (prefix_sums[np.minimum(starts + length, ends)] - start_sums)
                    * inverse_powers
                )
            )
            hashes.append(stems * (ends - starts > length))
        return starts, np.stack(hashes)


class Vocabulary:
    """A set of hashes indexed in sorted order. A leading-bits prefilter skips the binary search for most misses."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self._filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self._filter[_leading_bits(self.hashes)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term IDs of the in-vocabulary hashes."""
        positions = np.flatnonzero(self._filter.take(_leading_bits(hashes)))
        candidates = hashes[positions]
        terms = np.minimum(np.searchsorted(self.hashes, candidates), len(self) - 1)
        is_match = self.hashes[terms] == candidates
        return positions[is_match], terms[is_match]


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that every output bit depends on every input bit."""
    shift = np.uint64(32)
    values = (values ^ (values >> shift)) * _MIX_MULTIPLIER
    return (values ^ (values >> shift)) * _MIX_MULTIPLIER


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for each n-gram of ``length`` consecutive words."""
    count = max(len(hashes) - length + 1, 0)
    ngrams = hashes[:count]
    for offset in range(1, length):
        ngrams = ngrams * _MIX_MULTIPLIER + hashes[offset : offset + count]
    return ngrams


def _iter_text_chunks(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, chunk) pairs sized to fit the CPU cache. A word is split only if its chunk contains no space."""
    start = 0
    while len(text) - start > _CHUNK_SIZE:
        stop = text.rfind(" ", start, start + _CHUNK_SIZE) + 1 or start + _CHUNK_SIZE
        yield start, text[start:stop]
        start = stop
    yield start, text[start:]


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
