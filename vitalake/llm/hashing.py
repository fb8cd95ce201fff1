"""64-bit hashes of words and word n-grams, deterministic across processes."""

import numpy as np
import pyarrow as pa

from vitalake.llm import ragged

# The base of the Karp-Rabin polynomial. It is odd, so it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix integers across all 64 bits using the SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string by summing ``mix64`` over its (position, byte) pairs."""
    data, offsets = ragged.utf8_bytes(strings)
    return ragged.reduce_segments(
        np.add, mix64(ragged.concat_ranges(0, np.diff(offsets)) << 8 | data), offsets
    )


class KarpRabin:
    """Rolling hash over word hashes. Uses prefix sums to hash any contiguous range in constant time."""

    def __init__(self, words: np.ndarray):
        self._sums = ragged.lengths_to_offsets(
            words * np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))
        )
        self._undo = np.cumprod(
            np.full(len(words) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._undo[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` words, indexed by start position."""
        return (self._sums[length:] - self._sums[:-length]) * self._undo[:-length]


def shingle_ranges(
    offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text offsets of all ``length``-word shingles. A shorter text yields one shingle."""
    counts = np.maximum(np.diff(offsets) - length + 1, 1)
    starts = ragged.concat_ranges(offsets[:-1], counts)
    return (
        starts,
        np.minimum(starts + length, np.repeat(offsets[1:], counts)),
        ragged.lengths_to_offsets(counts),
    )


def hash_shingles(
    words: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's ``shingle_ranges`` from its word hashes, returning the hashes and their per-text offsets."""
    starts, ends, shingle_offsets = shingle_ranges(offsets, length)
    return mix64(KarpRabin(words).runs(starts, ends)), shingle_offsets
