"""Shingle similarity for batches of a few thousand texts: MinHash LSH, Bayesian pruning and exact Jaccard similarity.

The pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(2012), in the variant that verifies the remaining pairs exactly.
"""

from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from vitalake.llm import ragged
from vitalake.llm.hashing import mix64, hash_shingles, shingle_ranges
from vitalake.llm.words import Words

# Bytes stored per MinHash value. Collisions are rare and can only add candidate pairs, never remove them.
HASH_BYTES = 2

# Number of MinHash values compared between posterior checks.
_HASHES_PER_ROUND = 32

# Number of pairs and shared shingles compared per batch.
_PAIR_BATCH_SIZE = 1 << 14
_SHINGLE_BATCH_SIZE = 1 << 11


@cache
def least_agreements(compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum number of matching hashes for which P(similarity >= threshold) is at least ``tolerance``.

    Each hash matches with probability equal to the similarity. With a uniform prior, m matches out of n give a
    Beta(m + 1, n - m + 1) posterior, whose tail above t equals the Binomial(n + 1, t) CDF at m.
    """
    trials = compared + 1
    tails = accumulate(
        comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(compared)
    )
    return sum(tail < tolerance for tail in tails)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts match if their sets of lowercase shingles (``shingle_words`` words each) have a Jaccard similarity of at
    least ``threshold``. A pair becomes a candidate if all hashes in any of the ``bands`` match, and is pruned once
    its posterior probability of reaching the threshold falls below ``tolerance``. With the defaults, the false
    negative rate is about 1 in 100,000 at the threshold and under 1 in a billion at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    hashes_per_band: int = 5
    tolerance: float = 1e-6

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's MinHash signature as bytes, ordered by band."""
        words = Words.split(texts).lowered()
        shingles, offsets = hash_shingles(
            words.hashes(), words.bounds, self.shingle_words
        )
        shingles, permuted = shingles.astype(np.uint32), np.empty(
            len(shingles), np.uint32
        )
        factors = (
            mix64(np.arange(self.bands * self.hashes_per_band)).astype(np.uint32) | 1
        )
        minhashes = [
            np.minimum.reduceat(np.multiply(shingles, factor, permuted), offsets[:-1])
            for factor in factors
        ]
        return _rows_to_binary(
            np.column_stack(minhashes).astype(f"<u{HASH_BYTES}")
        ).cast(pa.binary())

    def likely_pairs(self, signatures: pa.Array, pair_mask: np.ndarray) -> np.ndarray:
        """Filter the square matrix ``pair_mask`` to pairs that share an LSH bucket and pass Bayesian pruning."""
        hashes = (
            ragged.utf8_bytes(signatures)[0]
            .view(f"<u{HASH_BYTES}")
            .reshape(len(signatures), -1)
        )
        candidates = np.zeros_like(pair_mask)
        for band in np.split(hashes, self.bands, axis=1):
            bucket = _rows_to_binary(band).dictionary_encode().indices.to_numpy()
            candidates |= bucket[:, None] == bucket
        pairs = np.argwhere(candidates & pair_mask)
        likely_mask = np.zeros_like(pair_mask)
        chunks = [
            part.copy()
            for part in np.array_split(
                hashes, max(hashes.shape[1] // _HASHES_PER_ROUND, 1), axis=1
            )
        ]
        for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            (left, right), n_matches, n_compared = (
                pairs[start : start + _PAIR_BATCH_SIZE].T,
                0,
                0,
            )
            for chunk in chunks:
                n_matches = n_matches + (
                    chunk.take(left, axis=0) == chunk.take(right, axis=0)
                ).sum(axis=1)
                n_compared += chunk.shape[1]
                keep_mask = n_matches >= least_agreements(
                    n_compared, self.threshold, self.tolerance
                )
                left = left[keep_mask]
                right = right[keep_mask]
                n_matches = n_matches[keep_mask]
            likely_mask[left, right] = True
        return likely_mask

    def jaccard(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair. Shingles are compared by their words, not by hash."""
        shingles, offsets = self._distinct_shingles(texts)
        sizes = np.diff(offsets)
        is_shared = np.bincount(shingles) > 1
        shared_mask = is_shared[shingles]
        columns = (np.cumsum(is_shared) - 1)[shingles[shared_mask]]
        rows = ragged.parent_indices(offsets)[shared_mask]
        order = np.argsort(columns)

        # Encode each text as a bitset over the shingles found in multiple texts, one batch of shingles at a time.
        intersection_sizes = np.zeros(len(left), np.int64)
        for occurrences in np.split(
            order, np.flatnonzero(np.diff(columns[order] // _SHINGLE_BATCH_SIZE)) + 1
        ):
            has_shingle = np.zeros((len(texts), _SHINGLE_BATCH_SIZE), bool)
            has_shingle[
                rows[occurrences], columns[occurrences] % _SHINGLE_BATCH_SIZE
            ] = True
            bitsets = np.packbits(has_shingle, axis=1).view(np.uint64)
            is_nonempty = bitsets.any(axis=1)
            active_pairs = np.flatnonzero(is_nonempty[left] & is_nonempty[right])
            for start in range(0, len(active_pairs), _PAIR_BATCH_SIZE):
                pair_batch = active_pairs[start : start + _PAIR_BATCH_SIZE]
                intersection = bitsets.take(left[pair_batch], axis=0) & bitsets.take(
                    right[pair_batch], axis=0
                )
                intersection_sizes[pair_batch] += np.bitwise_count(intersection).sum(
                    axis=1, dtype=np.int64
                )
        return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)

    def _distinct_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts).lowered()
        word_ids = np.append(
            words.forms.dictionary_encode().indices.to_numpy()[words.form_of],
            np.int32(-1),
        )
        starts, ends, offsets = shingle_ranges(words.bounds, self.shingle_words)
        word_columns = [
            word_ids[np.where(starts + i < ends, starts + i, -1)]
            for i in range(self.shingle_words)
        ]
        shingles = (
            _rows_to_binary(np.column_stack(word_columns))
            .dictionary_encode()
            .indices.to_numpy()
        )
        distinct, _, distinct_offsets = ragged.distinct_items(shingles, offsets)
        return distinct, distinct_offsets


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a fixed-size binary value."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    )
