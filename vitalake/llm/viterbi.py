"""Batched Viterbi decoding of word labels, with a constant penalty for every label change.

Each Viterbi step depends on the previous one, so a very long text would make its task a straggler. However, the
scores quickly become independent of the initial state (Maleki et al., "Parallelizing Dynamic Programming Through Rank
Convergence", 2014). Texts are therefore split into chunks that run in parallel from a guessed initial state, and a
chunk is rerun until that state matches the previous chunk's final state. The result equals one sequential pass.
"""

from itertools import pairwise

import numpy as np

from vitalake.llm import ragged


def best_paths(
    scores: np.ndarray, offsets: np.ndarray, penalty: float, *, chunk_words: int = 512
) -> np.ndarray:
    """Return each word's label on the best path through its text, given one row of finite scores per word.

    Ties are broken by keeping the next word's label if possible, and otherwise by taking the lowest label.
    """
    path_scores = _forward_scores(scores, offsets, penalty, chunk_words)
    ends = _backtrack_span_ends(path_scores, offsets, penalty)
    return np.repeat(path_scores[:, ends].argmax(axis=0), np.diff(ends, prepend=-1))


def _forward_scores(
    scores: np.ndarray, offsets: np.ndarray, penalty: float, chunk_words: int
) -> np.ndarray:
    """Return the score of the best path ending at each (label, word), relative to the best path to that word."""
    starts = np.flatnonzero(
        ragged.concat_ranges(0, np.diff(offsets)) % chunk_words == 0
    )
    lengths = np.diff(starts, append=len(scores))
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    path_scores = np.empty(scores.shape[::-1], np.float32)
    initial = np.zeros((scores.shape[1], len(starts)), np.float32)
    stale = np.arange(len(starts))
    is_first_pass = True
    while len(stale):
        idx = ragged.concat_ranges(starts[stale], lengths[stale])
        path_scores[:, idx] = _forward_pass_chunks(
            scores.take(idx, axis=0), lengths[stale], initial[:, stale], penalty
        )
        incoming = np.where(
            starts > offsets[text_ids],
            np.maximum(path_scores[:, starts - 1], -penalty),
            0,
        )
        stale = np.flatnonzero((incoming != initial).any(axis=0))
        if not is_first_pass:
            # Rerun chunks that haven't converged after two passes in text order, so none runs more than three times.
            stale = stale[np.diff(text_ids[stale], prepend=-1) > 0]
        initial[:, stale], is_first_pass = incoming[:, stale], False
    return path_scores


def _forward_pass_chunks(
    scores: np.ndarray, lengths: np.ndarray, initial: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute each chunk's path scores from its ``initial`` scores, advancing all chunks one word per step.

    Chunks are sorted by descending length, so the active ones always form a prefix.
    """
    step = ragged.concat_ranges(0, lengths)
    longest_first = np.argsort(-lengths)
    step_offsets = ragged.lengths_to_offsets(np.bincount(step))
    positions = step_offsets[step] + np.repeat(np.argsort(longest_first), lengths)

    path_scores = np.empty(scores.shape[::-1], np.float32)
    previous = initial[:, longest_first]
    path_scores[:, positions] = scores.T
    for start, stop in pairwise(step_offsets.tolist()):
        current = path_scores[:, start:stop]
        current += np.maximum(previous[:, : stop - start], -penalty)
        current -= current.max(axis=0)
        previous = current
    return path_scores.take(positions, axis=1)


def _backtrack_span_ends(
    path_scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the index of the last word in each same-label span, backtracking one span at a time.

    A span extends back to the last word where its label trails the best by more than the penalty, or to the text start.
    """
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    n_words = path_scores.shape[1]
    breaks = path_scores < -penalty
    breaks[:, ends] = True
    last_break = np.maximum.accumulate(
        np.where(breaks, np.arange(n_words, dtype=np.int32), -1), axis=1
    )
    is_end = np.zeros(n_words, bool)
    while len(ends):
        is_end[ends] = True
        prev_ends = last_break[path_scores[:, ends].argmax(axis=0), ends - 1]
        ends = prev_ends[(ends > 0) & (prev_ends >= 0) & ~is_end[prev_ends]]
    return np.flatnonzero(is_end)
