"""Exact token counts for every prefix of a text, using dynamic programming over a byte-pair encoding (BPE) vocabulary.

A sequence of pieces is the BPE of its text if and only if every adjacent pair is the BPE of that pair's text. Of the
pieces that end at a position, only one can therefore follow the last piece of the preceding prefix, and the count at
that position is the prefix's count plus the piece's. No piece spans a word and the spaces after it, so the DP table
is computed once per distinct word.

``prefix_token_counts`` returns a column that can be stored. The other functions query it in SQL, without a tokenizer.
"""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from vitalake.llm import ragged
from vitalake.llm.tasks import map_texts
from vitalake.llm.words import WordFormCache, Words

# SentencePiece represents a space with this character, and treats it as a space in input.
_SPACE_SYMBOL = "▁"

# A code point that appears in no piece. Text after it is encoded without the tokenizer's dummy prefix space.
_SENTINEL_CHAR = "\U0010ffff"

# Maximum number of characters compared when finding the common prefix of two words.
_MIN_SHARED_PREFIX_CHARS = 16

# Detects models that normalise their input. Covers whitespace, case, compatibility characters and an unassigned one.
_PROBE_TEXT = "  A ﬁne\tday,  Ａ① \U000e0fff\U000e0fff unbelievably\n "


def prefix_token_counts(text: Column | str, model_path: str) -> Column:
    """Return an array whose element ``n`` (0-based) is the token count of the first ``n`` code points.

    The model must be a SentencePiece BPE model with byte fallback and no text normalisation. BOS and EOS tokens
    are not counted, and special token strings are treated as plain text. A null or empty text gives ``[0]``, and
    long texts are never truncated. Each row's result is independent of other rows and columns.
    """
    model = Path(model_path).read_bytes()
    encode = SentencePieceProcessor(model_proto=model).encode
    expected = [len(encode(_PROBE_TEXT[:end])) for end in range(len(_PROBE_TEXT) + 1)]
    if _get_counter(model)(pa.array([_PROBE_TEXT])).to_pylist() != [expected]:
        raise ValueError(
            f"{model_path} is not a byte-pair model with byte fallback that leaves text as it is"
        )
    return map_texts(text, lambda texts: _get_counter(model)(texts), "array<int>")


def total_tokens(counts: Column | str) -> Column:
    """Return the token count of the whole text."""
    return element_at(counts, -1).cast("long")


def tokens_in_prefix(counts: Column | str, length: Column | int) -> Column:
    """Return the token count of the first ``length`` code points, or of the whole text if it is shorter."""
    return get(counts, least(lit(length), size(counts) - 1).cast("int")).cast("long")


def longest_prefix(counts: Column | str, budget: Column | int) -> Column:
    """Return the code point length of the longest prefix within ``budget`` tokens, or null if the budget is negative.

    Adding a character can lower the count, so the search cannot stop at the first prefix that exceeds the budget.
    """
    max_length = array_max(
        transform(counts, lambda count, length: when(count <= budget, length))
    )
    return when(total_tokens(counts) <= budget, size(counts) - 1).otherwise(max_length)


def truncate_to_budget(
    text: Column | str, counts: Column | str, budget: Column | int
) -> Column:
    """Truncate the text to the longest prefix that fits the token budget."""
    return left(text, longest_prefix(counts, budget))


class _PrefixCounter:
    def __init__(self, model: bytes):
        tokenizer = SentencePieceProcessor(model_proto=model)
        num_sentinel_tokens = len(tokenizer.encode(_SENTINEL_CHAR))

        def encode(fragment: str) -> list[int]:
            return tokenizer.encode(_SENTINEL_CHAR + fragment)[num_sentinel_tokens:]

        pieces = tokenizer.id_to_piece(list(range(tokenizer.vocab_size())))
        self._pieces = {
            piece
            for piece_id, piece in enumerate(pieces)
            if encode(piece) == [piece_id]
        }
        if any(_SPACE_SYMBOL in piece.lstrip(_SPACE_SYMBOL) for piece in self._pieces):
            raise ValueError("the model has pieces that span several words")
        self._endings = {
            piece[start:] for piece in self._pieces for start in range(len(piece))
        }
        self._ids = to_ids = lru_cache(1 << 16)(encode)
        self._may_follow = lru_cache(1 << 18)(
            lambda prev, piece: encode(prev + piece) == to_ids(prev) + to_ids(piece)
        )
        self._steps = WordFormCache(self._steps_of_words, pa.list_(pa.int16()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        # The tokenizer prepends a space to every non-empty text. That space's table slot holds the empty prefix's count.
        words = Words.split(
            pc.utf8_replace_slice(texts, 0, 0, " "), " " + _SPACE_SYMBOL
        )
        deltas, offsets = words.joined(self._steps(words.forms))
        counts = np.cumsum(deltas, dtype=np.int32)
        starts = offsets[:-1]
        counts -= np.repeat(counts[starts] - deltas[starts], np.diff(offsets))
        counts[starts] = 0
        return ragged.to_list_array(counts, offsets)

    def _steps_of_words(self, forms: pa.Array) -> pa.Array:
        """Return the token count delta for each character of each word."""
        offsets = ragged.lengths_to_offsets(pc.utf8_length(forms).to_numpy())
        counts = np.array(
            self._word_counts(
                pc.replace_substring(forms, " ", _SPACE_SYMBOL).to_pylist()
            )
        )
        deltas = np.diff(counts, prepend=0)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return ragged.to_list_array(deltas.astype(np.int16), offsets)

    def _word_counts(self, words: list[str]) -> list[int]:
        """Count tokens in each word's non-empty prefixes, reusing the previous word's DP table for a common prefix."""
        pieces = self._pieces
        suffixes = self._endings
        may_follow = self._may_follow
        last_pieces = [""]
        counts = [0]
        prev_word = ""
        all_counts = []
        for word in words:
            prefix_len = min(len(prev_word), len(word), _MIN_SHARED_PREFIX_CHARS)
            while word[:prefix_len] != prev_word[:prefix_len]:
                prefix_len -= 1
            del last_pieces[prefix_len + 1 :], counts[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                start = end - 2
                while start >= 0 and (piece := word[start:end]) in suffixes:
                    if piece in pieces and may_follow(last_pieces[start], piece):
                        break
                    start -= 1
                else:
                    start, piece = end - 1, word[end - 1]
                last_pieces.append(piece)
                # An out-of-vocabulary character falls back to one token per byte.
                counts.append(
                    counts[start] + (1 if piece in pieces else len(self._ids(piece)))
                )
            all_counts += counts[1:]
            prev_word = word
        return all_counts


@lru_cache(1)
def _get_counter(model: bytes) -> _PrefixCounter:
    """Return a per-process counter, so that later tasks reuse its cached results for common words."""
    return _PrefixCounter(model)
