"""Encode batches of texts to token ids with the ``tokenizers`` library, tokenizing each distinct word only once."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from vitalake.llm import ragged
from vitalake.llm.words import WHITE_SPACE, WordFormCache, Words

# Concatenate this many uncached words per input string, since the per-string overhead is as costly as encoding a word.
_WORDS_PER_STRING = 16


class Encoder:
    """Tokenizer with a per-word cache. Encodes whole texts if context could affect the ids, so they match the library's."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self.largest_id = max(sizes)
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(self.largest_id + 1)]
        )
        self._id_type = np.min_scalar_type(self.largest_id)
        self._by_word = _is_word_splittable(tokenizer)
        self._word_ids = WordFormCache(
            self._encode_words, pa.list_(pa.from_numpy_dtype(self._id_type))
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their per-text offsets."""
        if not self._by_word:
            return self._encode(texts)
        words = Words.split(texts)
        return words.joined(self._word_ids(words.forms))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(ids), self._id_type
        ), ragged.lengths_to_offsets(list(map(len, ids)))

    def _encode_words(self, forms: pa.Array) -> pa.Array:
        """Encode concatenated word forms, then split the token ids back into words by byte offset.

        Forms with no leading whitespace, or only whitespace, would merge with a neighbour and are encoded separately.
        """
        data, offsets = ragged.utf8_bytes(forms)
        trimmed_lengths = pc.binary_length(pc.utf8_ltrim(forms, WHITE_SPACE)).to_numpy()
        isolated = (trimmed_lengths == 0) | (trimmed_lengths == np.diff(offsets))
        is_split = (
            np.append(True, isolated)
            | np.append(isolated, True)
            | (np.arange(len(offsets)) % _WORDS_PER_STRING == 0)
        )
        ids, _ = self._encode(ragged.from_utf8_bytes(data, offsets[is_split]))
        return ragged.to_list_array(
            ids,
            np.searchsorted(ragged.lengths_to_offsets(self._token_bytes[ids]), offsets),
        )


@lru_cache(1)
def shared_encoder(definition: str) -> Encoder:
    """Return a per-process encoder, so later tasks reuse its cache of common words."""
    return Encoder(definition)


def _is_word_splittable(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE tokenizer, whose tokens reproduce the input bytes and never span two words."""
    pre_tok = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tok, ByteLevel)
        and pre_tok.use_regex
        and not pre_tok.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or set(token.content) & set(WHITE_SPACE)
            for token in added
        )
    )
