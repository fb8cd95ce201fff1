"""Dictionary-encoded words for a slice of texts, so that expensive operations run once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalake.llm import ragged
from vitalake.llm.hashing import hash_strings

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


@dataclass(frozen=True)
class Words:
    """Texts split losslessly into words, each keeping its leading whitespace.

    ``forms`` holds the distinct words and ``form_of`` holds each word's index into ``forms``. Text ``i`` has the words
    ``bounds[i]:bounds[i + 1]``. A text's trailing whitespace is a separate form.
    """

    forms: pa.Array
    form_of: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, whitespace: str = WHITE_SPACE) -> "Words":
        data, text_offsets = ragged.utf8_bytes(texts)
        is_space = _whitespace_mask(data, whitespace)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = ragged.from_utf8_bytes(data, offsets).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy().astype(np.intp),
            np.searchsorted(offsets, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def rewritten(self, forms: pa.Array) -> "Words":
        """Return the words with replacement forms, which need not be distinct. Words with an empty form are dropped."""
        non_empty = np.flatnonzero(
            (pc.binary_length(forms).to_numpy() > 0)[self.form_of]
        )
        return Words(
            forms, self.form_of[non_empty], np.searchsorted(non_empty, self.bounds)
        )

    def lowered(self) -> "Words":
        """Return the words lowercased and stripped of whitespace."""
        return self.rewritten(pc.utf8_lower(pc.utf8_ltrim(self.forms, WHITE_SPACE)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order."""
        return hash_strings(self.forms)[self.form_of]

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the forms that contain a match for the regex ``pattern``."""
        return pc.match_substring_regex(self.forms, pattern).to_numpy(
            zero_copy_only=False
        )

    def totals(self, form_values: np.ndarray) -> np.ndarray:
        """Sum per-form values over the words of each text."""
        return ragged.reduce_segments(np.add, form_values[self.form_of], self.bounds)

    def joined(self, form_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate per-form lists over the words of each text, returning the flat values and per-text offsets."""
        lists = form_lists.take(self.form_of)
        return lists.values.to_numpy(), lists.offsets.to_numpy()[self.bounds]


def _whitespace_mask(data: np.ndarray, whitespace: str) -> np.ndarray:
    encoded = [space.encode() for space in whitespace]
    is_space = np.isin(np.arange(256), [space[0] for space in encoded])[data]
    multibyte_starts = np.flatnonzero(is_space & (data >= 0x80))
    is_space[multibyte_starts] = False
    for space in encoded:
        matches = multibyte_starts
        for offset, byte in enumerate(space):
            matches = matches[data[matches + offset] == byte]
        is_space[matches[:, None] + np.arange(len(space))] = True
    return is_space


class WordFormCache:
    """Caches a function's result for each word form across slices, evicting the newest half of the entries when full.

    Uncached forms are passed to the function in sorted order, so it can reuse work across common prefixes.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        return_type: pa.DataType,
        max_bytes: int = 48 << 20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forms = pa.array([], pa.large_string())
        self._values = pa.array([], return_type)

    def __call__(self, forms: pa.Array) -> pa.Array:
        """Return the function's value for each of ``forms``, which must be distinct."""
        input_indices = pc.index_in(self._forms, forms).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(forms), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(forms.take(misses)).to_numpy()]
        new_forms, cache_indices[misses] = forms.take(misses), len(
            self._forms
        ) + np.arange(len(misses))

        computed = [
            self._compute(new_forms[start : start + 16_384])
            for start in range(0, len(new_forms), 16_384)
        ]
        all_forms = pa.concat_arrays([self._forms, new_forms])
        values = pa.concat_arrays([self._values, *computed])
        num_retained = (
            len(values) // 2
            if all_forms.nbytes + values.nbytes > self._max_bytes
            else len(values)
        )
        self._forms, self._values = all_forms[:num_retained], values[:num_retained]
        return values.take(cache_indices)
