"""Tests for the operators' executor-side helpers against plain Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from vitalake.llm.hashing import KarpRabin, hash_strings, mix64
from vitalake.llm.tasks import map_texts, iter_slices
from vitalake.llm.words import WHITE_SPACE, WordFormCache, Words


def to_word_lists(words: Words) -> list[list[str]]:
    return [
        words.forms.take(form_indices).to_pylist()
        for form_indices in np.split(words.form_of, words.bounds[1:-1])
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.text(
            "aB é\n\xa0\N{EM SPACE}\N{EM DASH}\N{IDEOGRAPHIC SPACE}あ😀", max_size=12
        ),
        min_size=1,
    )
)
def test_split_is_lossless_and_handles_unicode_whitespace(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    pattern = f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+"
    assert to_word_lists(words) == [re.findall(pattern, text) for text in texts]
    assert to_word_lists(words.lowered()) == [text.lower().split() for text in texts]


def test_cache_computes_each_form_once_and_stays_correct_after_eviction():
    computed_forms = []

    def compute_lengths(forms: pa.Array) -> pa.Array:
        computed_forms.extend(forms)
        return pa.array(map(len, forms.to_pylist()))

    for max_bytes, max_misses in [(1 << 20, 60), (300, 120)]:
        computed_forms.clear()
        cache = WordFormCache(compute_lengths, pa.int64(), max_bytes)
        for start in (0, 20, 10):
            forms = ["x" * length for length in range(start, start + 40)]
            assert cache(pa.array(forms, pa.large_string())).to_pylist() == list(
                map(len, forms)
            )
        assert 60 <= len(computed_forms) <= max_misses


def test_hashes_depend_on_content_and_order_but_not_position():
    ab, ba, empty, ab_duplicate = hash_strings(pa.array(["ab", "ba", "", "ab"]))
    assert ab == ab_duplicate and len({ab, ba, empty}) == 3
    window_hashes = KarpRabin(mix64(np.array([1, 2, 3, 2, 1, 2, 3]))).windows(3)
    assert window_hashes[0] == window_hashes[4] and len(set(window_hashes)) == 4


def test_slices_cover_all_rows_and_stay_near_target_size():
    sizes = [0, 3, 3, 50, 1, 0, 9, 9]
    batches = [sizes[batch] for batch in iter_slices(pa.array(sizes), 10)]
    assert sum(batches, []) == sizes
    assert all(sum(batch) - max(batch) < 10 for batch in batches)


def test_invalid_utf8_bytes_decode_to_replacement_characters(spark):
    # Deliberately include an invalid UTF-8 byte.
    invalid_text = unhex(lit("61ff62")).cast("string")
    assert (
        spark.range(1)
        .select(map_texts(invalid_text, lambda texts: texts, "string"))
        .first()[0]
        == "a�b"
    )
