"""Learn lexicons of abusive words and word stems from labelled documents in any language."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from vitalake.llm import ragged
from vitalake.llm.hashing import hash_shingles
from vitalake.llm.tasks import map_texts
from vitalake.llm.words import WHITE_SPACE, Words

# A term is either a whole word or a prefix of one of these lengths followed by an asterisk.
_STEM_LENGTHS = (4, 6)

# Maps leetspeak digits and symbols back to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_TRIM_CHARS = WHITE_SPACE + string.punctuation + "¡¿«»‘’“”„…"


@dataclass(frozen=True)
class Lexicon:
    """Terms and their ``strength``, a lower bound on the toxicity rate of the documents containing each term."""

    terms: pa.Array
    strength: np.ndarray

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return the maximum term strength for each normalised word, or 0 if no term matches."""
        indices = np.stack(
            [
                pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
                for terms in _extract_terms(words)
            ]
        )
        return np.append(self.strength, 0)[indices].max(axis=0)


def normalise_words(forms: pa.Array) -> pa.Array:
    """Lowercase words, strip surrounding punctuation and undo obfuscation such as ``1.d.1.0.t``."""
    data, offsets = ragged.utf8_bytes(pc.utf8_trim(pc.utf8_lower(forms), _TRIM_CHARS))
    return pc.replace_substring_regex(
        ragged.from_utf8_bytes(_LEETSPEAK_TABLE[data], offsets).cast(pa.string()),
        "[-._*]",
        "",
    )


def text_minhash(text: Column | str) -> Column:
    """Return the minimum hash of a text's five-word shingles, which near-duplicates usually share."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        words = Words.split(texts).lowered()
        shingles, offsets = hash_shingles(words.hashes(), words.bounds, 5)
        return pa.array(np.minimum.reduceat(shingles, offsets[:-1]).astype(np.int64))

    return map_texts(text, compute_minhashes, "long")


def learn_lexicons(
    sample: DataFrame, num_folds: int, *, min_strength: float, max_terms: int
) -> list[Lexicon]:
    """Learn one lexicon with each fold held out, followed by one from all folds.

    ``sample`` needs ``text``, ``label``, ``family`` and ``fold`` columns. Each ``family`` (a ``text_minhash`` group)
    counts once; otherwise every rare word in a heavily duplicated toxic text would look abusive. Only the top
    ``max_terms`` entries by strength, across all lexicons combined, are collected.
    """

    def strength_excluding_fold(fold: int) -> Column:
        label = when(col("fold") != fold, col("label"))
        return _wilson_lower_bound(F.sum(label), count(label))

    entries = (
        sample.groupBy("family", "fold", "label")
        .agg(F.max("text").alias("text"))
        .select(
            "fold",
            "label",
            explode(map_texts("text", _distinct_terms, "array<string>")).alias("term"),
        )
        .groupBy("term")
        .agg(
            array(*map(strength_excluding_fold, range(num_folds + 1))).alias(
                "strengths"
            )
        )
        .select("term", posexplode("strengths").alias("lexicon", "strength"))
        .filter(col("strength") >= min_strength)
        .orderBy(desc("strength"), "term", "lexicon")
        .limit(max_terms)
        .toArrow()
    )
    tables = (
        entries.filter(pc.field("lexicon") == lexicon_id)
        for lexicon_id in range(num_folds + 1)
    )
    return [
        Lexicon(table["term"].combine_chunks(), table["strength"].to_numpy())
        for table in tables
    ]


def _wilson_lower_bound(positives: Column, total: Column) -> Column:
    """Return the lower bound of the Wilson score interval with z = 2."""
    return (
        positives + 2 - 2 * sqrt(try_divide(positives * (total - positives), total) + 1)
    ) / (total + 4)


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS)
    return [words, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = Words.split(texts)
    words = words.rewritten(normalise_words(words.forms))
    term_arrays = _extract_terms(words.forms)
    terms = pa.concat_arrays(term_arrays).dictionary_encode()
    term_ids = (
        terms.indices.to_numpy()
        .reshape(len(term_arrays), len(words.forms))
        .T[words.form_of]
    )
    distinct_ids, _, offsets = ragged.distinct_items(
        term_ids.ravel(), words.bounds * len(term_arrays)
    )
    return ragged.to_list_array(terms.dictionary.take(distinct_ids), offsets)
