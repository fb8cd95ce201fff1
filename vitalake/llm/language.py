"""Language identification with span-level labels for mixed-language text.

Each word's candidate languages are restricted by its script and scored using character n-grams. Viterbi decoding
then finds the best label sequence, with a penalty for each language switch. A document's language is the one whose
spans contain the most letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from vitalake.llm import ragged
from vitalake.llm.tasks import (
    SLICE_BYTES,
    map_texts,
    prepare_workers,
    sanitize_text,
    iter_slices,
)
from vitalake.llm.viterbi import best_paths
from vitalake.llm.words import Words
from vitalake.sources.literals import literal_table

UNDETERMINED = "und"

# Capped because the model takes one megabyte per language and is broadcast to every executor.
MAX_LANGUAGES = 256

# The main Unicode ranges of each script. A mixed-script word is assigned whichever of its scripts is listed last.
SCRIPT_RANGES = {
    "Other": [(0x0000, 0x10FFFF)],
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS

# A word's score for any language that its script rules out.
_EXCLUDED_SCORE = -1e4


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters for ``languages``, ordered by descending frequency. Each array has one column per language.

    Attributes:
        priors: The log prior of each language, from its fraction of the documents.
        weights: The log-likelihoods of each n-gram bucket.
        candidates: For each script, whether the language is written in it.
    """

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray
    candidates: np.ndarray


def train_language_model(
    docs: DataFrame,
    *,
    docs_per_language: int = 10_000,
    min_script_share: float = 0.02,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a model from n-gram and script counts in the ``text`` of documents with a non-null ``lang``.

    Languages with more than ``docs_per_language`` documents are downsampled to about that many by text hash. A
    language is a candidate for a script if at least ``min_script_share`` of its words use it. N-gram frequencies are
    smoothed by adding the mean over all languages, weighted by ``smoothing``. Counts are pre-aggregated per task,
    so only fixed-size tables are shuffled and collected.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    labelled = docs.select("lang", "text").dropna()
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    fractions = [
        (lang, lang_id, docs_per_language / count)
        for lang_id, (lang, count) in enumerate(lang_counts)
    ]
    sample = (
        labelled.join(
            broadcast(
                literal_table(
                    spark, fractions, "lang string, language long, share double"
                )
            ),
            "lang",
        )
        .filter(pmod(xxhash64("text"), lit(1 << 40)) < col("share") * (1 << 40))
        .select("language", sanitize_text("text").alias("text"))
    )
    partial_counts = sample.mapInArrow(
        _count_features, "feature long, language long, count double"
    )
    totals = (
        partial_counts.groupBy("feature", "language")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(
        (_NUM_BUCKETS + len(SCRIPT_RANGES), max(len(lang_counts), 1)), np.float32
    )
    counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    ngrams, scripts = (
        part / np.maximum(part.sum(axis=0, dtype=float), 1)
        for part in np.split(counts, [_NUM_BUCKETS])
    )
    weights = (
        np.log(ngrams + smoothing * ngrams.mean(axis=1, keepdims=True) + 1e-12)
        / _MAX_NGRAM_LENGTH
    )
    candidates = scripts >= min_script_share
    candidates[~candidates.any(axis=1)] = True
    languages, doc_counts = zip(*lang_counts or [(UNDETERMINED, 1)], strict=True)
    priors = np.log(np.divide(doc_counts, sum(doc_counts)))
    return LanguageModel(
        list(languages), priors, weights.astype(np.float32), candidates
    )


def identify_language(
    text: Column | str,
    model: LanguageModel,
    *,
    switch_penalty: float = 12.0,
    max_word_evidence: float = 6.0,
) -> Column:
    """Return a struct of the text's ``lang``, a ``score`` from 0 to 1, and its ``spans`` (``start``, ``end``, ``lang``).

    Spans use end-exclusive code point offsets and cover the whole text. The score is the fraction of letters in the
    predicted language's spans, times the probability of the language given those spans. ``max_word_evidence`` caps
    how much one word can lower a candidate's score, so a single name or identifier can't start a new span.

    Null texts and texts without letters return ``und`` with score 0 and no spans, as does every text if the model
    was trained on no languages. Ties go to the more frequent language. Long texts are not truncated. Each row's
    result is independent of other rows and columns.
    """
    model_bc = SparkSession.active().sparkContext.broadcast(model)
    return_type = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"
    slice_bytes = SLICE_BYTES * 4 // max(len(model.languages), 4)
    return map_texts(
        text,
        lambda texts: _identify_batch(
            texts, model_bc.value, switch_penalty, max_word_evidence
        ),
        return_type,
        slice_bytes,
    )


@cache
def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to 1-based script id, with 0 for non-letters."""
    table = np.zeros(0x110000, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    return table * np.strings.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))


@dataclass(frozen=True)
class _Spelling:
    """Word forms as lowercase code points, space-padded on both sides and with non-letters replaced by spaces."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, forms: pa.Array) -> "_Spelling":
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(forms).cast(pa.string()), " ", ""
        )
        return cls(
            *ragged.code_points(pc.replace_substring_regex(padded, r"[^\pL\pM]+", " "))
        )

    def letters_and_scripts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each form's letter count and script index."""
        scripts = _build_script_table()[self.points].astype(int)
        letter_counts = ragged.reduce_segments(np.add, scripts > 0, self.bounds)
        return (
            letter_counts,
            ragged.reduce_segments(np.maximum, scripts, self.bounds) - 1,
        )

    def ngrams(self) -> Iterator[np.ndarray]:
        """For each length, yield the hash bucket of the n-gram ending at each code point, truncated at its form's start."""
        hashes = np.zeros(len(self.points), np.uint32)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            prefix_hashes = np.roll(hashes, 1)
            prefix_hashes[self.bounds[:-1]] = length
            hashes = ((prefix_hashes ^ prefix_hashes >> 15) + self.points) * np.uint32(
                0x9E3779B1
            )
            yield (hashes >> 32 - _BUCKET_BITS).astype(np.intp)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language within a partition. Feature indices cover the n-gram buckets, then the scripts."""
    counts_by_language = {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = counts_by_language.setdefault(
                language, np.zeros(_NUM_BUCKETS + len(SCRIPT_RANGES))
            )
            for text_slice in iter_slices(pc.binary_length(texts)):
                words = Words.split(texts[text_slice])
                freqs = np.bincount(words.form_of)
                spelling = _Spelling.of(words.forms)
                for buckets in spelling.ngrams():
                    counts[:_NUM_BUCKETS] += np.bincount(
                        buckets,
                        np.repeat(freqs, np.diff(spelling.bounds)),
                        _NUM_BUCKETS,
                    )
                letter_counts, scripts = spelling.letters_and_scripts()
                counts[_NUM_BUCKETS:] += np.bincount(
                    scripts[letter_counts > 0],
                    freqs[letter_counts > 0],
                    len(SCRIPT_RANGES),
                )
    for language, counts in counts_by_language.items():
        features = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "feature": features,
                "language": np.full(len(features), language),
                "count": counts[features],
            }
        )


def _score_words(
    forms: pa.Array, model: LanguageModel, max_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each form's per-language log-likelihood, relative to its best candidate, and its letter count."""
    spelling = _Spelling.of(forms)
    letters, scripts = spelling.letters_and_scripts()
    char_scores = sum(
        model.weights.take(buckets, axis=0) for buckets in spelling.ngrams()
    )
    allowed = model.candidates[scripts]
    scores = np.where(
        allowed, ragged.reduce_segments(np.add, char_scores, spelling.bounds), -np.inf
    )
    return (
        np.where(
            allowed,
            np.maximum(scores - scores.max(axis=1, keepdims=True), -max_evidence),
            _EXCLUDED_SCORE,
        ),
        letters,
    )


def _identify_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float, max_evidence: float
) -> pa.Array:
    words = Words.split(texts)
    form_scores, form_letters = _score_words(words.forms, model, max_evidence)
    alpha_indices = np.flatnonzero(form_letters[words.form_of])
    forms = words.form_of[alpha_indices]
    offsets = np.searchsorted(alpha_indices, words.bounds)
    scores = form_scores.take(forms, axis=0)
    scores[offsets[:-1][np.diff(offsets) > 0]] += model.priors
    path = best_paths(scores, offsets, switch_penalty)

    span_bounds = np.union1d(np.flatnonzero(np.diff(path)) + 1, offsets)
    span_offsets = np.searchsorted(span_bounds, offsets)
    span_doc = ragged.parent_indices(span_offsets)
    span_language = path[span_bounds[:-1]]
    letters = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        letters,
        (span_doc, span_language),
        ragged.reduce_segments(np.add, form_letters[forms], span_bounds),
    )
    main_language = letters.argmax(axis=1)
    main_scores = (
        ragged.reduce_segments(np.add, scores, span_bounds)
        * (span_language == main_language[span_doc])[:, None]
    )
    logits = ragged.reduce_segments(np.add, main_scores, span_offsets).astype(float)
    probability = np.exp(
        logits[np.arange(len(texts)), main_language]
        - np.logaddexp.reduce(logits, axis=1)
    )
    score = (
        probability
        * letters.max(axis=1)
        / np.maximum(letters.sum(axis=1), 1)
        * (model.languages != [UNDETERMINED])
    )

    # Each span runs from its first word to the next span. The first and last spans extend to the text boundaries.
    char_offsets = ragged.lengths_to_offsets(
        pc.utf8_length(words.forms).to_numpy()[words.form_of]
    )
    is_first = np.diff(span_doc, prepend=-1) > 0
    starts = np.where(
        is_first,
        0,
        char_offsets[alpha_indices[span_bounds[:-1]]]
        - char_offsets[words.bounds[span_doc]],
    )
    ends = np.where(
        np.roll(is_first, -1),
        np.diff(char_offsets[words.bounds])[span_doc],
        np.roll(starts, -1),
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [starts, ends, labels.take(span_language)], ["start", "end", "lang"]
    )
    lang = labels.take(
        np.where(np.diff(offsets) > 0, main_language, len(model.languages))
    )
    return pa.StructArray.from_arrays(
        [lang, score, ragged.to_list_array(spans, span_offsets)],
        ["lang", "score", "spans"],
    )
