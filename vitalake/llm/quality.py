"""Quality scores from a generalised additive model with pairwise interactions (Lou et al., 2013).

The model has one lookup table per feature and per selected feature pair, and a text's log-odds are the sum of its
table entries. The tables are trained by cyclic boosting: each term in turn fits a shallow tree to the residuals using
only its own features, scaled by the learning rate. Each table can therefore be interpreted as that term's effect.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from vitalake.llm import ragged
from vitalake.llm.boosting import (
    NUM_BINS,
    Binning,
    Tree,
    prior_log_odds,
    compute_gradients_and_hessians,
    sigmoid,
)
from vitalake.llm.corpus import sample_labelled_documents
from vitalake.llm.features import count_character_classes, collect_features, share
from vitalake.llm.hashing import hash_shingles
from vitalake.llm.tasks import map_texts
from vitalake.llm.words import Words

FEATURES = (
    "words",
    "words_per_line",
    "mean_word_length",
    "short_word_rate",
    "letterless_word_rate",
    "sentence_end_rate",
    "capital_rate",
    "digit_rate",
    "symbol_rate",
    "exclamation_rate",
    "distinct_word_rate",
    "top_word_rate",
    "repeated_trigram_rate",
)


@dataclass(frozen=True)
class AdditiveModel:
    """Additive classifier. ``tables`` maps each term (one or two feature indices) to its log-odds per bin."""

    binning: Binning
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        cycles: int,
        pairs: int,
        rate: float,
    ) -> "AdditiveModel":
        """Fit main effects, then the top ``pairs`` interactions, ranked by their first tree's gain on the residuals."""
        model = cls(Binning.fit(features), prior_log_odds(labels), {})
        binned = model.binning(features)
        margins = np.full(len(labels), model.intercept)

        def fit_term(term: tuple[int, ...], derivatives: np.ndarray) -> np.ndarray:
            """Fit a tree to the term's per-bin sums rather than individual rows, and return it as a lookup table."""
            shape = (NUM_BINS,) * len(term)
            bin_indices = np.ravel_multi_index(tuple(binned[:, term].T), shape)
            histograms = np.stack(
                [
                    np.bincount(bin_indices, values, NUM_BINS ** len(term))
                    for values in derivatives
                ]
            )
            bin_grid = np.indices(shape).reshape(len(term), -1).T
            return Tree.fit(bin_grid, histograms, 2, rate)(bin_grid).reshape(shape)

        def boost(terms: list[tuple[int, ...]]) -> None:
            for term in terms * cycles:
                update = fit_term(term, compute_gradients_and_hessians(labels, margins))
                model.tables[term] = model.tables.get(term, 0) + update
                margins[:] += _entries(update, binned, term)

        boost(list(combinations(range(features.shape[1]), 1)))
        residual_derivatives = compute_gradients_and_hessians(labels, margins)
        gains = {
            pair: _entries(fit_term(pair, residual_derivatives), binned, pair)
            @ residual_derivatives[0]
            for pair in combinations(range(features.shape[1]), 2)
        }
        boost(sorted(gains, key=gains.get, reverse=True)[:pairs])
        return model

    def __call__(self, features: np.ndarray) -> np.ndarray:
        binned = self.binning(features)
        return sigmoid(
            self.intercept
            + sum(_entries(table, binned, term) for term, table in self.tables.items())
        )


def _entries(
    table: np.ndarray, binned: np.ndarray, term: tuple[int, ...]
) -> np.ndarray:
    return table[tuple(binned[:, feature] for feature in term)]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 25_000,
    cycles: int = 50,
    pairs: int = 8,
    rate: float = 0.1,
) -> AdditiveModel:
    """Train on up to ``max_rows`` texts to predict ``labels.quality``; see ``sample_labelled_documents``.

    If the labels contain only one class, every text scores close to that class. With no labels, every score is 0.5.
    """
    features, targets = collect_features(
        sample_labelled_documents(docs, labels, "quality", max_rows),
        FEATURES,
        quality_features,
    )
    return AdditiveModel.fit(features, targets, cycles, pairs, rate)


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the predicted probability that a text is high quality.

    Null texts are scored as empty strings, and long texts are not truncated. The score depends only on the text, so
    identical texts get identical scores regardless of other rows and columns.
    """
    return map_texts(
        text, lambda texts: pa.array(model(quality_features(texts))), "double"
    )


def quality_features(texts: pa.Array) -> np.ndarray:
    """Compute the feature matrix, with one row per text and columns in ``FEATURES`` order."""
    raw_words = Words.split(texts)
    char_counts = count_character_classes(raw_words)
    words = raw_words.lowered()
    lengths = pc.utf8_length(words.forms).to_numpy()
    hashes = words.hashes()
    n_word_chars = words.totals(lengths)
    _, word_freqs, distinct_word_offsets = ragged.distinct_items(
        (hashes >> 32).astype(np.int64), words.bounds
    )
    trigrams, trigram_offsets = hash_shingles(hashes, words.bounds, 3)
    _, _, distinct_trigram_offsets = ragged.distinct_items(
        (trigrams >> 32).astype(np.int64), trigram_offsets
    )
    features = {
        "words": words.counts,
        "words_per_line": words.counts / (char_counts["line_end"] + 1),
        "mean_word_length": share(n_word_chars, words.counts),
        "short_word_rate": share(words.totals(lengths <= 3), words.counts),
        "letterless_word_rate": share(
            words.totals(~words.matching(r"\pL")), words.counts
        ),
        "sentence_end_rate": share(
            words.totals(words.matching("[.?。]$")), words.counts
        ),
        "capital_rate": share(
            char_counts["upper"], char_counts["upper"] + char_counts["lower"]
        ),
        "digit_rate": share(char_counts["digit"], n_word_chars),
        "symbol_rate": share(char_counts["symbol"], n_word_chars),
        "exclamation_rate": share(char_counts["exclamation"], words.counts),
        "distinct_word_rate": share(np.diff(distinct_word_offsets), words.counts),
        "top_word_rate": share(
            ragged.reduce_segments(np.maximum, word_freqs, distinct_word_offsets),
            words.counts,
        ),
        "repeated_trigram_rate": 1
        - np.diff(distinct_trigram_offsets) / np.diff(trigram_offsets),
    }
    return np.column_stack([features[name] for name in FEATURES])
