"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The features are the density of terms from a learnt lexicon, their proximity to a second-person pronoun, and the rates
of capitals, punctuation and obfuscated words. Both the lexicon and the trees overfit their training rows. To avoid
leakage, each training row gets its features from an out-of-fold lexicon, and the calibration is fitted only on
out-of-fold margins.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from vitalake.llm import ragged
from vitalake.llm.boosting import BoostedTrees, Calibration
from vitalake.llm.corpus import sample_labelled_documents
from vitalake.llm.features import count_character_classes, collect_features, share
from vitalake.llm.lexicon import Lexicon, learn_lexicons, normalise_words, text_minhash
from vitalake.llm.tasks import map_texts
from vitalake.llm.words import Words
from vitalake.scratch import materialise

FEATURES = (
    "lexicon_words",
    "lexicon_density",
    "strongest_word",
    "second_strongest_word",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "words",
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u ur du dich dir dein deine euch tu te toi ton ta tes vous votre tú ti tus usted"
).split()

# Matches digits or symbols between letters, or single letters separated by dots, dashes or underscores.
_OBFUSCATION_PATTERN = r"\pL[0-9@$*!#]+\pL|(?:^|\PL)(?:\pL[-._]){2}\pL"

_FOLDS = 4


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration(self.trees(toxicity_features(self.lexicon, texts)))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 25_000,
    max_terms: int = 100_000,
    min_strength: float = 0.4,
    trees: int = 40,
    depth: int = 3,
    rate: float = 0.3,
) -> ToxicityModel:
    """Train on the ``text`` and ``labels.toxic`` of at most ``max_rows`` documents; see ``sample_labelled_documents``.

    A term is added to the lexicon if the toxic rate of its documents is confidently above ``min_strength``, which
    should be well above the base rate. With single-class labels every text scores that class; with no labels, 0.
    """
    sample = materialise(
        sample_labelled_documents(docs, labels, "toxic", max_rows).withColumn(
            "family", text_minhash("text")
        )
    )
    # Assign duplicates to the same fold to prevent leakage between folds.
    sample = sample.withColumn("fold", pmod("family", lit(_FOLDS)))
    *oof_lexicons, lexicon = learn_lexicons(
        sample, _FOLDS, min_strength=min_strength, max_terms=max_terms
    )
    folds = [
        collect_features(
            sample.filter(col("fold") == fold),
            FEATURES,
            partial(toxicity_features, oof_lexicon),
        )
        for fold, oof_lexicon in enumerate(oof_lexicons)
    ]
    features, targets = map(np.concatenate, zip(*folds, strict=True))
    fold_ids = np.repeat(
        range(_FOLDS), [len(fold_features) for fold_features, _ in folds]
    )

    def fit(rows: np.ndarray | slice) -> BoostedTrees:
        return BoostedTrees.fit(features[rows], targets[rows], trees, depth, rate)

    oof_margins = np.concatenate(
        [fit(fold_ids != fold)(held_out) for fold, (held_out, _) in enumerate(folds)]
    )
    return ToxicityModel(
        lexicon, fit(slice(None)), Calibration.fit(oof_margins, targets)
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic.

    A null text is scored as empty, and long texts are never truncated. The score depends only on the text, so equal
    texts get equal scores regardless of other rows and columns.
    """
    return map_texts(text, model, "double")


def toxicity_features(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    raw_words = Words.split(texts)
    char_counts = count_character_classes(raw_words)
    words = raw_words.rewritten(normalise_words(raw_words.forms))
    strength = lexicon.look_up(words.forms)
    is_pronoun = pc.is_in(words.forms, pa.array(SECOND_PERSON)).to_numpy(
        zero_copy_only=False
    )
    lexicon_words, (strongest, second_strongest) = words.totals(
        strength > 0
    ), _top_two_strengths(words, strength)
    features = {
        "lexicon_words": lexicon_words,
        "lexicon_density": share(lexicon_words, words.counts),
        "strongest_word": strongest,
        "second_strongest_word": second_strongest,
        "second_person_rate": share(words.totals(is_pronoun), words.counts),
        "second_person_proximity": _pronoun_proximity(words, strength > 0, is_pronoun),
        "capital_rate": share(
            char_counts["upper"], char_counts["upper"] + char_counts["lower"]
        ),
        "punctuation_rate": share(
            char_counts["punctuation"] + char_counts["symbol"],
            sum(char_counts.values()),
        ),
        "exclamation_rate": share(char_counts["exclamation"], words.counts),
        "obfuscation_rate": share(
            words.totals(raw_words.matching(_OBFUSCATION_PATTERN)), words.counts
        ),
        "words": words.counts,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _top_two_strengths(words: Words, strength: np.ndarray) -> list[np.ndarray]:
    """Return the two highest word strengths in each text, since a single lexicon match may occur by chance."""
    positions = np.flatnonzero((strength > 0)[words.form_of])
    match_strengths = strength[words.form_of[positions]]
    offsets = np.searchsorted(positions, words.bounds)
    descending = np.append(
        match_strengths[np.lexsort((-match_strengths, ragged.parent_indices(offsets)))],
        0,
    )
    return [
        descending[np.where(np.diff(offsets) > rank, offsets[:-1] + rank, -1)]
        for rank in range(2)
    ]


def _pronoun_proximity(
    words: Words, abusive_mask: np.ndarray, pronoun_mask: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum word distance from an abusive word to a pronoun, or 0 if either is absent."""
    positions = np.flatnonzero((abusive_mask | pronoun_mask)[words.form_of])
    text_ids = np.searchsorted(words.bounds, positions, "right") - 1
    is_abusive = abusive_mask[words.form_of[positions]]
    is_pair = (np.diff(text_ids) == 0) & (is_abusive[1:] != is_abusive[:-1])
    proximity = np.zeros(len(words.counts))
    np.maximum.at(proximity, text_ids[1:][is_pair], 1 / np.diff(positions)[is_pair])
    return proximity
