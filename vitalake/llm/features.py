"""Dense text features: character counts shared by several models, and feature collection for labelled samples."""

from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitalake.llm import ragged
from vitalake.llm.tasks import map_texts
from vitalake.llm.words import WHITE_SPACE, Words

CHARACTER_CLASSES = (
    "symbol",
    "lower",
    "upper",
    "digit",
    "space",
    "line_end",
    "punctuation",
    "exclamation",
)


def count_character_classes(words: Words) -> dict[str, np.ndarray]:
    """Return per-text counts for each of the ``CHARACTER_CLASSES``. Uncased letters count as ``lower``."""
    codepoints, offsets = ragged.code_points(words.forms)
    bins = _build_character_class_table()[codepoints].astype(np.intp) * len(
        words.forms
    ) + ragged.parent_indices(offsets)
    form_counts = np.split(
        np.bincount(bins, minlength=len(CHARACTER_CLASSES) * len(words.forms)),
        len(CHARACTER_CLASSES),
    )
    return dict(zip(CHARACTER_CLASSES, map(words.totals, form_counts), strict=True))


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return ``count`` as a fraction of ``total``, treating 0 / 0 as 0."""
    return count / np.maximum(total, 1)


def collect_features(
    sample: DataFrame,
    feature_names: Sequence[str],
    feature_fn: Callable[[pa.Array], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels for ``sample_labelled_documents`` output, in an order independent of partitioning."""

    def compute_features(texts: pa.Array) -> pa.Array:
        return ragged.to_list_array(
            feature_fn(texts).ravel(), np.arange(len(texts) + 1) * len(feature_names)
        )

    features = map_texts("text", compute_features, "array<double>").alias("features")
    table = sample.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    return (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(feature_names)),
        table["label"].to_numpy(),
    )


@cache
def _build_character_class_table() -> np.ndarray:
    characters = np.arange(0x110000, dtype="<u4").view("<U1")
    selectors = {
        "lower": np.strings.isalpha(characters),
        "upper": np.strings.isupper(characters),
        "digit": np.strings.isdigit(characters),
        "space": list(map(ord, WHITE_SPACE)),
        "line_end": ord("\n"),
        "punctuation": list(map(ord, ".,;:'\"()-。、，")),
        "exclamation": list(map(ord, "!?¡¿！？")),
    }
    table = np.zeros(len(characters), np.uint8)
    for char_class, selector in selectors.items():
        table[selector] = CHARACTER_CLASSES.index(char_class)
    return table
