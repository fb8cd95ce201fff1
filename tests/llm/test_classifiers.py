"""Tests for the toxicity and quality classifiers: components on synthetic data, edge cases and held-out accuracy."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import assert_rows, collect_rows
from vitalake.llm import quality, queries, toxicity
from vitalake.llm.boosting import BoostedTrees, Calibration
from vitalake.llm.corpus import sample_labelled_documents
from vitalake.llm.lexicon import Lexicon

# Synthetic insults, plus a synthetic stem that forms an insult with any suffix.
INSULTS, STEM = ["grobsnit", "wozzlet"], "plof"

CLASSIFIERS = {
    "toxic": (
        toxicity.train_toxicity_model,
        toxicity.toxicity_score,
        queries.toxicity_scores,
    ),
    "quality": (
        quality.train_quality_model,
        quality.quality_score,
        queries.quality_scores,
    ),
}
parametrize_classifiers = pytest.mark.parametrize("label", CLASSIFIERS)


def make_synthetic_text(doc_id: int) -> str:
    """Generate text with insults if ``doc_id`` is a multiple of 4, and repeated words if it is a multiple of 3."""
    rng, tokens = random.Random(doc_id), words(doc_id, 30 + doc_id % 50)
    tokens = (
        [word for word in tokens[:12] for _ in range(5)] if doc_id % 3 == 0 else tokens
    )
    for _ in range(2 * (doc_id % 4 == 0)):
        tokens.insert(rng.randrange(20), rng.choice([*INSULTS, STEM + tokens[0]]))
    return " ".join(tokens)


TEXTS = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(100, 400)]
LABELS = [(doc_id, int(doc_id % 3 > 0), int(doc_id % 4 == 0)) for doc_id, _ in TEXTS]


@pytest.fixture(scope="module")
def labels(frame):
    return lambda rows: with_conflicting_columns(
        frame(rows, "doc_id long, quality int, toxic int")
    )


@pytest.fixture(scope="module")
def scores(documents, labels):
    """Return the score column of each classifier, trained on the synthetic texts and edge-case rows."""
    docs = documents(TEXTS + EDGE_CASE_ROWS)
    labels_df = labels([*LABELS, (1, 0, 0), (5, 1, 0), (6, None, None), (None, 1, 1)])
    return {
        label: score("text", train(docs, labels_df))
        for label, (train, score, _) in CLASSIFIERS.items()
    }


def make_xor_dataset() -> tuple[np.ndarray, np.ndarray]:
    """Generate a dataset whose label depends only on the interaction of features 0 and 2."""
    features = np.random.default_rng(1).normal(size=(4000, 4))
    return features, (features[:, 0] * features[:, 2] > 0).astype(int)


def test_boosted_trees_learn_feature_interaction():
    features, label = make_xor_dataset()
    model = BoostedTrees.fit(features[:3000], label[:3000], trees=40, depth=3, rate=0.3)
    assert np.mean((model(features[3000:]) > 0) == label[3000:]) > 0.95


def test_additive_model_selects_interaction_missed_by_main_effects():
    features, label = make_xor_dataset()
    main_effects_model, pairwise_model = (
        quality.AdditiveModel.fit(features[:3000], label[:3000], 50, n_pairs, 0.1)
        for n_pairs in (0, 1)
    )
    assert list(pairwise_model.tables) == [(0,), (1,), (2,), (3,), (0, 2)]
    assert np.mean((main_effects_model(features[3000:]) > 0.5) == label[3000:]) < 0.6
    assert np.mean((pairwise_model(features[3000:]) > 0.5) == label[3000:]) > 0.95


def test_calibration_pools_adjacent_violators():
    calibration = Calibration.fit(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert calibration(np.array([-9, 1, 1.5, 2, 3, 4, 5, 9])).tolist() == [
        0,
        0,
        0.25,
        0.5,
        0.5,
        0.5,
        1,
        1,
    ]


def test_toxicity_features_handle_obfuscation_and_do_not_leak_across_texts():
    lexicon = Lexicon(pa.array(["grobsnit", "plof*"]), np.array([0.9, 0.5]))
    features = toxicity.toxicity_features(
        lexicon, pa.array(["YOU old gr0b$nit, plofka!", "grobsnit", "you", ""])
    )
    assert dict(zip(toxicity.FEATURES, features[0], strict=True)) == {
        "lexicon_words": 2,
        "lexicon_density": 2 / 4,
        "strongest_word": 0.9,
        "second_strongest_word": 0.5,
        "second_person_rate": 1 / 4,
        "second_person_proximity": 1 / 2,
        "capital_rate": 3 / 18,
        "punctuation_rate": 2 / 25,
        "exclamation_rate": 1 / 4,
        "obfuscation_rate": 1 / 4,
        "words": 4,
    }
    assert not features[1:, toxicity.FEATURES.index("second_person_proximity")].any()
    assert not features[3].any()


def test_detects_insults_by_stem_when_obfuscated_and_at_end_of_long_text(
    documents, scores
):
    toxic_texts = [
        f"{generate_text(1)} {STEM}xyz {STEM}abc",
        f"W0ZZLET! {generate_text(2)} g.r.o.b.s.n.i.t",
        f"{LONG_TEXT} wozzlet grobsnit",
    ]
    predictions = documents(
        enumerate([*toxic_texts, generate_text(3), LONG_TEXT])
    ).select("doc_id", scores["toxic"] >= 0.5)
    assert_rows(predictions, [(0, True), (1, True), (2, True), (3, False), (4, False)])


def test_lexicon_excludes_benign_words_from_heavily_duplicated_toxic_text(
    documents, labels
):
    duplicates = [
        (doc_id, f"wozzlet {generate_text(7, 200, 'south')} {doc_id}")
        for doc_id in range(1000, 1060)
    ]
    model = toxicity.train_toxicity_model(
        documents(TEXTS + duplicates),
        labels(LABELS + [(n, 1, 1) for n, _ in duplicates]),
    )
    assert model.lexicon.look_up(pa.array(INSULTS)).all()
    assert not model.lexicon.look_up(pa.array(words(7, 200, "south"))).any()


def test_unseen_repetitive_text_gets_low_quality_score(documents, scores):
    predictions = documents(
        (n, make_synthetic_text(n)) for n in range(500, 530)
    ).select("doc_id", scores["quality"] >= 0.3)
    assert_rows(predictions, [(n, n % 3 > 0) for n in range(500, 530)])


@parametrize_classifiers
def test_edge_case_scores_depend_only_on_text(documents, odd_docs, scores, label):
    scored_rows = odd_docs.select("text", scores[label]).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert len({(text or "", score) for text, score in scored_rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert documents([]).select(scores[label]).collect() == []


@pytest.mark.parametrize(("label", "without_labels"), [("toxic", 0), ("quality", 0.5)])
def test_empty_or_single_class_labels_give_constant_score(
    documents, odd_docs, labels, label, without_labels
):
    train, score, _ = CLASSIFIERS[label]
    for label_rows, expected in [
        ([], without_labels),
        ([(doc_id, 1, 1) for doc_id, _ in TEXTS], 1),
    ]:
        scored_rows = odd_docs.select(
            score("text", train(documents(TEXTS), labels(label_rows)))
        ).collect()
        assert [row[0] for row in scored_rows] == pytest.approx(
            [expected] * len(EDGE_CASE_ROWS), abs=0.02
        )


def test_sample_respects_size_limit_with_duplicate_ids(documents, labels):
    assert (
        sample_labelled_documents(
            documents(TEXTS * 3), labels(LABELS * 2), "toxic", 50
        ).count()
        == 50
    )


@parametrize_classifiers
def test_held_out_labels_do_not_affect_predictions(spark, tmp_path, label):
    query = CLASSIFIERS[label][2]
    docs = [(doc_id, text, None, None, None) for doc_id, text in TEXTS]
    baseline = collect_rows(
        query(spark, write_corpus(tmp_path / "true", documents=docs, labels=LABELS))
    )
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    flipped_labels = [
        (n, high_quality ^ (n in held_out_ids), toxic ^ (n in held_out_ids))
        for n, high_quality, toxic in LABELS
    ]
    assert held_out_ids
    assert (
        collect_rows(
            query(
                spark,
                write_corpus(
                    tmp_path / "false", documents=docs[::-1], labels=flipped_labels
                ),
            )
        )
        == baseline
    )


@parametrize_classifiers
def test_held_out_accuracy_in_both_classes(spark, data_dir, label):
    # Use sf0.1: the default dataset holds out only six toxic documents, too few to estimate a rate.
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    predictions = CLASSIFIERS[label][2](spark, large_data_dir).join(
        spark.read.parquet(f"{large_data_dir}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(
        predictions.filter("held_out").groupBy(label).avg("predicted").collect()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9
