"""Tests for language identification: behaviour on synthetic languages and accuracy on held-out documents."""

from itertools import accumulate, pairwise, product

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, collect_rows
from vitalake.llm import queries
from vitalake.llm.language import identify_language, train_language_model
from vitalake.llm.viterbi import best_paths

TRAINING_ROWS = [
    (generate_text(seed, 80, lang), lang)
    for lang in SYLLABLES
    for seed in range(40 if lang == "north" else 20)
]


@pytest.fixture(scope="module")
def model(frame):
    edge_cases = [(None, "north"), ("", "north"), ("no label", None), TRAINING_ROWS[0]]
    return train_language_model(
        with_conflicting_columns(
            frame(TRAINING_ROWS + edge_cases, "text string, lang string")
        )
    )


@pytest.fixture
def identify(documents, model):
    def predict_language(text: str, **kwargs: float):
        return (
            documents([(1, text)])
            .select(identify_language("text", model, **kwargs))
            .first()[0]
        )

    return predict_language


def test_viterbi_matches_brute_force():
    lengths = [5, 0, 1, 7, 3, 7, 2]
    offsets = np.cumsum([0, *lengths])
    scores = np.random.default_rng(1).normal(size=(sum(lengths), 3))

    def find_best_path(doc_scores: np.ndarray) -> tuple:
        def score_path(path: tuple) -> float:
            return sum(doc_scores[i, lang] for i, lang in enumerate(path)) - 0.7 * sum(
                a != b for a, b in pairwise(path)
            )

        return max(product(range(3), repeat=len(doc_scores)), key=score_path)

    expected = [
        lang
        for doc_scores in np.split(scores, offsets[1:-1])
        for lang in find_best_path(doc_scores)
    ]
    assert best_paths(scores, offsets, 0.7).tolist() == expected


def reference_viterbi_path(scores: np.ndarray, penalty: float) -> list[int]:
    trellis = list(
        accumulate(
            scores,
            lambda acc, emissions: emissions + np.maximum(acc, acc.max() - penalty),
        )
    )
    path = []
    for path_scores in reversed(trellis):
        path.append(
            path[-1]
            if path and path_scores[path[-1]] >= path_scores.max() - penalty
            else path_scores.argmax()
        )
    return path[::-1]


@pytest.mark.parametrize("chunk_words", [1, 3, 16, 512])
@pytest.mark.parametrize("penalty", [0, 2, 9, 1000])
def test_chunking_preserves_viterbi_paths_with_tied_scores(chunk_words, penalty):
    offsets = np.array([0, 0, 1, 17, 17, 200, 900, 900])
    scores = np.random.default_rng(penalty).integers(-2, 1, (900, 3)).astype(float)
    scores[300:600] = 0
    expected = [
        lang
        for doc_scores in np.split(scores, offsets[1:-1])
        for lang in reference_viterbi_path(doc_scores, penalty)
    ]
    assert (
        best_paths(scores, offsets, penalty, chunk_words=chunk_words).tolist()
        == expected
    )
    assert (
        best_paths(scores[:0], offsets[:2], penalty, chunk_words=chunk_words).tolist()
        == []
    )


def test_mixed_language_spans_use_code_point_offsets(identify):
    segments = [
        "😀 " + generate_text(101, 40) + " 12 ",
        generate_text(102, 10, "south") + "\n",
        generate_text(103, 40) + " !",
    ]
    prediction, (first_end, second_end, text_end) = identify(
        "".join(segments)
    ), accumulate(map(len, segments))
    assert prediction.spans == [
        (0, first_end - 1, "north"),
        (first_end - 1, second_end - 1, "south"),
        (second_end - 1, text_end, "north"),
    ]
    assert prediction.lang == "north" and 0.8 < prediction.score < 0.95


def test_single_foreign_word_starts_span_only_with_different_script_or_zero_penalty(
    identify,
):
    def get_span_languages(language: str, **kwargs: float) -> list[str]:
        text = f"{generate_text(1, 9)} {generate_text(2, 1, language)} {generate_text(3, 9)}"
        return [span.lang for span in identify(text, **kwargs).spans]

    assert get_span_languages("south") == ["north"]
    assert get_span_languages("south", switch_penalty=0.0) == [
        "north",
        "south",
        "north",
    ]
    assert get_span_languages("east") == ["north", "east", "north"]


def test_falls_back_to_script_for_unseen_letters_and_to_prior_for_unseen_script(
    identify,
):
    assert identify("щщщ")[:2] == ("east", 1.0)
    assert identify("ไ")[:2] == ("north", pytest.approx(1 / 2, abs=0.05))


def test_handles_edge_case_rows(documents, odd_docs, model):
    predictions = odd_docs.select(
        "doc_id", identify_language("text", model).alias("own")
    )
    expected = [
        ("north", 1, 1) if text and text[0].isalpha() else ("und", 0, 0)
        for _, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        predictions.selectExpr("own.lang", "round(own.score, 6)", "size(own.spans)"),
        expected,
    )
    assert documents([]).select(identify_language("text", model)).collect() == []


def test_language_is_undetermined_without_training_data(frame, odd_docs):
    prediction = identify_language(
        "text", train_language_model(frame([], "text string, lang string"))
    )
    assert_rows(
        odd_docs.select(prediction["lang"], prediction["score"]),
        [("und", 0)] * len(EDGE_CASE_ROWS),
    )


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    rows = [
        (doc_id, text, lang, "a", 0)
        for doc_id, (text, lang) in enumerate(TRAINING_ROWS)
    ]
    baseline = collect_rows(
        queries.document_languages(
            spark, write_corpus(tmp_path / "true", documents=rows)
        )
    )
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    rows = [
        (doc_id, text, "wrong" if doc_id in held_out_ids else lang, "b", 0)
        for doc_id, text, lang, *_ in rows
    ]
    assert held_out_ids
    assert (
        collect_rows(
            queries.document_languages(
                spark, write_corpus(tmp_path / "false", documents=rows)
            )
        )
        == baseline
    )


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    predictions = queries.document_languages(spark, data_dir).join(docs, "doc_id")
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
