"""Tests for secret scanning against a Python regex reference. All keys, tokens and passwords here are fake."""

import hashlib
import random
import re
import string
from math import log

import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_text,
    words,
    write_corpus,
)
from tests.support import assert_rows, get_physical_plan
from vitalake.llm import queries
from vitalake.llm.secret_scan import (
    find_secrets,
    randomness_score,
    generate_training_samples,
    train_randomness_model,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *"""token TOKEN= Secret: api_key apiKey=" passwd ſecret= = : ' " . ,""".split(),
    *"AKIA ZZ99ZZ 0123456789abcdef abcd 😀 é".split(),
    *[" ", " ", "\n"],
]


def pattern_spans(text: str | None) -> list[tuple[int, int, str]]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (*match.span(), kind)
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def expected_digest_row(doc_id: int, text: str | None) -> tuple:
    spans = pattern_spans(text)
    counts = (
        sum(span[2] == kind for span in spans) for kind in ("assign", "access", "hex")
    )
    return (
        doc_id,
        *counts,
        hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans).encode()
        ).hexdigest(),
    )


def random_key(seed: int, length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


@pytest.fixture(scope="module")
def model(documents):
    return train_randomness_model(
        generate_training_samples(
            documents(
                [*((n, generate_text(n)) for n in range(60)), *EDGE_CASE_ROWS[:4]]
            )
        )
    )


@pytest.fixture(scope="module")
def scan(documents, model):
    secrets_col = find_secrets("text", model)
    return lambda texts: [
        row[0] for row in documents(enumerate(texts)).select(secrets_col).collect()
    ]


def test_patterns_return_leftmost_matches_with_code_point_offsets(scan):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)]
    texts.append("token=secret: abcdefghij")
    actual = [
        [span for span in spans if span.kind != "random"] for spans in scan(texts)
    ]
    assert actual == list(map(pattern_spans, texts))
    assert {span.kind for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_models_distinguish_unseen_keys_from_identifiers(scan):
    keys = [f"😀 {random_key(seed)}." for seed in range(200)]
    styles = [
        "_".join,
        "".join,
        lambda parts: "".join(map(str.title, parts)),
        lambda parts: "_".join(parts).upper(),
    ]
    identifiers = [
        style(words(seed, 6)) for seed in range(1000, 1050) for style in styles
    ]
    assert scan(keys) == [[(2, 34, "random")]] * len(keys)
    assert not any(scan([*identifiers, "1234567890" * 3, "-" * 40]))


def test_assigned_value_is_also_flagged_as_random_unless_placeholder(scan):
    key_spans, placeholder_spans = scan(
        [f"my_api_key = '{random_key(1)}'", "my_api_key = 'kanokrak_tutalusik'"]
    )
    assert (key_spans, placeholder_spans) == (
        [(3, 46, "assign"), (14, 46, "random")],
        [(3, 32, "assign")],
    )


def test_randomness_score_sums_transition_log_likelihood_ratios(spark, frame):
    samples = [("ab", True), ("aa", False), ("aa", False), (None, True), ("zz", None)]
    model = train_randomness_model(
        frame(samples, "sample string, is_random boolean"), smoothing=1
    )
    start_to_a_ratio = ((1 + 2 / 69) / 2) / ((2 + 5 / 71) / 3)
    a_to_b_ratio = ((1 + 2 / 69) / 2) / (1 / 71 / 3)
    (score,) = spark.range(1).select(randomness_score(lit("ab"), model)).first()
    assert score == pytest.approx(log(start_to_a_ratio * a_to_b_ratio))


def test_empty_training_set_yields_only_pattern_matches(documents):
    secrets_col = find_secrets(
        "text", train_randomness_model(generate_training_samples(documents([])))
    )
    assert documents([(1, f"{random_key(1)} {'a' * 32}")]).select(secrets_col).first()[
        0
    ] == [(33, 65, "hex")]
    assert documents([]).select(secrets_col).collect() == []


def test_handles_edge_case_rows_and_long_text_with_many_secrets(scan):
    text = (
        LONG_TEXT
        + " é passwd=abcdefgh" * 20_000
        + " "
        + random.Random(1).randbytes(50_000).hex()
    )
    expected = [*pattern_spans(text), (len(text) - 100_000, len(text), "random")]
    assert scan([row_text for _, row_text in EDGE_CASE_ROWS] + [text]) == [[]] * len(
        EDGE_CASE_ROWS
    ) + [expected]


def test_query_excludes_model_detections_from_digest(spark, tmp_path):
    texts = [
        *(generate_text(n) for n in range(30)),
        None,
        f"{random_key(1)} token={hashlib.md5().hexdigest()}",
    ]
    corpus = write_corpus(
        tmp_path, documents=[(*row, "", "", 0) for row in enumerate(texts)]
    )
    rows = sorted(queries.document_secrets(spark, corpus).collect())
    assert [row[:-1] for row in rows] == [
        expected_digest_row(*row) for row in enumerate(texts)
    ]
    assert [row.spans for row in rows[-2:]] == [
        "",
        "random:0:32,assign:33:71,hex:39:71,random:39:71",
    ]


def test_query_matches_regex_reference_without_python_udfs(spark, data_dir):
    result_df = queries.document_secrets(spark, data_dir)
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(result_df.drop("spans"), [expected_digest_row(*row) for row in rows])
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
