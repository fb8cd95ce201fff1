"""Tests for prefix token counts against a SentencePiece reference that encodes each prefix independently."""

import random

import pytest
from pyspark.sql.functions import col, explode, lit, sequence
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import assert_rows, get_physical_plan
from vitalake.llm import queries
from vitalake.llm.token_counts import (
    longest_prefix,
    prefix_token_counts,
    tokens_in_prefix,
    total_tokens,
    truncate_to_budget,
)

FRAGMENTS = [
    *"the unbeliev ably Straße é 中文 😀 <s> </s> <unk> <0x41> 2024 aaaa ===== ); ▁ \0 � \U0010ffff".split(),
    *[" ", " ", "   ", " " * 17, "\r", "\n", "\t", "\xa0"],
]


@pytest.fixture(scope="module")
def model_path(tokenizer_file):
    return tokenizer_file(queries.TOKEN_COUNT_MODEL)


@pytest.fixture(scope="module")
def count(model_path):
    tokenizer = SentencePieceProcessor(model_file=model_path)
    return lambda text: len(tokenizer.encode(text or ""))


def test_prefix_counts_match_reference_tokenizer(documents, model_path, count):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)]
    actual = (
        documents(enumerate(texts))
        .select("text", prefix_token_counts("text", model_path))
        .collect()
    )
    assert dict(actual) == {
        text: [count(text[:end]) for end in range(len(text) + 1)] for text in texts
    }


def test_stored_counts_support_budget_queries_without_tokenizer(
    spark, documents, model_path, count, tmp_path
):
    text = "An unbelievably wonderful 😀 day"
    path = str(tmp_path / "counts")
    documents([(1, text)]).select(
        "text", prefix_token_counts("text", model_path).alias("counts")
    ).write.parquet(path)
    input_df = spark.read.parquet(path).withColumn(
        "n", explode(sequence(lit(0), lit(40)))
    )
    result_df = input_df.select(
        "n",
        tokens_in_prefix("counts", col("n")),
        truncate_to_budget("text", "counts", col("n")),
    )

    prefixes = [text[:end] for end in range(len(text) + 1)]
    assert list(map(count, prefixes)) != sorted(map(count, prefixes))
    assert_rows(
        result_df,
        [
            (n, count(text[:n]), max(p for p in prefixes if count(p) <= n))
            for n in range(41)
        ],
    )
    assert "Python" not in get_physical_plan(result_df)
    assert input_df.select(longest_prefix("counts", -1)).first()[0] is None


def test_total_tokens_handles_edge_case_rows_and_text_without_spaces(
    documents, model_path, count
):
    rows = [*EDGE_CASE_ROWS, (8, "a" * 50_000 + "ab" * 20_000)]
    total_col = total_tokens(prefix_token_counts("text", model_path))
    assert_rows(
        documents(rows).select("doc_id", total_col),
        [(doc_id, count(text)) for doc_id, text in rows],
    )
    assert documents([]).select(total_col).collect() == []


def test_query_matches_reference_tokenizer_and_evaluates_udf_once(
    spark, data_dir, count
):
    counts_df = queries.document_token_counts(spark, data_dir)
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(text.encode()), count(text), count(text) > 4096)
        for doc_id, text in rows
    ]
    assert_rows(counts_df.drop("fitting_chars"), expected)
    assert get_physical_plan(counts_df).count("on_texts(") == 1
