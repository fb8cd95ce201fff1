"""Tests for applying per-document repeat counts to the corpus."""

from pyspark.sql.functions import coalesce, lit

from tests.support import assert_rows, get_physical_plan
from vitalake.llm.corpus import document_key, repeat_documents


def repeat_by_doc_id(docs):
    repeat_counts = docs.select(
        document_key().alias("key"), coalesce("doc_id", lit(1)).alias("times")
    )
    return repeat_documents(docs, repeat_counts).select("doc_id", "text")


def test_distinct_documents_are_repeated_without_sorting(documents):
    result = repeat_by_doc_id(
        documents([(0, "a"), (1, "b"), (1, "c"), (2, None), (None, "d")])
    )
    assert_rows(result, [(1, "b"), (1, "c"), (2, None), (2, None), (None, "d")])
    assert "Sort" not in get_physical_plan(result)


def test_repeat_counts_are_summed_across_duplicate_rows(documents):
    result = repeat_by_doc_id(
        documents([(0, "a"), (0, "a"), (1, "b"), *[(2, "c")] * 3])
    )
    assert_rows(result, [(1, "b"), *[(2, "c")] * 6])
