"""Fixtures for small test corpora and the tokenizer files in ``TOKENIZER_DIR``."""

import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm.samples import EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def tokenizer_file() -> Callable[[str], str]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return lambda filename: os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="session")
def documents(frame) -> Callable[..., DataFrame]:
    """Return a DataFrame factory for (doc_id, text) pairs that adds columns colliding with internal column names."""
    return lambda rows: with_conflicting_columns(
        frame(list(rows), "doc_id long, text string")
    )


@pytest.fixture(scope="session")
def odd_docs(documents) -> DataFrame:
    return documents(EDGE_CASE_ROWS)
