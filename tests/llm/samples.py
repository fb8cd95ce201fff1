"""Builders for small test corpora. All words, languages, insults and credentials are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SYLLABLES = {
    "north": "ka ko ki tu ta nok rak sik lu um".split(),
    "south": "be ba mi lo fe za dé ño ve ri".split(),
    "east": "ма но ди ра зу бе ли го ча ст".split(),
}

_CONFLICTING_COLUMNS = """
    key row node block size score label count times document digest signature left copy slot pass weight target taken
    start features fold term coverage item_id spans counts found hash copies rank language share total_before _slice
""".split()

_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}


def words(seed: int, word_count: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(word_count)
    ]


def generate_text(seed: int, word_count: int = 60, language: str = "north") -> str:
    return " ".join(words(seed, word_count, language))


LONG_TEXT = generate_text(-1, 60_000)

# Covers nulls in either column; empty, whitespace-only, non-alphabetic and very long texts; a duplicate row; and
# a duplicate ID with different texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "12 345 -- 😀"),
    (5, LONG_TEXT),
    (6, generate_text(1006)),
    (6, generate_text(1006)),
    (7, generate_text(1007)),
    (7, generate_text(1008)),
    (None, generate_text(1009)),
    (None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'theirs' AS `{name}`" for name in _CONFLICTING_COLUMNS),
        "map(1, 2) AS `a.map`",
    )


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    corpus_dir.mkdir(exist_ok=True)
    for name, columns in _TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns.items())),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)
