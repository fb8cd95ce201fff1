"""Tests for decontamination: greedy string tiling against a brute-force reference, and injected benchmark items."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, generate_text, words
from tests.support import assert_rows
from vitalake.llm import queries
from vitalake.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
    greedy_string_tiling,
)
from vitalake.llm.hashing import mix64

BENCHMARK_ITEM = words(500, 40)


@pytest.fixture
def benchmark_of(frame):
    return lambda rows: frame(list(rows), "item_id long, text string").selectExpr(
        "*", "1 AS block", "2 AS key"
    )


def brute_force_tiling(
    item: list, document: list, min_tile_length: int
) -> list[tuple[int, int, int]]:
    item = list(item)
    document = list(document)
    tiles = []
    for length in range(len(item), min_tile_length - 1, -1):
        for i in range(len(item) - length + 1):
            for j in range(len(document) - length + 1):
                if item[i : i + length] == document[j : j + length]:
                    item[i : i + length], document[j : j + length] = [
                        "item"
                    ] * length, ["document"] * length
                    tiles.append((i, j, length))
    return tiles


@settings(max_examples=400)
@given(
    st.lists(st.integers(0, 2), max_size=18),
    st.lists(st.integers(0, 2), max_size=25),
    st.integers(1, 4),
)
def test_greedy_string_tiling_matches_brute_force(item, document, min_tile_length):
    tiles = greedy_string_tiling(
        mix64(np.array(item, int)), mix64(np.array(document, int)), min_tile_length
    )
    assert tiles == brute_force_tiling(item, document, min_tile_length)


@pytest.mark.parametrize(
    "block_bytes", [150, 1 << 20], ids=["many blocks", "one block"]
)
def test_seed_filtering_has_no_false_negatives(documents, benchmark_of, block_bytes):
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randrange(16)) for _ in range(15)]
    texts = [rng.choices("abc", k=rng.randrange(30)) for _ in range(60)]
    docs = documents(enumerate(map(" ".join, texts)))
    benchmark = benchmark_of(enumerate(map(" ".join, items)))
    overlaps = (
        find_overlaps(docs, benchmark, block_bytes=block_bytes)
        .select("key.doc_id", "item_id", "tiles")
        .collect()
    )
    tilings = (
        (d, i, brute_force_tiling(item, text, 4))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    )
    expected = [
        (d, i, tiles)
        for d, i, tiles in tilings
        if tiles and 2 * sum(t[2] for t in tiles) >= len(items[i])
    ]
    assert len(expected) > 20
    assert sorted(overlaps) == expected


def test_finds_each_item_offset_in_document_containing_entire_benchmark(
    documents, benchmark_of
):
    items = [generate_text(seed, 30) for seed in range(3000)]
    overlaps = find_overlaps(
        documents([(1, " and ".join(items))]), benchmark_of(enumerate(items))
    )
    assert sorted(overlaps.select("item_id", "tiles").collect()) == [
        (n, [(0, 31 * n, 30)]) for n in range(len(items))
    ]


def test_tiles_do_not_span_unmatched_words_or_document_boundaries(
    documents, benchmark_of
):
    texts = [
        [*BENCHMARK_ITEM[:20], "between", *BENCHMARK_ITEM[20:]],
        BENCHMARK_ITEM[:19],
        BENCHMARK_ITEM[19:38],
    ]
    docs = documents(enumerate(map(" ".join, texts))).coalesce(1)
    overlaps = find_overlaps(docs, benchmark_of([(1, " ".join(BENCHMARK_ITEM))]))
    assert overlaps.select("key.doc_id", "tiles").collect() == [
        (0, [(0, 0, 20), (20, 21, 20)])
    ]


def test_flags_reordered_and_reformatted_passages_but_not_scattered_words(
    documents, benchmark_of
):
    injected_passages = {
        1: [
            *BENCHMARK_ITEM[30:],
            "between",
            *BENCHMARK_ITEM[10:30],
            *BENCHMARK_ITEM[:10],
        ],
        2: [
            "("
            + ",\n".join(BENCHMARK_ITEM[:20]).upper()
            + "—"
            + "-".join(BENCHMARK_ITEM[20:])
            + ")"
        ],
        3: BENCHMARK_ITEM[:20],
        4: BENCHMARK_ITEM[:19],
        5: BENCHMARK_ITEM[:10] * 4,
        6: BENCHMARK_ITEM[::-1],
    }
    docs = documents(
        (n, f"{generate_text(n)} {' '.join(passage)} {generate_text(n + 50)}")
        for n, passage in injected_passages.items()
    )
    flagged_df = flag_contaminated(
        docs, find_overlaps(docs, benchmark_of([(9, " ".join(BENCHMARK_ITEM))]))
    )
    clean_rows = [(doc_id, False, None, 0) for doc_id in (4, 5, 6)]
    assert_rows(
        flagged_df, [(1, True, 9, 1), (2, True, 9, 1), (3, True, 9, 0.5), *clean_rows]
    )


def test_cjk_text_is_tiled_by_character(documents, benchmark_of):
    overlaps = find_overlaps(
        documents([(1, "前文五六七八中间一二三四后文")]),
        benchmark_of([(9, "一二三四五六七八")]),
    )
    assert overlaps.select("coverage", "tiles").collect() == [
        (1, [(0, 8, 4), (4, 2, 4)])
    ]


def test_handles_edge_case_rows(odd_docs, benchmark_of):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items = [
        (1, None),
        (2, ""),
        (3, "12 345"),
        (5, suffix),
        (4, suffix),
        (4, suffix),
        (None, generate_text(1006)),
    ]
    overlaps = find_overlaps(
        odd_docs,
        benchmark_of([*items, (6, generate_text(1008)), (7, generate_text(1009))]),
    )
    assert_rows(
        flag_contaminated(odd_docs, overlaps).drop("coverage"),
        [(5, True, 4), (6, True, None), (6, True, None), (7, True, 6), (None, True, 7)]
        + [(doc_id, False, None) for doc_id in (1, 2, 3, 4, 7, None)],
    )
    clean_df = drop_contaminated(odd_docs, overlaps)
    assert clean_df.dtypes == odd_docs.dtypes
    assert_rows(
        clean_df.select("doc_id", "text"),
        [*EDGE_CASE_ROWS[:4], (7, generate_text(1007)), (None, None)],
    )


def test_handles_empty_tables(documents, odd_docs, benchmark_of):
    assert drop_contaminated(
        odd_docs, find_overlaps(odd_docs, benchmark_of([]))
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_overlaps(documents([]), benchmark_of([(1, generate_text(1))])).count() == 0
    )


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(spark, data_dir):
    def read_normalised_texts(table: str, id_column: str) -> list:
        df = spark.read.parquet(f"{data_dir}/{table}.parquet")
        return df.selectExpr(
            id_column, r"regexp_replace(lower(text), '[^\\p{L}\\p{N}]', '')"
        ).collect()

    items = read_normalised_texts("benchmark", "item_id")
    expected = [
        (doc_id, any(item in text for _, item in items))
        for doc_id, text in read_normalised_texts("documents", "doc_id")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_contamination(spark, data_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
