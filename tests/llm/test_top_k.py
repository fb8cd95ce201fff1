"""Tests for the top-k threshold algorithm against a brute-force reference."""

import numpy as np
import pytest

from tests.llm.samples import with_conflicting_columns, write_corpus
from tests.support import assert_matches_sql, assert_rows, get_physical_plan
from vitalake.llm import queries, sql
from vitalake.llm.top_k import SortedLists, top_inner_products

NO_ID = np.array([-1])


@pytest.fixture
def vectors(frame):
    return lambda rows: with_conflicting_columns(
        frame(rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(
    query_rows: list[tuple], corpus_rows: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in query_rows:
        candidates = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    "block_values", [60, 1 << 20], ids=["many blocks", "one block"]
)
def test_top_k_matches_brute_force_with_many_ties(vectors, block_values):
    corpus_rows = list(
        enumerate(np.random.default_rng(1).integers(-2, 3, (300, 3)).tolist())
    )
    query_rows = [*corpus_rows[::10], (999, [0, 0, 0])]
    result_df = top_inner_products(
        vectors(query_rows), vectors(corpus_rows), 7, block_values=block_values
    )
    assert_rows(result_df, brute_force_top_k(query_rows, corpus_rows, 7))
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_search_stops_early_when_upper_bound_cannot_improve_top_k():
    points = np.random.default_rng(2).integers(-10_000, 10_000, (20_000, 2))
    query = np.array([3, -5])
    result, num_scored = SortedLists(np.arange(len(points)), points).search(
        query[None], 5, NO_ID
    )
    assert result.score.tolist() == sorted(points @ query, reverse=True)[:5]
    assert num_scored < len(points) / 10


def test_full_scan_query_does_not_prevent_other_queries_stopping_early():
    points = np.random.default_rng(2).integers(-10_000, 10_000, (20_000, 2))
    query_vectors = np.array([[0, 0], *[[3, -5]] * 9])
    _, num_scored = SortedLists(np.arange(len(points)), points).search(
        query_vectors, 5, NO_ID.repeat(len(query_vectors))
    )
    assert len(points) < num_scored < 2 * len(points)


@pytest.mark.parametrize(
    "largest",
    [1, 3, 1000, 2**29],
    ids=["most tie", "many tie", "few tie", "beyond doubles"],
)
def test_batched_search_matches_brute_force(largest):
    rng = np.random.default_rng(largest)
    for size, dim, k in rng.integers(1, [200, 6, 12], (40, 3)).tolist():
        ids = rng.permutation(size)
        points = rng.integers(-largest, largest + 1, (size, dim))
        result, _ = SortedLists(ids, points).search(points[:9], k, ids[:9])
        corpus_rows = list(zip(ids.tolist(), points.tolist(), strict=True))
        expected = [
            (query_id, vec_id, score)
            for query_id, _, vec_id, score in brute_force_top_k(
                corpus_rows[:9], corpus_rows, k
            )
        ]
        assert (
            list(zip(ids[result.query], result.vec_id, result.score, strict=True))
            == expected
        )


def test_handles_duplicates_nulls_and_mismatched_dimensions(vectors):
    valid_rows = [
        (1, [2, 1]),
        (2, [5]),
        (2, [5]),
        (3, []),
        (4, [-1, -1, 9]),
        *[(5, [-9, 0])] * 20,
    ]
    corpus_df = vectors([*valid_rows, (None, [9, 9]), (6, None)])
    result_df = top_inner_products(
        vectors([valid_rows[0], valid_rows[0], (7, None)]), corpus_df, 6
    )
    assert_rows(result_df, brute_force_top_k(valid_rows[:1], valid_rows, 6))
    assert_rows(
        top_inner_products(vectors([(8, [])]), vectors([(3, [])])), [(8, 1, 3, 0)]
    )
    assert (
        top_inner_products(vectors([]), corpus_df).count()
        == top_inner_products(corpus_df, vectors([])).count()
        == 0
    )


def test_scores_are_exact_beyond_double_precision_and_raise_on_overflow():
    index = SortedLists(np.arange(2), np.array([[2**31, 0], [2**31, 1]]))
    assert index.search(np.array([[2**31, 1]]), 1, NO_ID)[0].score.tolist() == [
        2**62 + 1
    ]
    with pytest.raises(OverflowError):
        index.search(np.array([[2**32, 0]]), 1, NO_ID)


def test_excludes_vectors_with_null_or_non_finite_components(spark, tmp_path):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 2.0]),
        *enumerate(invalid_vectors, 2),
        *((100 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    result_df = queries.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert_rows(result_df, [(0, 1, 1, 1024 * 512 - 2048)])


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir), sql.NEAREST_EMBEDDINGS, data_dir
    )
