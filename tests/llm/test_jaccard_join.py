"""Tests for the Jaccard join against a brute-force reference, and for Bayesian candidate pruning."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, generate_text, words
from tests.support import (
    assert_matches_sql,
    assert_rows,
    counting_rows,
    simulate_executor_loss,
    collect_rows,
)
from vitalake.llm import queries, sql
from vitalake.llm.jaccard_join import drop_near_duplicates, jaccard_join
from vitalake.llm.minhash import SimilarityConfig, least_agreements


def brute_force_jaccard_join(
    texts: list[str], shingle_size: int = 5, threshold: float = 0.8
) -> list[tuple]:
    token_lists = [text.lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        for tokens in token_lists
    ]
    adjacency = np.array(
        [
            [len(a & b) / len(a | b) >= threshold for b in shingle_sets]
            for a in shingle_sets
        ]
    )
    cluster_ids = np.linalg.matrix_power(adjacency, len(texts)).argmax(axis=1)
    return list(
        zip(
            range(len(texts)),
            cluster_ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            strict=True,
        )
    )


def make_near_duplicate_chains() -> list[str]:
    """Generate groups of texts by lightly editing earlier members, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(1), []
    for group_id, group_size in enumerate([120, 30, 10, 5, 2, 2, 1, 1]):
        members = [words(group_id, 70 + 10 * group_id)]
        while len(members) < group_size:
            variant = list(rng.choice(members))
            for _ in range(rng.randrange(3)):
                variant[rng.randrange(len(variant))] = rng.choice(
                    ["new", "NEW", "other\n"]
                )
            members.append(variant)
        texts += map(" ".join, members)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("block_texts", [16, 1024], ids=["many tiles", "one tile"])
def test_clusters_and_link_counts_match_brute_force(documents, block_texts):
    texts = make_near_duplicate_chains()
    joined_df = jaccard_join(documents(enumerate(texts)), block_texts=block_texts)
    assert_rows(
        joined_df.select("doc_id", "class_id", "n_links"),
        brute_force_jaccard_join(texts),
    )


def test_custom_shingle_size_and_threshold(documents):
    texts = make_near_duplicate_chains()
    joined_df = jaccard_join(
        documents(enumerate(texts)), SimilarityConfig(threshold=0.9, shingle_words=2)
    )
    assert_rows(
        joined_df.select("doc_id", "class_id", "n_links"),
        brute_force_jaccard_join(texts, 2, 0.9),
    )


def test_similarity_threshold_is_inclusive(documents):
    texts = [
        " ".join(words(seed, 104)[:length])
        for seed, prefix_length in enumerate([84, 83])
        for length in (104, prefix_length)
    ]
    joined_df = jaccard_join(documents(enumerate(texts)))
    assert_rows(
        joined_df.select("class_id", "n_links"), [(0, 1), (0, 1), (2, 0), (3, 0)]
    )


def test_pruning_cutoff_matches_posterior_tolerance():
    similarity = np.linspace(0, 1, 200_001)

    def compute_tail_probability(n_matches: int, n_hashes: int) -> float:
        density = similarity**n_matches * (1 - similarity) ** (n_hashes - n_matches)
        return density[similarity >= 0.8].sum() / density.sum()

    for n_hashes in (32, 160):
        min_matches = least_agreements(n_hashes, 0.8, 1e-4)
        assert (
            compute_tail_probability(min_matches - 1, n_hashes)
            < 1e-4
            <= compute_tail_probability(min_matches, n_hashes)
        )


def test_pruning_drops_candidates_that_only_share_a_passage():
    texts = pa.array(
        [f"{generate_text(0, 64)} {generate_text(seed, 36)}" for seed in range(1, 41)]
    )
    pair_mask = np.triu(np.ones((40, 40), bool), 1)
    signatures = SimilarityConfig().signatures(texts)
    assert SimilarityConfig(tolerance=0).likely_pairs(signatures, pair_mask).sum() > 100
    assert SimilarityConfig().likely_pairs(signatures, pair_mask).sum() == 0


def test_handles_edge_case_rows(documents):
    rows = [
        *EDGE_CASE_ROWS,
        (8, LONG_TEXT[:-500]),
        (9, LONG_TEXT[:200_000]),
        (10, generate_text(1009)),
        (11, "12 345"),
    ]
    assert_rows(
        jaccard_join(documents(rows)).drop("key"),
        [
            (1, 1, 3, True),
            (2, 1, 3, False),
            (3, 1, 3, False),
            (None, 1, 3, False),
            (4, 4, 0, True),
            (11, 11, 0, True),
        ]
        + [
            (5, 5, 1, True),
            (8, 5, 1, False),
            (9, 9, 0, True),
            (6, 6, 1, True),
            (6, 6, 1, False),
        ]
        + [(7, 7, 0, True), (7, 7, 0, True), (10, 10, 1, True), (None, 10, 1, False)],
    )
    assert jaccard_join(documents([])).count() == 0


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "key"),
        [(doc_id, "theirs") for doc_id in (1, 4, 5, 6, 7, 7, None)],
    )


def test_large_duplicate_clusters_are_joined_without_shuffling_all_pairs(
    spark, documents
):
    texts = (
        [f"{generate_text(1, 100)} {n}" for n in range(1500)]
        + [generate_text(2)] * 1500
        + [generate_text(n, 20) for n in range(3, 1503)]
    )
    with counting_rows(spark) as row_counts:
        link_histogram = (
            jaccard_join(documents(enumerate(texts)), block_texts=400)
            .groupBy("n_links")
            .count()
        )
        assert_rows(link_histogram, [(1499, 3000), (0, 1500)])
    assert row_counts["shuffled"] < 1500 * 1499 / 2 / 2
    simulate_executor_loss(spark)
    assert collect_rows(link_histogram) == {(1499, 3000): 1, (0, 1500): 1}


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicate_classes(spark, data_dir),
        sql.NEAR_DUPLICATE_CLASSES,
        data_dir,
    )
