"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_rows, counting_rows, get_physical_plan
from vitalake.operators.components import label_components
from vitalake.operators.correlation import correlate_pairs
from vitalake.operators.groups import with_group_totals
from vitalake.operators.lookup import lookup
from vitalake.operators.moments import moments_by
from vitalake.operators.ordering import (
    rank_in_slices,
    rank_in_window,
    running_total,
    sort_evenly,
)
from vitalake.operators.profile import profile_columns

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("hot_group_rows", [1, 3, 1000])
def test_group_totals_are_independent_of_hot_group_threshold(frame, hot_group_rows):
    rows = [("a", 1), ("a", 2), ("a", None), (None, 4), (None, 5), (None, 5), ("b", 7)]
    df = frame(rows, "key string, n int")
    totals_df = with_group_totals(
        df, ["key"], {"sum": F.sum("n")}, hot_group_rows=hot_group_rows
    )
    assert_rows(
        totals_df, [(key, n, {"a": 3, None: 14, "b": 7}[key]) for key, n in rows]
    )


def test_lookup_matches_null_keys_only_when_enabled(frame):
    df = frame([("a",), (None,)], "key string")
    lookup_df = frame([("a", 1), (None, 2)], "key string, n int")
    assert_rows(lookup(df, lookup_df, ["key"]), [("a", 1), (None, None)])
    assert_rows(lookup(df, lookup_df, ["key"], nulls_match=True), [("a", 1), (None, 2)])


def test_lookup_allows_aqe_skew_join_optimisation(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id))"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("rank", [rank_in_window, rank_in_slices])
def test_descending_ranks_match_brute_force(frame, configure, rank):
    configure(NO_COALESCE_CONF)
    rng = random.Random(1)
    rows = [
        (rng.choice(["big"] * 6 + ["small", None]), rng.randrange(40))
        for _ in range(300)
    ]

    def with_rank(group: str, value: int) -> tuple:
        values = [other for other_group, other in rows if other_group == group]
        return group, value, 1 + sum(other > value for other in values), len(values)

    assert_rows(
        rank(frame(rows, "g string, v int"), ["g"], "v", descending=True),
        [with_rank(*row) for row in rows],
    )


def test_running_total_accumulates_across_partitions(frame, configure):
    configure(NO_COALESCE_CONF)
    rng = random.Random(5)
    rows = [
        (rng.choice(["big"] * 6 + ["small", None]), i, rng.randrange(9))
        for i in range(300)
    ]

    def with_totals(group: str, i: int, amount: int) -> tuple:
        group_rows = [row for row in rows if row[0] == group]
        return (
            group,
            i,
            amount,
            sum(row[2] for row in group_rows if row[1] < i),
            sum(row[2] for row in group_rows),
        )

    totals_df = running_total(
        frame(rows, "g string, at int, amount int"), ["g"], ["at"], "amount"
    )
    assert_rows(totals_df, [with_totals(*row) for row in rows])


def test_sort_evenly_spreads_skewed_key_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    skewed_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id % 7, 3) AS year"
    )
    sorted_rows = (
        sort_evenly(skewed_df, "year")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [row.year for row in sorted_rows] == sorted(row.year for row in sorted_rows)
    assert len({row.task for row in sorted_rows if row.year == 3}) > 2


def test_connected_components_for_long_chain_star_and_isolated_nodes(frame, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    chain = random.Random(2).sample(range(100, 200), 100)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(10, 50)),
        (5, 5),
        (50, 10),
        (None, 6),
    ]
    nodes = [*chain, *range(10, 51), 5, 6]
    nodes_df = frame([(node,) for node in nodes], "id int")
    edges_df = frame(edges, "a int, b int")
    components_df = label_components(nodes_df, "id", edges_df, edges_per_task=16)
    assert_rows(
        components_df, [(node, 100 if node >= 100 else min(node, 10)) for node in nodes]
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"cells_per_shard": 100, "variables_per_block": 3}],
    ids=["whole", "tiled"],
)
def test_pair_correlations_match_numpy(frame, sizes):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=60)
    series = {
        "plain": dict(enumerate(noise)),
        "offset": dict(enumerate(1e9 + noise + rng.normal(size=60))),
        "offset but for one": {**dict(enumerate(1e9 - noise[:40])), 99: 0.5},
        "flat": dict.fromkeys(range(60), 0.1),
        "flat where shared": {**dict.fromkeys(range(30), 0.7), 98: 0.1, 97: 5.0},
        "Sparse": {i: rng.normal() for i in range(0, 60, 4)},
        "rare": {1: 1.0, 2: 2.0},
    }
    rows = [
        (name, i, value)
        for name, values in series.items()
        for i, value in values.items()
    ]
    actual = correlate_pairs(
        frame(rows, "name string, at int, value double"), "name", ["at"], 10, **sizes
    ).collect()

    expected = []
    for a, b in combinations(sorted(series), 2):
        if len(shared_keys := series[a].keys() & series[b].keys()) >= 10:
            x, y = ([series[name][i] for i in shared_keys] for name in (a, b))
            correlation = (
                pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-6)
                if np.ptp(x) and np.ptp(y)
                else None
            )
            expected.append((a, b, len(shared_keys), correlation))
    assert sorted(map(tuple, actual)) == expected


@pytest.mark.parametrize(
    "cells_per_shard", [20_000, 10_000_000], ids=["shards", "chunks"]
)
def test_correlation_keeps_precision_without_join_when_overlap_is_far_from_medians(
    spark, frame, cells_per_shard
):
    rng = np.random.default_rng(6)
    overlap = 1e10 + rng.normal(size=(30, 200)) + rng.normal(size=200)
    rows = [
        (f"v{var_id:02}", i, value)
        for var_id, values in enumerate(overlap)
        for i, value in enumerate(values)
    ]
    rows += [
        (f"v{var_id:02}", 1000 * (var_id + 1) + i, rng.normal())
        for var_id in range(30)
        for i in range(300)
    ]
    df = frame(
        rng.permutation(np.array(rows, object)).tolist(),
        "name string, at int, value double",
    )
    with counting_rows(spark) as row_counts:
        actual = sorted(
            correlate_pairs(
                df, "name", ["at"], 10, cells_per_shard=cells_per_shard
            ).collect()
        )
    assert [row.correlation for row in actual] == pytest.approx(
        np.corrcoef(overlap)[np.triu_indices(30, 1)], abs=1e-6
    )
    assert row_counts["shuffled"] < 1.5 * len(rows)


def test_combined_fold_moments_match_full_dataset(frame):
    values = np.random.default_rng(4).normal([1e6, 0, 0.1], [1, 3, 0], size=(50, 3))
    df = frame(
        [(i % 2, *row) for i, row in enumerate(values)],
        "fold int, a double, b double, c double",
    )
    fold_moments = moments_by(df, ["a", "b", "c"], col("fold"))
    combined = fold_moments[0] + fold_moments[1]
    assert combined.count == 50
    assert combined.mean == pytest.approx(values.mean(axis=0))
    assert combined.covariance == pytest.approx(np.cov(values.T, bias=True), abs=1e-8)
    assert combined.deviation[2] == 0


def test_profile_distinguishes_null_from_empty_and_ignores_sign_of_zero(frame):
    schema = "`a.b` string, x float, nothing int"
    rows = [
        ("", 0.0, None),
        (None, -0.0, None),
        ("a", 1.0, None),
        ("A", None, None),
        ("a", 1.0, None),
    ]
    assert_rows(
        profile_columns(frame(rows, schema)),
        [("a.b", 5, 1, 3), ("x", 5, 1, 2), ("nothing", 5, 5, 0)],
    )
    assert_rows(
        profile_columns(frame([], schema)),
        [(name, 0, 0, 0) for name in ("a.b", "x", "nothing")],
    )
