"""Tests for every upsert strategy, checked against a row-by-row reference implementation."""

from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    pmod,
    spark_partition_id,
)

from tests.support import assert_rows, get_physical_plan
from vitalake.operators.upsert import (
    MergeRule,
    prefilter_by_load_keys,
    upsert,
    upsert_large,
    upsert_small,
)

TARGET_SCHEMA = "name string, year int, value int"
SOURCE_SCHEMA = f"{TARGET_SCHEMA}, day int"
MERGE_KEYS = ["name", "year"]

names = st.sampled_from(["a", "A", "b", "c", None])
years = st.integers(1, 3)
values = st.none() | st.integers(0, 3)


def by_hash_join(stored, arriving, rule, **options):
    return upsert_large(
        stored,
        arriving,
        rule,
        task=pmod(F.hash(*rule.keys), lit(3)),
        tasks=3,
        **options,
    )


parametrize_merge_strategies = pytest.mark.parametrize(
    "merge", [upsert, upsert_small, by_hash_join]
)


def reference_upsert(
    stored: list[tuple], arriving: list[tuple], nulls_match: bool
) -> list[tuple]:
    def find_matches(row: tuple, candidates: list[tuple]) -> list[tuple]:
        return [
            other
            for other in candidates
            if other[:2] == row[:2] and (nulls_match or row[0] is not None)
        ]

    def get_latest_row(rows: list[tuple]) -> tuple:
        return max(
            rows,
            key=lambda row: [
                -1 if value is None else value for value in (row[3], row[2])
            ],
        )

    updated_rows = [
        get_latest_row(matches)[:3] if (matches := find_matches(row, arriving)) else row
        for row in stored
    ]
    return updated_rows + [row[:3] for row in arriving if not find_matches(row, stored)]


@pytest.mark.parametrize(
    "route",
    [
        upsert,
        partial(upsert, hot_group_rows=3, cluster_by="year"),
        partial(upsert_small, cluster_by="year"),
        by_hash_join,
        partial(by_hash_join, hot_group_rows=3),
    ],
    ids=["window", "hot keys", "broadcast", "hash join", "hash join with hot keys"],
)
@given(
    stored=st.lists(st.tuples(names, years, values), min_size=10, max_size=20),
    arriving=st.lists(
        st.tuples(names, years, values, values), min_size=15, max_size=30
    ),
    nulls_match=st.booleans(),
)
def test_upsert_matches_reference_implementation(
    frame, route, stored, arriving, nulls_match
):
    rule = MergeRule(
        MERGE_KEYS, precedence=["day"], columns=["value"], nulls_match=nulls_match
    )
    merged_df = route(
        frame(stored, TARGET_SCHEMA), frame(arriving, SOURCE_SCHEMA), rule
    )
    assert_rows(merged_df, reference_upsert(stored, arriving, nulls_match))


@parametrize_merge_strategies
def test_adds_new_columns_and_preserves_target_only_columns(frame, merge):
    target_df = frame(
        [(1, 10, "one"), (2, 20, "two")], "id int, value int, note string"
    )
    source_df = frame(
        [(2, 21, "kg"), (3, 30, "km")], "id bigint, value bigint, `the.unit` string"
    )
    merged_df = merge(target_df, source_df, MergeRule(["id"]))
    assert merged_df.dtypes == [*target_df.dtypes, ("the.unit", "string")]
    assert_rows(
        merged_df, [(1, 10, "one", None), (2, 21, "two", "kg"), (3, 30, None, "km")]
    )


@parametrize_merge_strategies
def test_only_newer_ignores_stale_source_rows(frame, merge):
    target_df = frame(
        [("a", 1, 10, 5), ("b", 1, 10, 5), ("c", 1, 10, 5)], SOURCE_SCHEMA
    )
    source_df = frame([("a", 1, 99, 4), ("b", 1, 11, 5), ("c", 1, 1, 6)], SOURCE_SCHEMA)
    merged_df = merge(
        target_df, source_df, MergeRule(MERGE_KEYS, precedence=["day"], only_newer=True)
    )
    assert_rows(merged_df, [("a", 1, 10, 5), ("b", 1, 11, 5), ("c", 1, 1, 6)])


@parametrize_merge_strategies
def test_strict_merge_fails_only_when_duplicate_source_keys_match_target(frame, merge):
    rule = MergeRule(MERGE_KEYS, strict=True)
    duplicates = [("a", 1, 2), ("a", 1, 3)]
    assert_rows(
        merge(
            frame([("b", 1, 1)], TARGET_SCHEMA), frame(duplicates, TARGET_SCHEMA), rule
        ),
        [("b", 1, 1), *duplicates],
    )
    with pytest.raises(
        SparkRuntimeException,
        match='several arriving rows match the stored key {"name":"a"',
    ):
        merge(
            frame([("a", 1, 1)], TARGET_SCHEMA), frame(duplicates, TARGET_SCHEMA), rule
        ).collect()


def test_upsert_merges_and_sorts_with_single_shuffle(frame):
    target_df = frame(
        [(name, year, 0) for name in "ba" for year in (3, 1)], TARGET_SCHEMA
    )
    merged_df = upsert(
        target_df,
        frame([("a", 2, 5), ("b", 1, 6)], TARGET_SCHEMA),
        MergeRule(MERGE_KEYS),
        cluster_by="year",
    )
    assert merged_df.collect() == [
        ("a", 1, 0),
        ("b", 1, 6),
        ("a", 2, 5),
        ("a", 3, 0),
        ("b", 3, 0),
    ]
    assert get_physical_plan(merged_df).count("Exchange") == 1


@pytest.mark.parametrize(
    "merge",
    [
        partial(upsert, hot_group_rows=10_000),
        upsert_small,
        partial(by_hash_join, hot_group_rows=10_000),
    ],
    ids=["shuffle", "broadcast", "hash join"],
)
def test_skewed_key_stays_distributed_across_partitions(spark, merge):
    skewed_df = spark.range(0, 90_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS value"
    )
    merged_df = merge(
        skewed_df, skewed_df.withColumn("value", -col("value") - 1), MergeRule(["key"])
    )
    partition_counts_df = merged_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"),
        count_if((col("key") == 0) & (col("value") == -1)).alias("hot"),
    )
    assert partition_counts_df.agg(
        F.sum("rows"), F.sum("hot"), F.max("hot")
    ).first() == (90_000, 30_000, 5_000)


def test_small_upsert_preserves_target_partitioning(spark, frame):
    target_df = spark.range(0, 100, numPartitions=4).withColumn("value", lit(0))
    merged_df = upsert_small(
        target_df,
        frame([(7, 1), (7, 2), (500, 3)], "id int, value int"),
        MergeRule(["id"]),
    )
    expected = [(i, 2 * (i == 7), i // 25) for i in range(100)]
    assert_rows(
        merged_df.withColumn("task", least(spark_partition_id(), lit(4))),
        [*expected, (500, 3, 4)],
    )


def test_prefilter_applies_only_to_small_loads(spark, frame):
    target_df = spark.range(100)
    filtered_df = prefilter_by_load_keys(
        target_df, frame([(7,), (7,), (500,)], "id int"), ["id"]
    )
    assert_rows(filtered_df, [(7,)])
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
    assert prefilter_by_load_keys(target_df, spark.range(50), ["id"]) is target_df
