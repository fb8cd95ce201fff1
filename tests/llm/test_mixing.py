"""Tests for source mixing: targets against an iterative reference, and even interleaving of sources."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.llm.samples import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows,
    simulate_executor_loss,
    get_physical_plan,
    collect_rows,
)
from vitalake.llm import mixing, queries, sql

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def sized(frame):
    """Return a factory that builds documents from (source, word count) pairs."""

    def make_documents(specs):
        rows = [
            (doc_id, "w " * word_count, source)
            for doc_id, (source, word_count) in enumerate(specs)
        ]
        return with_conflicting_columns(
            frame(rows, "doc_id long, text string, source string")
        )

    return make_documents


@pytest.fixture
def uneven(sized, configure):
    configure(NO_COALESCE_CONF)
    rng = random.Random(1)
    return sized(
        (rng.choice(["a", "b", "b", "c", "c", "c", "c", "c"]), rng.randrange(60))
        for _ in range(900)
    )


def build_mix(docs, **kwargs):
    doc_sizes = mixing.measure_documents(docs)
    targets = mixing.compute_source_targets(
        doc_sizes, mixing.assign_round_robin_weights(doc_sizes, [5, 2, 1])
    )
    return targets, mixing.schedule_mix(doc_sizes, targets, **kwargs)


def reference_source_targets(
    sizes: list[int], weights: list[int], budget: float
) -> list[float]:
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        size_per_weight = (budget - sum(3 * sizes[n] for n in capped)) / max(
            uncapped_weight, 1
        )
        targets = [
            3 * size if n in capped else size_per_weight * weights[n]
            for n, size in enumerate(sizes)
        ]
        if not (
            over_cap := {n for n, size in enumerate(sizes) if targets[n] > 3 * size}
        ):
            return targets
        capped |= over_cap


@pytest.mark.parametrize("share", [0.1, 1.0, 2.5, 4.0])
def test_excess_is_redistributed_until_no_source_exceeds_its_cap(sized, share):
    sources = ["B", "a", "a10", "a2", "é", "ｚ", "😀", None]
    sizes = [10, 0, 900, 130, 45, 300, 2, 200]
    doc_sizes = mixing.measure_documents(sized(zip(sources, sizes, strict=True)))
    targets = mixing.compute_source_targets(
        doc_sizes, mixing.assign_round_robin_weights(doc_sizes, [5, 2, 1]), share=share
    )
    expected = reference_source_targets(
        sizes, [5, 2, 1, 5, 2, 1, 5, 2], share * sum(sizes)
    )
    assert dict(targets.select("source", "target").collect()) == pytest.approx(
        dict(zip(sources, expected, strict=True))
    )


def test_custom_weights_and_sizes_with_unweighted_source(sized, frame):
    doc_sizes = mixing.measure_documents(
        sized([("a", 1), ("b", 1), ("c", 1), ("d", 1)]), lit(100)
    )
    weights = frame(
        [("a", 0.3), ("b", 0.2), ("c", 0.0)], "source string, weight double"
    )
    targets = mixing.compute_source_targets(doc_sizes, weights)
    sampled_amounts = mixing.compute_sampled_amounts(
        doc_sizes, mixing.schedule_mix(doc_sizes, targets)
    )
    assert_rows(
        sampled_amounts.select("source", "taken"),
        [("a", 240), ("b", 160), ("c", 0), ("d", 0)],
    )


def test_blocks_have_equal_size_and_every_prefix_preserves_source_proportions(uneven):
    targets, mix = build_mix(uneven, block_size=16)
    quotas = {row.source: round(row.target) for row in targets.collect()}
    segments_by_slot = defaultdict(list)
    for segment in sorted(mix.collect()):
        assert segment.place == sum(
            previous.length for previous in segments_by_slot[segment.slot]
        )
        segments_by_slot[segment.slot].append(segment)

    allocated = Counter()
    for segments in segments_by_slot.values():
        (source,), size = {segment.source for segment in segments}, sum(
            segment.length for segment in segments
        )
        allocated[source] += size
        assert size == 16 or allocated[source] == quotas[source]
        progress = allocated.total() / sum(quotas.values())
        assert all(
            abs(allocated[name] - progress * quota) < 5 * 16
            for name, quota in quotas.items()
        )
    assert allocated == quotas


def test_epochs_are_sequential_and_shuffled_independently(uneven):
    segments = sorted(
        build_mix(uneven)[1].where("source = 'a' AND start = 0").collect()
    )
    epochs = [
        [segment.key.doc_id for segment in segments if segment["pass"] == epoch]
        for epoch in range(3)
    ]
    assert [segment.key.doc_id for segment in segments] == sum(epochs, [])
    assert sorted(epochs[0]) == sorted(epochs[1]) == sorted(set(epochs[2]))
    assert sorted(epochs[0]) != epochs[0] != epochs[1]


def test_mix_is_deterministic_for_a_given_seed(spark, uneven):
    mix = build_mix(uneven)[1].drop("row")
    baseline = collect_rows(mix)
    simulate_executor_loss(spark)
    assert (
        collect_rows(mix)
        == baseline
        == collect_rows(build_mix(uneven.repartition(7))[1].drop("row"))
    )
    assert collect_rows(build_mix(uneven, seed=1)[1].drop("row")) != baseline


def test_handles_edge_case_rows(documents):
    docs = documents([*EDGE_CASE_ROWS, (8, "a\xa0b\vc")]).withColumn(
        "source", when(col("doc_id") == 5, "long")
    )
    sampled_amounts = queries.weighted_mix(docs)
    assert_rows(
        sampled_amounts.select("key.doc_id", "size", "taken"),
        [
            (1, 0, 0),
            (2, 0, 0),
            (3, 0, 0),
            (None, 0, 0),
            (4, 4, 12),
            (8, 2, 6),
            (5, 60_000, 60_000 - 2 * 306),
        ]
        + [(doc_id, 60, 180) for doc_id in (6, 6, 7, 7, None)],
    )
    resampled_df = mixing.resample_documents(docs, sampled_amounts)
    assert resampled_df.dtypes == docs.dtypes
    assert_rows(
        resampled_df.groupBy("doc_id").count(),
        [(4, 3), (5, 1), (6, 6), (7, 6), (8, 3), (None, 3)],
    )


def test_empty_input_or_empty_text_gives_empty_mix(sized):
    assert queries.weighted_mix(sized([])).count() == 0
    assert_rows(
        queries.weighted_mix(sized([("a", 0)])).select(
            "source_size", "target", "taken"
        ),
        [(0, 0, 0)],
    )


def test_query_meets_reference_sql_targets_without_python_udfs(spark, data_dir):
    mix = queries.source_mix(spark, data_dir)
    assert_matches_sql(mix.drop("taken"), sql.SOURCE_TARGETS, data_dir)
    by_source = mix.join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    ).groupBy("source", "target")
    totals = by_source.agg(
        F.sum("taken").alias("taken"),
        F.max(col("taken") - 3 * col("size")).alias("over"),
    )
    assert all(
        abs(row.taken - row.target) <= 0.5 and row.over <= 0 for row in totals.collect()
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(mix)
    )
