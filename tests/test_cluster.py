"""Tests for issues that normally appear only on a cluster or at scale: key skew, executor loss and shared config."""

from contextlib import ExitStack
from types import SimpleNamespace
from zipfile import ZipFile

import pytest
from pyspark import SparkFiles
from pyspark.sql.functions import col

from tests.support import assert_rows, simulate_executor_loss, collect_rows
from vitalake.operators.groups import HOT_GROUP_ROWS
from vitalake.operators.ordering import rank_in_slices
from vitalake.operators.upsert import MergeRule, upsert
from vitalake.schemas import INDICATOR_KEY, INDICATORS_SCHEMA
from vitalake.scratch import scratch_path
from vitalake.session import cached, default_settings, run_in_parallel
from vitalake.shipping import ship_library
from vitalake.tables.versioned import VersionedTable


def test_merge_handles_hot_key_with_a_third_of_the_rows(spark, tmp_path):
    hot_row_count = 2 * HOT_GROUP_ROWS
    df = spark.range(0, 3 * hot_row_count, numPartitions=4).selectExpr(
        "'X' AS indicator",
        "if(id % 3 = 0, 'hot', string(id)) AS country",
        "2000 AS year",
        "float(id) AS value",
    )
    table = VersionedTable(
        spark, str(tmp_path), INDICATORS_SCHEMA, "year", broadcast_bytes=0
    ).create()
    table.replace(df.filter("country = '1'"))
    table.merge(df, MergeRule(INDICATOR_KEY))

    assert table.read().count() == 3 * hot_row_count
    counts_per_file = (
        table.read().filter("country = 'hot'").groupBy("_metadata.file_name").count()
    )
    assert_rows(counts_per_file.select("count"), [(hot_row_count // 4,)] * 4)


def test_recomputed_results_are_unchanged_after_executor_loss(spark):
    df = spark.range(0, 3000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id % 50 AS value"
    )
    with cached(df.withColumn("key", 2 * col("key"))) as updates_df:
        merged_df = upsert(
            df, updates_df, MergeRule(["key"]), cluster_by="key", hot_group_rows=100
        )
        for result_df in (merged_df, rank_in_slices(df, [], "value")):
            expected = collect_rows(result_df)
            simulate_executor_loss(spark)
            assert collect_rows(result_df) == expected


def test_scratch_path_does_not_fall_back_to_local_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_path(configured_session, "step").startswith("hdfs:///shared/step-")


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "77", unset_key: "77"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "77",
        )
    assert spark.conf.get(unset_key, None) is None


def test_overlapping_contexts_keep_shared_default_until_last_exit(spark):
    key = "spark.sql.pivotMaxValues"
    with ExitStack() as stack:
        with default_settings(spark, {key: "77"}):
            stack.enter_context(default_settings(spark, {key: "77"}))
        assert spark.conf.get(key) == "77"
    assert spark.conf.get(key, None) is None


def test_ship_library_distributes_source_archive_once(spark):
    ship_library(spark)
    ship_library(spark)
    (archive,) = (
        name
        for name in spark.sparkContext.listFiles
        if name.endswith("vitalake-source.zip")
    )
    assert (
        "vitalake/operators/components.py"
        in ZipFile(SparkFiles.get(archive.rpartition("/")[2])).namelist()
    )


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
