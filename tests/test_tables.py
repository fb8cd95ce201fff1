"""Tests that table writes are atomic and idempotent, and never delete externally created data."""

import re
from dataclasses import replace
from functools import partial
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import SparkRuntimeException

from tests.samples import day
from tests.support import assert_rows, counting_rows, get_physical_plan
from vitalake import filesystem
from vitalake.operators.upsert import MergeRule, upsert_small
from vitalake.schemas import INDICATOR_KEY, INDICATORS_SCHEMA, dated, text_schema
from vitalake.scratch import materialise
from vitalake.session import run_in_parallel
from vitalake.tables import catalog, versioned
from vitalake.tables.appended import AppendedTable
from vitalake.tables.loads import Load
from vitalake.tables.versioned import VersionedTable, WriteConflictError

MERGE_RULE = MergeRule(INDICATOR_KEY)
OLD = [("X", "AA", 2000, 1.0), ("X", "AA", 2001, 2.0)]


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{uuid4().hex}"
    catalog.create_database(spark, name, str(tmp_path / "catalog"))
    return name


@pytest.fixture
def table(spark, tmp_path, database):
    path = str(tmp_path / "the table's folder")
    return VersionedTable(
        spark, path, INDICATORS_SCHEMA, "year", catalog.TableName(database, "figures")
    )


@pytest.fixture
def figures(frame):
    return lambda *rows: frame(rows, INDICATORS_SCHEMA)


@pytest.fixture
def loaded(table, figures):
    table.create().replace(figures(*OLD))
    return table


def test_new_table_is_empty_with_declared_schema(spark, table):
    assert not table.exists()
    table.create().register()
    assert table.exists()
    for df in (table.read(), spark.table(str(table.name))):
        assert df.schema == INDICATORS_SCHEMA
        assert df.count() == 0


def test_repeated_create_and_register_preserve_data(spark, loaded, database):
    loaded.register()
    catalog.unregister(spark, loaded.name)
    assert catalog.list_tables(spark, database) == []
    loaded.create().register()
    assert_rows(catalog.table_sizes(spark, database), [("figures", 4, 2)])


def test_merge_rewrites_only_affected_partitions(loaded, figures):
    before_df = loaded.read()
    loaded.merge(figures(("X", "AA", 2001, 9.0), ("X", "AA", None, 3.0)), MERGE_RULE)
    unchanged_files = set(before_df.inputFiles()) & set(loaded.read().inputFiles())
    assert [Path(path).parent.name for path in unchanged_files] == ["year=2000"]
    assert_rows(loaded.read(), [OLD[0], ("X", "AA", 2001, 9.0), ("X", "AA", None, 3.0)])
    assert_rows(before_df, OLD)
    assert_rows(loaded.read(version=1), OLD)


def test_catalog_table_reflects_schema_evolution(spark, loaded, frame):
    loaded.register().merge(
        frame([("X", "AA", 2001, 9.0, day(3))], dated(INDICATORS_SCHEMA)), MERGE_RULE
    )
    for df in (loaded.read(), spark.table(str(loaded.name))):
        assert_rows(df, [(*OLD[0], None), ("X", "AA", 2001, 9.0, day(3))])


def test_filter_on_catalog_table_prunes_partitions(spark, loaded):
    plan = get_physical_plan(
        spark.table(str(loaded.register().name)).filter("year = 2001")
    )
    assert (
        "= 2001)" in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_merge_result_is_identical_with_and_without_broadcast(
    table, figures, frame, broadcast_bytes
):
    target_rows = [("X", f"C{i}", 2000 + i % 2, 1.0) for i in range(60)]
    target_table = replace(table, broadcast_bytes=broadcast_bytes).create()
    target_table.replace(figures(*target_rows))
    source_rows = [("X", "C0", 2000, 5.0, day(1)), ("X", None, 2001, 6.0, day(1))]
    target_table.merge(frame(source_rows, dated(INDICATORS_SCHEMA)), MERGE_RULE)
    assert_rows(
        target_table.read(), [*source_rows, *((*row, None) for row in target_rows[1:])]
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_shuffled"),
    [(10_000, 100), (0, 10_100)],
    ids=["small", "large"],
)
def test_merge_scans_target_at_most_twice(
    spark, table, figures, broadcast_bytes, most_shuffled
):
    table = replace(table, broadcast_bytes=broadcast_bytes).create()
    table.replace(figures(*(("X", f"C{i}", 2000 + i % 2, 1.0) for i in range(10_000))))
    with counting_rows(spark) as metrics:
        table.merge(
            figures(("X", "C0", 2000, 5.0), ("X", "new", 2001, 6.0)), MERGE_RULE
        )
    assert metrics["wrote"] == 10_001
    assert metrics["read"] < 20_100
    assert metrics["shuffled"] < most_shuffled


def test_large_merge_avoids_sorting_and_assigns_one_partition_per_task(
    table, figures, monkeypatch
):
    def capture_write(df, path, partition_by):
        written_dfs.append(df)
        df.write.parquet(path, partitionBy=partition_by)

    written_dfs, years = [], [2000, 2003, None]
    target_rows = [("X", f"C{i}", years[i % 3], 1.0) for i in range(60)]
    source_rows = [
        ("X", "C0", 2000, 5.0),
        ("X", "new", 2003, 6.0),
        ("X", "C2", None, 7.0),
    ]
    table = replace(table, broadcast_bytes=0).create()
    table.replace(figures(*target_rows))
    monkeypatch.setattr(versioned, "write_partitioned", capture_write)
    table.merge(figures(*source_rows), MERGE_RULE)

    assert_rows(table.read(), [*source_rows, *target_rows[1:]])
    plan = get_physical_plan(written_dfs[0])
    assert not re.search("Sort|Window", plan)
    assert plan.count("Exchange") == 2
    assert_rows(
        written_dfs[0].selectExpr("year", "spark_partition_id()").distinct(),
        [(None, 0), (2000, 1), (2003, 2)],
    )


def test_large_merge_scales_task_count_with_source_size(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_TASK_LOAD_BYTES", 1000)
    schema = dated(text_schema(["name", "cell"]))
    table = VersionedTable(
        spark, str(tmp_path), schema, "ingestion_date", broadcast_bytes=0
    ).create()
    target_rows, source_rows = (
        [(f"{i:03d}", value, day(1 + i % 2)) for i in range(100)] for value in "ab"
    )
    table.replace(frame(target_rows, schema))
    table.merge(frame(source_rows, schema), MergeRule(["name", "ingestion_date"]))
    assert_rows(table.read(), source_rows)
    assert len(table.read().inputFiles()) == 6


def test_small_merge_second_scan_reads_only_key_columns(loaded, figures):
    plan = get_physical_plan(upsert_small(loaded.read(), figures(*OLD), MERGE_RULE))
    read_schemas = sorted(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert read_schemas == [
        "indicator:string,country:string",
        "indicator:string,country:string,value:float",
    ]


def test_update_keys_transforms_only_matching_rows(loaded, figures, frame):
    loaded.merge(figures(("X", None, 2000, 3.0), ("X", "BB", 2000, 4.0)), MERGE_RULE)
    keys_df = frame(
        [(None, 2000), ("AA", 2000), ("ZZ", 2005)], "country string, year int"
    )
    assert_rows(loaded.read_keys(keys_df), [OLD[0], ("X", None, 2000, 3.0)])
    loaded.update_keys(
        keys_df, lambda df: df.filter("country IS NULL").replace(3.0, 9.0)
    )
    assert_rows(loaded.read(), [OLD[1], ("X", None, 2000, 9.0), ("X", "BB", 2000, 4.0)])


@pytest.mark.parametrize("kind", [VersionedTable, AppendedTable])
def test_rejects_storage_without_atomic_renames(spark, kind):
    with pytest.raises(ValueError, match="atomically"):
        kind(spark, "s3a://made-up-bucket/table", INDICATORS_SCHEMA).create()


def test_empty_merge_is_noop(loaded, figures):
    snapshot_before = loaded.snapshot()
    loaded.merge(figures(), MERGE_RULE, Load("feed"))
    assert loaded.snapshot() == snapshot_before
    assert_rows(loaded.read(), OLD)


def test_replayed_load_is_idempotent(loaded, figures):
    null_key_row = ("X", None, 2000, 5.0)
    for load in (Load("a", 0), Load("b", 0), Load("a", 0), Load("a", 1), Load("a", 0)):
        loaded.merge(figures(null_key_row), MERGE_RULE, load)
    assert_rows(loaded.read(), [*OLD, *[null_key_row] * 3])


def test_failed_merge_preserves_previous_version(loaded, figures):
    with pytest.raises(SparkRuntimeException, match="several arriving rows"):
        loaded.merge(
            figures(("Y", "AA", 2000, 1.0), OLD[1], OLD[1]),
            replace(MERGE_RULE, strict=True),
        )
    assert_rows(loaded.read(), OLD)
    assert len(list(Path(loaded.path).glob("data-*"))) == 1


def test_merge_keys_must_include_the_partition_column(loaded, figures):
    with pytest.raises(ValueError, match="partition column"):
        loaded.merge(figures(), MergeRule(["indicator"]))


def test_write_conflict_retries_from_latest_version(loaded, figures):
    concurrent_row = ("W", "AA", 2000, 1.0)
    retried_row = ("L", "AA", 2000, 1.0)

    def update_with_conflict(df):
        loaded.merge(figures(concurrent_row), MERGE_RULE, Load("rival"))
        return df.union(figures(retried_row))

    loaded.update(update_with_conflict)
    assert_rows(loaded.read(), [*OLD, concurrent_row, retried_row])
    assert len(list(Path(loaded.path).glob("data-*"))) == 3


def test_retries_are_bounded(loaded, figures):
    def update_with_persistent_conflict(df):
        loaded.replace(figures(*OLD))
        return df.limit(0)

    with pytest.raises(WriteConflictError):
        replace(loaded, attempts=2).update(update_with_persistent_conflict)
    assert_rows(loaded.read(), OLD)


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    for attempt in range(5):
        path = f"{tmp_path}/{attempt}/owner.txt"
        results = run_in_parallel(
            spark,
            *(
                partial(filesystem.claim, spark, path, str(writer))
                for writer in range(8)
            ),
        )
        assert results.count(True) == 1
        assert Path(path).read_text() == str(results.index(True))


def test_expired_version_directories_are_deleted_or_listed(loaded, figures):
    short_retention_table = replace(loaded, kept_versions=2)
    for writer in (loaded, loaded, short_retention_table):
        writer.replace(figures(*OLD))
    assert len(list(Path(loaded.path).glob("data-*"))) == 3
    assert {
        Path(path).name for path in short_retention_table.expired_folders()
    } == loaded.snapshot(1).folders
    assert_rows(loaded.read(version=3), OLD)


def test_discard_skips_directories_not_created_by_this_run(spark, tmp_path):
    external_dir = tmp_path / "foreign"
    external_dir.mkdir()
    filesystem.make_directory(spark, str(external_dir))
    assert not filesystem.discard(spark, str(external_dir))
    assert external_dir.exists()


def test_drop_database_preserves_table_files(spark, loaded, database):
    loaded.register()
    for _ in range(2):
        catalog.drop_database(spark, database)
    assert not spark.catalog.databaseExists(database)
    assert_rows(loaded.read(), OLD)


def test_drop_database_fails_if_managed_table_exists(spark, database):
    spark.range(3).write.saveAsTable(f"{database}.theirs")
    with pytest.raises(catalog.ForeignDataError):
        catalog.drop_database(spark, database)
    assert spark.table(f"{database}.theirs").count() == 3


def test_append_is_idempotent_and_writes_plain_parquet(spark, frame, tmp_path):
    bronze_table = AppendedTable(
        spark, str(tmp_path / "bronze"), dated(text_schema(["cell"]))
    )
    assert bronze_table.read().count() == 0
    rows = [("a", day(1)), ("b", day(2))]
    for load in (Load("feed", 0), Load("feed", 0), Load("feed", 1)):
        bronze_table.append(frame(rows, bronze_table.schema), load)
    assert_rows(bronze_table.read(), rows * 2)
    assert_rows(spark.read.parquet(bronze_table.path), rows * 2)


def test_materialise_writes_to_checkpoint_directory(spark):
    files = materialise(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in path for path in files)
