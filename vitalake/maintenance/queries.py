"""Table maintenance scenarios that run on an exported dataset in a scratch lake."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalake.maintenance.silver import (
    backfill_years,
    collapse_repeats,
    compare_snapshots,
)
from vitalake.operators.upsert import MergeRule
from vitalake.plans import jobs
from vitalake.plans.lake import INDICATOR_FEEDS
from vitalake.plans.trial import (
    STORED_TABLES,
    tables_by_export_name,
    create_scratch_lake,
    restore_tables,
    split_into_two_loads,
    split_into_weekly_loads,
)
from vitalake.schemas import ECONOMY, INDICATOR_KEY, INGESTION_DATE
from vitalake.scratch import materialise
from vitalake.session import run_in_parallel
from vitalake.sources.datasets import read_table
from vitalake.streaming.refine import INDICATOR_MERGE, merge_descriptions
from vitalake.tables import catalog
from vitalake.tables.loads import Load


def descriptions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the health feed's descriptions, then the economy feed's, into the stored descriptions table."""
    table = restore_tables(
        create_scratch_lake(spark), data_dir, "stored_descriptions"
    ).descriptions
    for feed in INDICATOR_FEEDS:
        merge_descriptions(table, _read_cleaned_feed(spark, data_dir, feed), Load(feed))
    return table.register().read()


def merge_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a load that adds the ingestion date column to the schema, then one that doesn't write that column."""
    table = restore_tables(
        create_scratch_lake(spark), data_dir, "stored_indicators"
    ).indicators
    first_load, second_load = split_into_two_loads(
        _read_cleaned_feed(spark, data_dir, ECONOMY)
    )
    table.merge(
        first_load,
        MergeRule(
            INDICATOR_KEY,
            precedence=[INGESTION_DATE],
            columns=["value", INGESTION_DATE],
        ),
    )
    table.merge(second_load, INDICATOR_MERGE)
    return table.read()


def concurrent_silver_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both indicator feeds into one table concurrently. On conflict, a writer retries on the latest version."""
    table = restore_tables(
        create_scratch_lake(spark), data_dir, "stored_indicators"
    ).indicators
    writers = (
        partial(
            table.merge,
            _read_cleaned_feed(spark, data_dir, feed).drop("description"),
            INDICATOR_MERGE,
            Load(feed),
        )
        for feed in INDICATOR_FEEDS
    )
    run_in_parallel(spark, *writers)
    return table.read()


def year_partition_backfill(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2016, 2017, 2018)
) -> DataFrame:
    """Backfill the given years with corrections from the economy feed."""
    table = restore_tables(
        create_scratch_lake(spark), data_dir, "stored_indicators"
    ).indicators
    backfill_years(
        table, _read_cleaned_feed(spark, data_dir, ECONOMY).drop("description"), years
    )
    return table.read()


def bad_load_rollback(
    spark: SparkSession, data_dir: str, withdrawn: int = 2
) -> DataFrame:
    """Merge three economy loads, roll back one while keeping the later ones, and compare silver before and after."""
    lake = restore_tables(create_scratch_lake(spark), data_dir, "stored_indicators")
    for load in split_into_weekly_loads(read_table(spark, data_dir, "wb_bronze"), 3):
        load.write.parquet(lake.bronze(ECONOMY).path, "append")
        jobs.run_journalled_silver(spark, lake.base_path, lake.database, ECONOMY)
    before = lake.indicators.read()
    return compare_snapshots(
        before,
        jobs.roll_back_load(spark, lake.base_path, lake.database, ECONOMY, withdrawn),
    )


def silver_collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored indicator table to one row per key."""
    table = restore_tables(
        create_scratch_lake(spark), data_dir, "stored_indicators"
    ).indicators
    table.update(collapse_repeats)
    return table.read()


def create_and_register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, register and load the stored tables, then rerun the setup. Return their initial and final sizes."""
    lake = create_scratch_lake(spark)
    tables = tables_by_export_name(lake).values()
    for table in tables:
        table.create().register()
    initial_sizes = materialise(catalog.table_sizes(spark, lake.database))

    restore_tables(lake, data_dir, *STORED_TABLES)
    for table in tables:
        catalog.unregister(spark, table.create().name)
        table.register()
    final_sizes = catalog.table_sizes(spark, lake.database).drop("column_count")
    return initial_sizes.withColumnRenamed("row_count", "rows_when_created").join(
        final_sizes, "table_name"
    )


def _read_cleaned_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return INDICATOR_FEEDS[feed](
        read_table(spark, data_dir, f"{feed}_bronze"), INGESTION_DATE
    )
