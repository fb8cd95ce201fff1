"""Trial runs of the scheduled jobs on an exported dataset. Each returns its output table."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vitalake.functions.csv_text import is_hxl_tag
from vitalake.functions.json_text import count_members
from vitalake.operators.profile import count_values
from vitalake.plans import incremental, jobs
from vitalake.plans.lake import INDICATOR_FEEDS
from vitalake.plans.trial import (
    STORED_TABLES,
    bronze_paths,
    tables_by_export_name,
    landings,
    create_scratch_lake,
    restore_tables,
    simulate_weekly_loads,
)
from vitalake.schemas import ECONOMY, HEALTH, INGESTION_DATE, OVERDOSE
from vitalake.scratch import scratch_path
from vitalake.session import run_in_parallel
from vitalake.sources.datasets import read_silver, read_table
from vitalake.sources.landing import deliver_unpacked
from vitalake.tables import catalog


def who_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the health CSV files, whose headers vary between files."""
    return _run_bronze_job(spark, data_dir, HEALTH)


def wb_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the economy CSV files."""
    return _run_bronze_job(spark, data_dir, ECONOMY)


def overdoses_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the overdose documents and count the entities and variables in each."""
    return _run_bronze_job(spark, data_dir, OVERDOSE).withColumns(
        {
            "entity_count": count_members(col("entitykey")),
            "variable_count": count_members(col("variables")),
        }
    )


def csv_folder_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both CSV feeds from unpacked files with schema inference and count the values in each column."""

    def ingest_and_profile(feed: str) -> DataFrame:
        folder = scratch_path(spark, "csv-folder")
        landing = deliver_unpacked(
            read_table(spark, data_dir, f"{feed}_files"), f"{folder}/landing"
        )
        bronze_df = jobs.run_csv_folder(
            spark, landing, f"{folder}/bronze", f"{folder}/checkpoint"
        )
        return count_values(bronze_df.drop(INGESTION_DATE)).select(
            lit(feed).alias("feed"), "*"
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, *(partial(ingest_and_profile, feed) for feed in INDICATOR_FEEDS)
        ),
    )


def who_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending health rows into the stored indicator tables."""
    return _run_silver_job(
        spark, data_dir, HEALTH, "stored_indicators", "stored_descriptions"
    )


def wb_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending economy rows into the stored indicator tables."""
    return _run_silver_job(
        spark, data_dir, ECONOMY, "stored_indicators", "stored_descriptions"
    )


def overdoses_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending overdose documents into the stored overdoses table."""
    return _run_silver_job(spark, data_dir, OVERDOSE, "stored_overdoses")


def small_load_merge(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Run the daily merge of both CSV feeds into stored silver. ``day`` defaults to the latest ingestion date."""
    if day is None:
        date_dfs = (
            read_table(spark, data_dir, f"{feed}_bronze").select(INGESTION_DATE)
            for feed in INDICATOR_FEEDS
        )
        day = (
            reduce(DataFrame.union, date_dfs).agg(F.max(INGESTION_DATE)).first()[0]
            or date.today()
        )
    lake = restore_tables(create_scratch_lake(spark), data_dir, "stored_indicators")
    return jobs.merge_day(
        spark, lake.base_path, lake.database, day, bronze_paths=bronze_paths(data_dir)
    )


def who_landing_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze and silver jobs on the health files to build a new silver table."""
    lake = create_scratch_lake(spark)
    jobs.run_bronze(spark, lake.base_path, HEALTH, landing=landings(data_dir)[HEALTH])
    return jobs.run_silver(spark, lake.base_path, lake.database, HEALTH)


def gold_health_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold table of the ten selected indicators from stored silver."""
    return jobs.rebuild_gold_health(
        create_scratch_lake(spark), read_table(spark, data_dir, "stored_indicators")
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored gold table from stored silver."""
    lake = restore_tables(create_scratch_lake(spark), data_dir, "stored_gold")
    return jobs.run_gold(
        spark, lake.base_path, lake.database, silver=read_silver(spark, data_dir)
    )


def gold_rerun_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job before and after a load containing only HXL tag rows. The second run must be a no-op."""
    lake = restore_tables(
        create_scratch_lake(spark),
        data_dir,
        "stored_indicators",
        "stored_overdoses",
        "stored_gold",
    )
    jobs.run_gold(spark, lake.base_path, lake.database)
    tag_rows_df = read_table(spark, data_dir, "wb_bronze").filter(
        is_hxl_tag(col("indicator_code"))
    )
    tag_rows_df.write.parquet(lake.bronze(ECONOMY).path)
    jobs.refine_feed(lake, ECONOMY)
    return jobs.run_gold(spark, lake.base_path, lake.database)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both CSV feeds in four weekly runs, each recomputing only the affected country-years in gold."""
    lake = restore_tables(create_scratch_lake(spark), data_dir, "stored_indicators")
    for run_number in simulate_weekly_loads(lake, data_dir, INDICATOR_FEEDS, 4):
        means_df = incremental.refresh_touched(
            spark, lake.base_path, lake.database, run_number
        )
    return means_df


def run_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of all three feeds from landing to gold."""
    lake = create_scratch_lake(spark)
    return jobs.run_all(
        spark, lake.base_path, lake.database, landings=landings(data_dir)
    )


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a scheduled refresh that merges all pending bronze rows into the stored tables."""
    lake = restore_tables(create_scratch_lake(spark), data_dir, *STORED_TABLES)
    return jobs.refresh(
        spark, lake.base_path, lake.database, bronze_paths=bronze_paths(data_dir)
    )


def clean_up_and_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the stored tables, rebuild from the economy and overdose files, and return each new table's row count."""
    lake = restore_tables(create_scratch_lake(spark), data_dir, *STORED_TABLES)
    for table in tables_by_export_name(lake).values():
        table.register()
    jobs.run_all(
        spark,
        lake.base_path,
        lake.database,
        [ECONOMY, OVERDOSE],
        clean_up=True,
        landings=landings(data_dir),
    )
    return catalog.table_sizes(spark, lake.database).drop("column_count")


def _run_bronze_job(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    bronze_df = jobs.run_bronze(
        spark,
        create_scratch_lake(spark).base_path,
        feed,
        landing=landings(data_dir)[feed],
    )
    return bronze_df.drop(INGESTION_DATE)


def _run_silver_job(
    spark: SparkSession, data_dir: str, feed: str, *table_names: str
) -> DataFrame:
    lake = restore_tables(create_scratch_lake(spark), data_dir, *table_names)
    return jobs.run_silver(
        spark, lake.base_path, lake.database, feed, bronze_paths=bronze_paths(data_dir)
    )
