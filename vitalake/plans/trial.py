"""Trial run helpers: export a lake and build a scratch lake from the export to run jobs in isolation."""

from collections.abc import Iterable, Iterator
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, floor, greatest, least, lit

from vitalake import filesystem
from vitalake.operators.partitioning import write_partitioned
from vitalake.plans.lake import Lake
from vitalake.schemas import FEEDS, INGESTION_DATE
from vitalake.scratch import scratch_path
from vitalake.session import run_in_parallel
from vitalake.sources.datasets import read_table, table_path
from vitalake.sources.landing import Landing
from vitalake.tables.versioned import VersionedTable

STORED_TABLES = (
    "stored_indicators",
    "stored_descriptions",
    "stored_overdoses",
    "stored_gold",
)

# Cutoffs for two-run trials: the first run gets the bronze rows or landed files from before these dates.
SECOND_LOAD_START = date(2024, 3, 15)
SECOND_DELIVERY_START = date(2024, 4, 8)

# Trials with more runs process one week of bronze rows per run.
SECOND_WEEK_START = date(2024, 3, 8)


def export(lake: Lake, data_dir: str, *, packed: bool = False) -> None:
    """Export a lake's landed files, bronze tables and stored tables to a new dataset.

    Bronze is copied in full, so trial runs and merge previews on the export treat all of it as pending.
    """
    lake.make_folders()
    tables = {
        name: table.create().read()
        for name, table in tables_by_export_name(lake).items()
    }
    for feed in FEEDS:
        tables[f"{feed}_files"] = (
            lake.landing(feed, packed=packed).read(lake.spark).drop("feed")
        )
        tables[f"{feed}_bronze"] = lake.bronze(feed).read()
    run_in_parallel(
        lake.spark,
        *(
            partial(df.write.parquet, table_path(data_dir, name))
            for name, df in tables.items()
        ),
    )


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake with its own database in the cluster's shared folder."""
    return Lake.open(spark, scratch_path(spark, "lake"), f"trial_{uuid4().hex}")


def tables_by_export_name(lake: Lake) -> dict[str, VersionedTable]:
    """Map each stored table name in an export to the corresponding lake table."""
    return dict(
        zip(
            STORED_TABLES,
            (lake.indicators, lake.descriptions, lake.overdoses, lake.gold_all),
            strict=True,
        )
    )


def restore_tables(lake: Lake, data_dir: str, *table_names: str) -> Lake:
    """Restore the named tables from an export into the lake."""

    def restore_table(name: str) -> None:
        tables_by_export_name(lake)[name].create().replace(
            read_table(lake.spark, data_dir, name)
        )

    run_in_parallel(lake.spark, *(partial(restore_table, name) for name in table_names))
    return lake


def landings(data_dir: str) -> dict[str, Landing]:
    """Return a landing zone for each feed's exported files, which are already in packed format."""
    return {
        feed: Landing(table_path(data_dir, f"{feed}_files"), packed=True)
        for feed in FEEDS
    }


def bronze_paths(data_dir: str) -> dict[str, str]:
    """Return the path of each feed's exported bronze table, which can be streamed in place."""
    return {feed: table_path(data_dir, f"{feed}_bronze") for feed in FEEDS}


def split_into_two_loads(bronze_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bronze rows into an earlier and a later load by ingestion date."""
    before_cutoff = col(INGESTION_DATE) < SECOND_LOAD_START
    return bronze_df.filter(before_cutoff), bronze_df.filter(~before_cutoff)


def split_into_weekly_loads(bronze_df: DataFrame, num_weeks: int) -> list[DataFrame]:
    """Split bronze rows into ``num_weeks`` weekly loads. Out-of-range rows go to the first or last load."""
    return [
        bronze_df.filter(_week_index(num_weeks) == week) for week in range(num_weeks)
    ]


def simulate_weekly_loads(
    lake: Lake, data_dir: str, feeds: Iterable[str], num_weeks: int
) -> Iterator[int]:
    """On each iteration, append the feeds' next weekly load to bronze and yield its 1-based number.

    Weeks match ``split_into_weekly_loads``. The export is read once, and each week's files are staged outside
    the lake until they are published.
    """
    spark = lake.spark
    staging_paths = {feed: scratch_path(spark, "weeks") for feed in feeds}

    def stage_feed(feed: str) -> None:
        bronze_df = read_table(spark, data_dir, f"{feed}_bronze")
        write_partitioned(
            bronze_df.withColumn("week", _week_index(num_weeks)),
            staging_paths[feed],
            "week",
        )

    run_in_parallel(spark, *(partial(stage_feed, feed) for feed in staging_paths))
    for week in range(num_weeks):
        for feed, path in staging_paths.items():
            for name in filesystem.list_names(spark, f"{path}/week={week}"):
                filesystem.publish(
                    spark,
                    f"{path}/week={week}/{name}",
                    f"{lake.bronze(feed).path}/week-{week}-{name}",
                )
        yield week + 1
    for path in staging_paths.values():
        filesystem.discard(spark, path)


def split_into_two_deliveries(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed files into an earlier and a later delivery by landing date."""
    before_cutoff = col("landed_at").cast("date") < SECOND_DELIVERY_START
    return files_df.filter(before_cutoff), files_df.filter(~before_cutoff)


def _week_index(num_weeks: int) -> Column:
    week = floor(datediff(INGESTION_DATE, lit(SECOND_WEEK_START)) / 7) + 1
    return least(greatest(week, lit(0)), lit(num_weeks - 1))
