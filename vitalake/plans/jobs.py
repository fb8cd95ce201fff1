"""Entry points for the scheduled jobs. Each job is safe to rerun and processes only pending data."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitalake.feeds import gold
from vitalake.maintenance.journal import Journal
from vitalake.operators.upsert import MergeRule
from vitalake.plans.lake import INDICATOR_FEEDS, Lake
from vitalake.schemas import (
    COUNTRY_YEAR,
    DOCUMENT_FIELDS,
    FEED_SCHEMAS,
    FEEDS,
    INGESTION_DATE,
    OVERDOSE,
)
from vitalake.session import default_settings, run_in_parallel
from vitalake.sources.landing import Landing
from vitalake.streaming.ingest import INGEST_PACE, ingest_csv, ingest_json
from vitalake.streaming.refine import (
    INDICATOR_MERGE,
    refine_indicators,
    refine_overdoses,
)
from vitalake.streaming.runner import ONE_LOAD, Pace
from vitalake.tables.loads import Load
from vitalake.tables.versioned import VersionedTable

GOLD_MERGE = MergeRule(COUNTRY_YEAR)

# Spark's default 4 MB file open cost would turn small inputs into many nearly empty tasks and output files.
# Header detection sorts each task's lines, so partitions are also capped below Spark's default of 128 MB.
_CSV_SPLIT_SETTINGS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def run_bronze(
    spark: SparkSession,
    base_path: str,
    feed: str,
    pace: Pace = INGEST_PACE,
    *,
    landing: Landing | None = None,
) -> DataFrame:
    """Ingest a feed's new files, then show and return the bronze table.

    ``landing`` overrides the default landing zone, which reads unpacked files from the feed's folder under the base path.
    """
    return show(ingest_feed(Lake.open(spark, base_path), feed, pace, landing))


def run_csv_folder(
    spark: SparkSession,
    landing: Landing,
    table_path: str,
    checkpoint_path: str,
    pace: Pace = INGEST_PACE,
) -> DataFrame:
    """Ingest new files from an arbitrary CSV folder, then show and return the bronze table.

    The first run infers the schema from all files present, preserving the case of column names.
    """
    with default_settings(spark, _CSV_SPLIT_SETTINGS):
        table = ingest_csv(
            spark, landing, table_path, checkpoint_path, keep_case=True, pace=pace
        )
    return show(table.read())


def run_silver(
    spark: SparkSession,
    base_path: str,
    database: str,
    feed: str,
    pace: Pace = ONE_LOAD,
    *,
    bronze_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge a feed's new bronze rows, then show and return the silver table.

    ``bronze_paths`` maps feeds to external bronze tables stored outside the base path.
    """
    lake = Lake.open(spark, base_path, database).with_bronze(bronze_paths)
    tables = (
        [lake.overdoses] if feed == OVERDOSE else [lake.indicators, lake.descriptions]
    )
    if pace.interval:
        # A stream with a trigger interval never terminates, so register the tables for readers up front.
        _register_tables(lake, tables)
    refine_feed(lake, feed, pace)
    _register_tables(lake, tables)
    return show(tables[0].read())


def merge_day(
    spark: SparkSession,
    base_path: str,
    database: str,
    day: date,
    *,
    bronze_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge one ingestion date of both indicator feeds as a single load and return the silver table.

    For date-driven rather than checkpoint-driven schedules. Each day is merged only once, so run after it has ended.
    """
    lake = Lake.open(spark, base_path, database).with_bronze(bronze_paths)
    feed_dfs = (
        normalise(
            lake.bronze_rows(feed).filter(col(INGESTION_DATE) == day), INGESTION_DATE
        ).drop("description")
        for feed, normalise in INDICATOR_FEEDS.items()
    )
    table = lake.indicators.create()
    table.merge(reduce(DataFrame.union, feed_dfs), INDICATOR_MERGE, Load(f"day {day}"))
    return table.register().read()


def run_journalled_silver(
    spark: SparkSession, base_path: str, database: str, feed: str
) -> DataFrame:
    """Merge an indicator feed's new rows, journalling them for ``roll_back_load``, and return the silver table."""
    lake = Lake.open(spark, base_path, database)
    bronze_stream = lake.bronze_stream(feed, ONE_LOAD)
    checkpoint = lake.checkpoint(f"{feed}_silver")
    _journal(lake, feed).follow(
        bronze_stream, INDICATOR_FEEDS[feed], lake.descriptions.create(), checkpoint
    )
    _register_tables(lake, [lake.indicators, lake.descriptions])
    return lake.indicators.read()


def roll_back_load(
    spark: SparkSession, base_path: str, database: str, feed: str, load_number: int
) -> DataFrame:
    """Roll back one of a feed's loads and return the resulting silver table. ``load_number`` is 1-based."""
    lake = Lake.open(spark, base_path, database)
    _journal(lake, feed).withdraw(load_number)
    return lake.indicators.register().read()


def run_gold(
    spark: SparkSession,
    base_path: str,
    database: str,
    *,
    silver: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Rebuild the gold health table, merge the feature view into the all-indicators table and return the latter.

    Each silver snapshot is merged only once, because a repeat merge would duplicate rows with a null country name.
    An empty load does not create a new snapshot. ``silver`` supplies indicator and overdose DataFrames to use
    instead of the lake's silver tables.
    """
    lake = Lake.open(spark, base_path, database)
    if silver:
        return _publish_gold(lake, *silver)
    indicator_version, overdose_version = (
        table.create().snapshot().version for table in (lake.indicators, lake.overdoses)
    )
    load = Load("silver", indicator_version + overdose_version)
    return _publish_gold(
        lake,
        lake.indicators.read(indicator_version),
        lake.overdoses.read(overdose_version),
        load,
    )


def refresh(
    spark: SparkSession,
    base_path: str,
    database: str,
    feeds: Sequence[str] = FEEDS,
    *,
    bronze_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge the feeds' pending bronze rows into silver, then refresh gold once all merges have succeeded.

    The indicator feeds write to the same tables, so they run sequentially to resolve key conflicts deterministically.
    The overdose feed runs in parallel with them.
    """
    lake = Lake.open(spark, base_path, database).with_bronze(bronze_paths)

    def refine_sequentially(*candidate_feeds: str) -> None:
        for feed in candidate_feeds:
            if feed in feeds:
                refine_feed(lake, feed)

    run_in_parallel(
        spark,
        partial(refine_sequentially, *INDICATOR_FEEDS),
        partial(refine_sequentially, OVERDOSE),
    )
    _register_tables(lake, [lake.indicators, lake.descriptions, lake.overdoses])
    return run_gold(spark, base_path, database)


def run_all(
    spark: SparkSession,
    base_path: str,
    database: str,
    feeds: Sequence[str] = FEEDS,
    *,
    clean_up: bool = False,
    landings: Mapping[str, Landing] | None = None,
) -> DataFrame:
    """Run the pipeline from landing to gold for the given feeds and return the all-indicators table.

    With ``clean_up``, the database, its tables and all checkpoints are reset first, forcing a full rebuild
    from the landed files.
    """
    lake = Lake.open(spark, base_path, database)
    if clean_up:
        lake = lake.clean_up()
    lake.make_folders()
    run_in_parallel(
        spark,
        *(
            partial(ingest_feed, lake, feed, INGEST_PACE, (landings or {}).get(feed))
            for feed in feeds
        ),
    )
    return refresh(spark, base_path, database, feeds)


def ingest_feed(
    lake: Lake, feed: str, pace: Pace = INGEST_PACE, landing: Landing | None = None
) -> DataFrame:
    """Append a feed's new files to its bronze table and return the table."""
    locations = (
        landing or lake.landing(feed),
        lake.bronze(feed).path,
        lake.checkpoint(f"{feed}_bronze"),
    )
    if feed == OVERDOSE:
        return ingest_json(lake.spark, *locations, DOCUMENT_FIELDS, pace=pace).read()
    return ingest_csv(lake.spark, *locations, FEED_SCHEMAS[feed], pace=pace).read()


def refine_feed(lake: Lake, feed: str, pace: Pace = ONE_LOAD) -> None:
    """Merge a feed's new bronze rows into its silver tables, creating the tables if needed."""
    bronze_stream = lake.bronze_stream(feed, pace)
    checkpoint = lake.checkpoint(f"{feed}_silver")
    if feed == OVERDOSE:
        refine_overdoses(bronze_stream, lake.overdoses.create(), checkpoint, pace)
    else:
        tables = lake.indicators.create(), lake.descriptions.create()
        refine_indicators(
            bronze_stream, INDICATOR_FEEDS[feed], *tables, checkpoint, pace
        )


def rebuild_gold_health(
    lake: Lake, indicators_df: DataFrame, load: Load | None = None
) -> DataFrame:
    """Overwrite and return the gold table of the ten selected indicators."""
    table = lake.gold_health.create()
    table.replace(gold.pivot_gold_indicators(indicators_df), load)
    return table.register().read()


def show(df: DataFrame) -> DataFrame:
    """Print five rows and the row count for the job log."""
    _, row_count = run_in_parallel(df.sparkSession, partial(df.show, 5), df.count)
    print(f"{row_count} rows")
    return df


def _publish_gold(
    lake: Lake,
    indicators_df: DataFrame,
    overdoses_df: DataFrame,
    load: Load | None = None,
) -> DataFrame:
    """Write both gold tables from silver. The join reads the materialised means, so silver is scanned only once."""
    table = lake.gold_all.create()
    table.merge(
        gold.all_indicators(
            rebuild_gold_health(lake, indicators_df, load), overdoses_df
        ),
        GOLD_MERGE,
        load,
    )
    return table.register().read()


def _journal(lake: Lake, feed: str) -> Journal:
    return Journal(lake.indicators.create(), f"{lake.root}/silver/{feed}_journal")


def _register_tables(lake: Lake, tables: Sequence[VersionedTable]) -> None:
    run_in_parallel(lake.spark, *(table.create().register for table in tables))
