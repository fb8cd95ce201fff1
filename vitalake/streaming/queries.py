"""Multi-run and multi-batch streaming scenarios on an exported dataset. Each returns its final table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from vitalake.feeds import health
from vitalake.plans import followers, jobs
from vitalake.plans.lake import Lake
from vitalake.plans.trial import (
    bronze_paths,
    create_scratch_lake,
    restore_tables,
    split_into_two_deliveries,
    split_into_two_loads,
)
from vitalake.schemas import (
    ECONOMY,
    FEED_SCHEMAS,
    HEALTH,
    INDICATORS_SCHEMA,
    INGESTION_DATE,
    OVERDOSE,
)
from vitalake.sources.datasets import read_table
from vitalake.sources.landing import deliver_packed
from vitalake.streaming import latest
from vitalake.streaming.drill import stop_and_restart
from vitalake.streaming.ingest import INGEST_PACE, ingest_csv
from vitalake.streaming.readers import read_table_stream
from vitalake.streaming.runner import DEFAULT_MAX_FILES, Pace
from vitalake.tables.appended import AppendedTable

# Small-batch scenarios split even a small export into at least this many batches.
_MIN_BATCHES = 3


def bronze_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the economy files in three runs, failing and restarting the second, and count bronze rows per file."""
    lake = create_scratch_lake(spark)
    landing = lake.landing(ECONOMY, packed=True)

    def ingest(run_number: int, pace: Pace = INGEST_PACE) -> AppendedTable:
        locations = landing, lake.bronze(ECONOMY).path, lake.checkpoint("wb_bronze")
        return ingest_csv(
            spark, *locations, FEED_SCHEMAS[ECONOMY], run_number=run_number, pace=pace
        )

    earlier_df, later_df = split_into_two_deliveries(
        read_table(spark, data_dir, "wb_files")
    )
    deliver_packed(earlier_df, landing.path)
    ingest(1)
    deliver_packed(later_df, landing.path)
    stop_and_restart(partial(ingest, 2), INGEST_PACE)
    return (
        ingest(3)
        .read()
        .groupBy("file_name", "run_number")
        .agg(count("*").alias("row_count"))
    )


def silver_merge_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two health loads, restarting the second after a failure between its merge and checkpoint commit."""
    lake = restore_tables(create_scratch_lake(spark), data_dir, "stored_indicators")
    append_earlier, append_later = _build_append_steps(
        lake, data_dir, HEALTH, [*health.SILVER_INPUT_COLUMNS, INGESTION_DATE]
    )
    append_earlier()
    jobs.refine_feed(lake, HEALTH)
    append_later()
    stop_and_restart(partial(jobs.refine_feed, lake, HEALTH))
    return lake.indicators.read()


def overdoses_successive_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two overdose loads in separate runs; the second overwrites matching rows from the first."""
    lake = restore_tables(create_scratch_lake(spark), data_dir, "stored_overdoses")
    for append_load in _build_append_steps(lake, data_dir, OVERDOSE):
        append_load()
        jobs.refine_feed(lake, OVERDOSE)
    return lake.overdoses.read()


def overdoses_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two overdose loads into the ledger, keeping the latest version of each value."""
    return _run_stream_twice(spark, data_dir, OVERDOSE, followers.overdose_ledger)


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate economy records across two runs."""
    return _run_stream_twice(spark, data_dir, ECONOMY, followers.distinct_records).drop(
        INGESTION_DATE
    )


def continuous_silver_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest economy values as rows arrive out of order across several batches."""
    lake = create_scratch_lake(spark)
    _write_shuffled(read_table(spark, data_dir, "wb_bronze"), lake.bronze(ECONOMY).path)
    return followers.latest_figures(lake)


def stream_gold_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold health table from stored silver rows that arrive in several batches."""
    lake = create_scratch_lake(spark)
    path = f"{lake.root}/silver/added_figures"
    pace = followers.SMALL_BATCHES
    _write_shuffled(read_table(spark, data_dir, "stored_indicators"), path)
    added_df = read_table_stream(spark, path, INDICATORS_SCHEMA, pace)
    table = latest.running_means_table(lake.gold_health.create())
    latest.keep_gold_health(added_df, table, lake.checkpoint("gold_health"), pace)
    return table.read()


def stream_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-load row counts and data quality metrics for the two CSV bronze tables."""
    return followers.load_counts(
        create_scratch_lake(spark).with_bronze(bronze_paths(data_dir))
    )


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on pending economy values that differ from stored silver values by more than 10%."""
    silver_dfs = read_table(spark, data_dir, "stored_indicators"), read_table(
        spark, data_dir, "stored_descriptions"
    )
    return followers.revision_alerts(
        create_scratch_lake(spark).with_bronze(bronze_paths(data_dir)),
        silver=silver_dfs,
    )


def _build_append_steps(
    lake: Lake, data_dir: str, feed: str, columns: Sequence[str] = ("*",)
) -> list[Callable[[], None]]:
    """Return callables that append a feed's earlier and later loads to the lake's bronze directory."""
    load_dfs = split_into_two_loads(
        read_table(lake.spark, data_dir, f"{feed}_bronze").select(*columns)
    )
    return [
        partial(df.write.mode("append").parquet, lake.bronze(feed).path)
        for df in load_dfs
    ]


def _run_stream_twice(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    stream_job: Callable[[Lake], DataFrame],
) -> DataFrame:
    lake = create_scratch_lake(spark)
    append_earlier, append_later = _build_append_steps(lake, data_dir, feed)
    append_earlier()
    stream_job(lake)
    append_later()
    return stream_job(lake)


def _write_shuffled(df: DataFrame, path: str) -> None:
    """Shuffle rows across Parquet files: at least one per input partition, and enough for ``_MIN_BATCHES`` batches."""
    df.repartition(
        max(df.rdd.getNumPartitions(), DEFAULT_MAX_FILES * _MIN_BATCHES)
    ).write.parquet(path)
