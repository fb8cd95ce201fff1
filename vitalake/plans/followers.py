"""Optional streaming consumers of a lake's bronze tables that run alongside the scheduled jobs.

Each maintains one table with its own checkpoint and returns that table when its stream terminates.
"""

from pyspark.sql import DataFrame

from vitalake.feeds import economy
from vitalake.plans.lake import Lake
from vitalake.schemas import (
    ECONOMY,
    ECONOMY_COLUMNS,
    HEALTH,
    INDICATORS_SCHEMA,
    OVERDOSE,
    dated,
)
from vitalake.streaming import latest, monitors
from vitalake.streaming.overdose_ledger import OverdoseLedger
from vitalake.streaming.runner import ONE_LOAD, Pace

SMALL_BATCHES = Pace.by_files()


def latest_figures(lake: Lake, pace: Pace = SMALL_BATCHES) -> DataFrame:
    """Maintain the latest economy value per key, tolerating late-arriving and duplicate rows."""
    table = latest.latest_indicators_table(
        lake.table(
            "silver", "latest_figures", dated(INDICATORS_SCHEMA), "year"
        ).create()
    )
    bronze_df = lake.bronze_stream(ECONOMY, pace)
    latest.keep_latest_figures(
        bronze_df, economy.normalise, table, lake.checkpoint("latest_figures"), pace
    )
    return table.read()


def overdose_ledger(lake: Lake, pace: Pace = ONE_LOAD) -> DataFrame:
    """Maintain the overdose deaths ledger, preventing overwrites by late or partial documents."""
    path, checkpoint = _table_and_checkpoint_paths(lake, "silver", "overdose_ledger")
    ledger = OverdoseLedger(lake.spark, path)
    ledger.follow(lake.bronze_stream(OVERDOSE, pace), checkpoint, pace)
    return ledger.read()


def load_counts(lake: Lake, pace: Pace = ONE_LOAD) -> DataFrame:
    """Track per-load ingestion counts for the two CSV bronze tables."""
    streams = lake.bronze_stream(HEALTH, pace), lake.bronze_stream(ECONOMY, pace)
    return monitors.count_loads(
        *streams, *_table_and_checkpoint_paths(lake, "bronze", "load_counts"), pace
    ).read()


def distinct_records(lake: Lake, pace: Pace = ONE_LOAD) -> DataFrame:
    """Deduplicate economy records across deliveries."""
    bronze_df = lake.bronze_stream(ECONOMY, pace)
    return monitors.pass_on_once(
        bronze_df,
        ECONOMY_COLUMNS,
        *_table_and_checkpoint_paths(lake, "bronze", "distinct_records"),
        pace,
    ).read()


def revision_alerts(
    lake: Lake, pace: Pace = ONE_LOAD, silver: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Flag economy values that differ by more than 10% from the silver snapshot taken at stream start.

    Pass ``silver`` as (indicators, descriptions) to override the lake's own tables.
    """
    silver = silver or (lake.indicators.read(), lake.descriptions.read())
    bronze_df = lake.bronze_stream(ECONOMY, pace)
    return monitors.alert_on_revisions(
        bronze_df,
        *silver,
        *_table_and_checkpoint_paths(lake, "silver", "revision_alerts"),
        pace,
    ).read()


def _table_and_checkpoint_paths(
    lake: Lake, layer: str, table_name: str
) -> tuple[str, str]:
    return f"{lake.root}/{layer}/{table_name}", lake.checkpoint(table_name)
