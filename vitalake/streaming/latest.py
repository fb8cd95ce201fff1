"""Streams whose final output is independent of input order, batch boundaries and replays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vitalake.feeds import gold
from vitalake.operators.groups import max_per_key
from vitalake.schemas import COUNTRY_YEAR, INDICATOR_KEY, INGESTION_DATE
from vitalake.streaming.refine import Cleaner
from vitalake.streaming.runner import ONE_LOAD, Pace, run_stream
from vitalake.tables.loads import Load
from vitalake.tables.newest import MergeOnReadTable
from vitalake.tables.versioned import VersionedTable

_LATEST_PRECEDENCE = [INGESTION_DATE, "value"]


def latest_indicators_table(base: VersionedTable) -> MergeOnReadTable:
    """Return an indicator table that keeps the latest ingested row per key, breaking ties by highest value."""
    return MergeOnReadTable(base, INDICATOR_KEY, _LATEST_PRECEDENCE)


def running_means_table(base: VersionedTable) -> MergeOnReadTable:
    """Return a gold health table that keeps the most recently written row per country and year."""
    return MergeOnReadTable(base, COUNTRY_YEAR)


def keep_latest_figures(
    bronze: DataFrame,
    clean: Cleaner,
    table: MergeOnReadTable,
    checkpoint_path: str,
    pace: Pace = ONE_LOAD,
) -> None:
    """Upsert the latest value per key into a ``latest_indicators_table``. Late rows never overwrite newer ones."""

    def upsert_batch(batch_df: DataFrame, load: Load) -> None:
        table.add(max_per_key(batch_df, INDICATOR_KEY, _LATEST_PRECEDENCE), load)

    indicators_df = (
        clean(bronze, INGESTION_DATE)
        .filter(col("country").isNotNull())
        .drop("description")
    )
    run_stream(indicators_df, upsert_batch, checkpoint_path, pace)


def keep_gold_health(
    added: DataFrame,
    table: MergeOnReadTable,
    checkpoint_path: str,
    pace: Pace = ONE_LOAD,
) -> None:
    """Incrementally update a ``running_means_table`` from an append-only stream of silver rows.

    Running sums are kept in the state store, and each batch appends only the country-years it changed. If
    silver rows can also be updated, use ``plans.incremental`` instead.
    """
    run_stream(
        gold.pivot_gold_indicators(added),
        table.add,
        checkpoint_path,
        pace,
        output_mode="update",
    )
