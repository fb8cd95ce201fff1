"""Data quality metrics, deduplication and revision alerts for bronze streams."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    to_date,
)

from vitalake.analytics.cells import labels
from vitalake.feeds import economy
from vitalake.functions.csv_text import is_hxl_tag
from vitalake.operators.groups import with_group_totals
from vitalake.operators.lookup import lookup
from vitalake.operators.upsert import prefilter_by_load_keys
from vitalake.schemas import (
    ECONOMY,
    HEALTH,
    INDICATOR_KEY,
    INGESTION_DATE,
    REVISION_ALERTS_SCHEMA,
)
from vitalake.session import cached
from vitalake.streaming.runner import ONE_LOAD, Pace, run_stream
from vitalake.tables.appended import AppendedTable
from vitalake.tables.loads import Load
from vitalake.tables.versioned import VersionedTable


def count_loads(
    health: DataFrame,
    economy_rows: DataFrame,
    table_path: str,
    checkpoint_path: str,
    pace: Pace = ONE_LOAD,
) -> VersionedTable:
    """Maintain counts of rows, HXL tag rows, null countries and null values per feed and ingestion date.

    There is no watermark, so late rows are always counted. The state holds one row per feed and day.
    """
    feed_dfs = [
        health.select(
            lit(HEALTH), INGESTION_DATE, "gho_code", "country_code", "numeric"
        ),
        economy_rows.select(
            lit(ECONOMY), INGESTION_DATE, "indicator_code", "country_iso3", "value"
        ),
    ]
    counts_df = (
        reduce(DataFrame.union, feed_dfs)
        .toDF("feed", INGESTION_DATE, "code", "country", "value")
        .groupBy("feed", INGESTION_DATE)
        .agg(
            count("*").alias("row_count"),
            count_if(is_hxl_tag(col("code"))).alias("tag_rows"),
            count_if(col("country").isNull()).alias("no_country"),
            count_if(col("value").isNull()).alias("no_value"),
        )
    )
    table = VersionedTable(
        counts_df.sparkSession, table_path, counts_df.schema
    ).create()
    run_stream(
        counts_df,
        lambda totals_df, _: table.replace(totals_df),
        checkpoint_path,
        pace,
        output_mode="complete",
    )
    return table


def pass_on_once(
    rows: DataFrame,
    record: Sequence[str],
    table_path: str,
    checkpoint_path: str,
    pace: Pace = ONE_LOAD,
) -> AppendedTable:
    """Deduplicate a stream on the ``record`` columns, appending each record once with its first-seen date.

    Streaming ``dropDuplicates`` shuffles all duplicates of a record to one task, whereas an aggregation combines
    them before the shuffle. A record is new if and only if its first and last batch timestamps are equal.
    """
    first_seen_df = (
        rows.withColumn("batch_time", current_timestamp())
        .groupBy(*record)
        .agg(F.min("batch_time").alias("_first"), F.max("batch_time").alias("_last"))
        .filter(col("_first") == col("_last"))
        .select(*record, to_date("_first").alias(INGESTION_DATE))
    )
    table = AppendedTable(rows.sparkSession, table_path, first_seen_df.schema)
    run_stream(first_seen_df, table.append, checkpoint_path, pace, output_mode="update")
    return table


def find_large_revisions(
    incoming_df: DataFrame, stored: DataFrame, descriptions: DataFrame, share: float
) -> DataFrame:
    """Return incoming rows whose relative difference from their key's mean non-zero stored value exceeds ``share``.

    For a small batch, only stored rows with matching keys are shuffled.
    """
    baseline_df = (
        prefilter_by_load_keys(stored, incoming_df, INDICATOR_KEY)
        .filter(col("value") != 0)
        .select(*INDICATOR_KEY, "value")
    )
    combined_df = incoming_df.withColumnRenamed("value", "new_value").unionByName(
        baseline_df, allowMissingColumns=True
    )
    revised_df = with_group_totals(
        combined_df, INDICATOR_KEY, {"stored_value": avg("value")}
    ).filter(
        F.abs(col("new_value") - col("stored_value")) > share * F.abs("stored_value")
    )
    return lookup(revised_df, labels(descriptions), ["indicator"]).select(
        *REVISION_ALERTS_SCHEMA.names
    )


def alert_on_revisions(
    bronze: DataFrame,
    stored: DataFrame,
    descriptions: DataFrame,
    table_path: str,
    checkpoint_path: str,
    pace: Pace = ONE_LOAD,
    share: float = 0.1,
) -> AppendedTable:
    """Run ``find_large_revisions`` on an economy bronze stream and append each alert to a table exactly once."""
    table = AppendedTable(bronze.sparkSession, table_path, REVISION_ALERTS_SCHEMA)

    def append_alerts(batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df):
            table.append(
                find_large_revisions(batch_df, stored, descriptions, share), load
            )

    run_stream(economy.parse_valid_rows(bronze), append_alerts, checkpoint_path, pace)
    return table
