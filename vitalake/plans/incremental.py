"""Incremental refresh of the gold health table, recomputing only the country-years affected by silver loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_date, lit
from pyspark.sql.types import StructType

from vitalake.feeds import gold
from vitalake.operators.lookup import lookup
from vitalake.operators.upsert import MergeRule
from vitalake.plans.lake import INDICATOR_FEEDS, Lake
from vitalake.schemas import COUNTRY_YEAR, INDICATORS_SCHEMA, INGESTION_DATE, dated
from vitalake.session import cached
from vitalake.streaming.readers import read_table_stream
from vitalake.streaming.refine import INDICATOR_MERGE, refine_indicators
from vitalake.streaming.runner import ONE_LOAD, Pace, run_stream
from vitalake.tables.appended import AppendedTable
from vitalake.tables.loads import Load
from vitalake.tables.paired import MergeBuffer

_AFFECTED_KEYS_SCHEMA = dated(
    StructType([INDICATORS_SCHEMA[name] for name in COUNTRY_YEAR]).add(
        "last_run", "integer"
    )
)
_MEANS_MERGE = MergeRule(COUNTRY_YEAR, nulls_match=True)


def refresh_touched(
    spark: SparkSession,
    base_path: str,
    database: str,
    run_number: int,
    pace: Pace = ONE_LOAD,
    *,
    bronze_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge pending rows from both indicator feeds, recompute the affected country-years and return the gold table.

    Each load appends its country-years to a changelog before merging, and gold consumes it with its own checkpoint.
    If a run stops between silver and gold, the next run catches up. ``last_run`` is the number of the last run that
    affected a row. A gold table without that column, as written by the full gold job, is first rebuilt with 0.
    Use this job instead of the two feeds' silver jobs, which do not write to the changelog.

    Silver is rewritten once for both loads, unless they share an indicator.
    """
    lake = Lake.open(spark, base_path, database).with_bronze(bronze_paths)
    silver_table, descriptions_table, gold_table = (
        table.create()
        for table in (lake.indicators, lake.descriptions, lake.gold_health)
    )
    if "last_run" not in gold_table.snapshot().schema.names:
        gold_table.replace(
            gold.pivot_gold_indicators(silver_table.read()).withColumn(
                "last_run", lit(0)
            )
        )
    changelog = AppendedTable(
        spark, f"{lake.root}/silver/touched_country_years", _AFFECTED_KEYS_SCHEMA
    ).create()

    def record_affected_keys(batch_df: DataFrame, load: Load) -> None:
        affected_keys_df = (
            gold.filter_gold_indicators(batch_df).select(*COUNTRY_YEAR).distinct()
        )
        changelog.append(
            affected_keys_df.withColumns(
                {"last_run": lit(run_number), INGESTION_DATE: current_date()}
            ),
            load,
        )

    def recompute_gold_rows(changes_df: DataFrame, load: Load) -> None:
        with cached(
            changes_df.groupBy(*COUNTRY_YEAR).agg(F.max("last_run").alias("last_run"))
        ) as affected_keys_df:
            recomputed_df = gold.pivot_gold_indicators(
                silver_table.read_keys(affected_keys_df.select(*COUNTRY_YEAR))
            )
            gold_table.merge(
                lookup(recomputed_df, affected_keys_df, COUNTRY_YEAR, nulls_match=True),
                _MEANS_MERGE,
                load,
            )

    merge_buffer = MergeBuffer(silver_table, dated(INDICATORS_SCHEMA))
    for feed, clean_fn in INDICATOR_FEEDS.items():
        bronze_df = lake.bronze_stream(feed, pace)
        checkpoint = lake.checkpoint(f"{feed}_silver")
        refine_indicators(
            bronze_df,
            clean_fn,
            merge_buffer,
            descriptions_table,
            checkpoint,
            pace,
            before_merge=record_affected_keys,
        )
    merge_buffer.flush(INDICATOR_MERGE)
    run_stream(
        read_table_stream(spark, changelog.path, changelog.schema),
        recompute_gold_rows,
        lake.checkpoint("gold_health_touched"),
    )
    silver_table.register()
    descriptions_table.register()
    return gold_table.register().read()
