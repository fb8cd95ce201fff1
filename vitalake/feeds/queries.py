"""Queries that apply the feed transforms to an exported dataset."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.feeds import economy, gold, health, overdoses
from vitalake.operators.ordering import sort_evenly
from vitalake.schemas import COUNTRY_YEAR
from vitalake.sources.datasets import read_silver, read_table


def who_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise bronze health rows to the silver schema."""
    return health.normalise(read_table(spark, data_dir, "who_bronze"))


def who_every_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand health values to every year in their period, not just the endpoints."""
    return health.spread_over_years(read_table(spark, data_dir, "who_bronze"))


def who_display_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise health rows, falling back to the display value when the numeric value is missing."""
    return health.normalise_with_display_fallback(
        read_table(spark, data_dir, "who_bronze")
    )


def who_breakdown_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current health value for each breakdown by sex, age and cause."""
    return health.get_current_breakdowns(read_table(spark, data_dir, "who_bronze"))


def who_sex_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the female-minus-male difference for each current health breakdown."""
    return health.compute_sex_gaps(read_table(spark, data_dir, "who_bronze"))


def wb_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise bronze economy rows to the silver schema."""
    return economy.normalise(read_table(spark, data_dir, "wb_bronze"))


def overdose_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries and aggregates in the overdose documents."""
    return overdoses.entities(read_table(spark, data_dir, "overdose_bronze"))


def overdose_latest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each data point in every overdose dataset."""
    return overdoses.get_latest_points(read_table(spark, data_dir, "overdose_bronze"))


def overdoses_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape overdose documents to the silver schema."""
    return overdoses.reshape(read_table(spark, data_dir, "overdose_bronze"))


def gold_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature view from the stored silver tables, sorted by country and year."""
    indicators, deaths = read_silver(spark, data_dir)
    return sort_evenly(
        gold.all_indicators(gold.pivot_gold_indicators(indicators), deaths),
        *COUNTRY_YEAR
    )


def feature_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptions of the nine feature indicators."""
    return gold.get_feature_descriptions(
        read_table(spark, data_dir, "stored_descriptions")
    )
