"""Reporting and exploratory queries that run on an exported dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitalake.analytics import (
    coverage,
    history,
    regions,
    relations,
    reports,
    series,
    wide,
)
from vitalake.analytics.cells import cells, unpivot_deaths, life_expectancy
from vitalake.feeds import economy
from vitalake.schemas import LIFE_EXPECTANCY
from vitalake.scratch import scratch_path
from vitalake.sources.datasets import read_table


def gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gold rows up to 2016, ordered by year."""
    return reports.filter_up_to_year(read_table(spark, data_dir, "stored_gold"))


def gold_doctors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doctor density by country up to 2016, ordered by year."""
    return reports.filter_up_to_year(
        read_table(spark, data_dir, "stored_gold"), "country", "medical_doctors"
    )


def gold_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten gold rows, ordered by country and year."""
    return reports.get_first_rows(read_table(spark, data_dir, "stored_gold"))


def country_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries within each indicator and year."""
    return reports.rank_countries(_read_indicators(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each economy value, with validity dates."""
    return history.build_version_history(
        economy.parse_valid_rows(read_table(spark, data_dir, "wb_bronze"))
    )


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency, direction and size of revisions to each economy indicator."""
    return history.summarise_revisions(
        economy.parse_valid_rows(read_table(spark, data_dir, "wb_bronze"))
    )


def gold_repaired_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold indicators with zeros and outliers, such as unit errors, imputed."""
    return wide.impute_gold_indicators(_read_indicators(spark, data_dir))


def pivot_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pivoted table of all indicators and profile its columns."""
    path = scratch_path(spark, "all-indicators")
    wide.pivot_indicators(_read_indicators(spark, data_dir)).write.parquet(path)
    return wide.profile_columns(spark.read.parquet(path))


def region_income_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each indicator and year by region, by income group, by both and globally."""
    groupings_df = regions.get_country_groupings(
        read_table(spark, data_dir, "who_bronze")
    )
    return regions.aggregate_by_region_and_income(
        cells(_read_indicators(spark, data_dir)), groupings_df
    )


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each indicator's coverage of countries and years."""
    return coverage.coverage(
        _read_indicators(spark, data_dir),
        read_table(spark, data_dir, "stored_descriptions"),
    )


def approx_indicator_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches of each health load and use them to estimate distinct counts per indicator."""
    path = scratch_path(spark, "reach-sketches")
    coverage.reach_sketches(read_table(spark, data_dir, "who_bronze")).write.parquet(
        path
    )
    return coverage.estimate_distinct_counts(spark.read.parquet(path))


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each indicator's values."""
    return coverage.estimate_value_quantiles(_read_indicators(spark, data_dir))


def indicator_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver values that are outliers within their time series, such as unit errors."""
    return (
        series.flag_outliers(_cells(spark, data_dir))
        .filter("is_outlier")
        .drop("is_outlier")
    )


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing years and zeros in each time series."""
    return series.fill_gaps(_cells(spark, data_dir))


def series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend of each indicator in each country."""
    return series.compute_trends(_cells(spark, data_dir))


def life_expectancy_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive years in which a country's life expectancy declined."""
    life_expectancy_df = _cells(spark, data_dir).filter(
        col("indicator") == LIFE_EXPECTANCY
    )
    return (
        series.find_declines(life_expectancy_df)
        .drop("indicator")
        .withColumnRenamed("loss", "years_lost")
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each indicator with life expectancy."""
    df = _read_indicators(spark, data_dir)
    return relations.correlate_with_life_expectancy(
        cells(df), life_expectancy(df), ["indicator"], min_pairs=30
    )


def overdose_life_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate overdose deaths with life expectancy for each country and drug."""
    deaths_df = unpivot_deaths(read_table(spark, data_dir, "stored_overdoses"))
    life_expectancy_df = life_expectancy(_read_indicators(spark, data_dir))
    return relations.correlate_with_life_expectancy(
        deaths_df, life_expectancy_df, ["country", "indicator"], min_pairs=5
    ).select(
        "country",
        col("indicator").alias("drug"),
        col("pair_count").cast("int").alias("year_count"),
        "correlation",
    )


def indicator_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between indicators."""
    return relations.correlate_indicators(_cells(spark, data_dir))


def redundant_indicator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated indicators and pick the best-covered one to represent each group."""
    return relations.group_redundant_indicators(_cells(spark, data_dir))


def country_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group country codes that share a name and would therefore overwrite each other in gold."""
    country_names_df = (
        read_table(spark, data_dir, "who_bronze")
        .select("country_code", "country_display")
        .union(
            read_table(spark, data_dir, "wb_bronze").select(
                "country_iso3", "country_name"
            )
        )
        .union(
            read_table(spark, data_dir, "stored_overdoses").select(
                "country_code", "country_name"
            )
        )
    )
    return relations.group_country_aliases(country_names_df)


def _read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_indicators")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells(_read_indicators(spark, data_dir))
