"""Transformations from the silver tables to the gold feature tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, when

from vitalake.operators.lookup import lookup
from vitalake.schemas import (
    COUNTRY_YEAR,
    DEATH_COLUMNS,
    GOLD_HEALTH_COLUMNS,
    GOLD_INDICATORS,
    LIFE_EXPECTANCY,
    OVERDOSE_KEY,
)


def filter_gold_indicators(indicators_df: DataFrame) -> DataFrame:
    """Filter to the ten gold indicators."""
    return indicators_df.filter(col("indicator").isin(*GOLD_INDICATORS))


def pivot_gold_indicators(indicators_df: DataFrame) -> DataFrame:
    """Pivot to one row per country and year with the mean of each gold indicator, or 0 if it is missing.

    Conditional aggregation needs one shuffle where ``pivot`` needs two, and also works on streaming DataFrames.
    """
    mean_exprs = (
        coalesce(avg(when(col("indicator") == code, col("value"))), lit(0.0)).alias(
            column
        )
        for code, column in GOLD_HEALTH_COLUMNS.items()
    )
    return filter_gold_indicators(indicators_df).groupBy(*COUNTRY_YEAR).agg(*mean_exprs)


def all_indicators(health_df: DataFrame, overdoses_df: DataFrame) -> DataFrame:
    """Inner join overdose rows to the output of ``pivot_gold_indicators`` on country code and year.

    The resulting ``country`` column holds the country name.
    """
    indicator_cols = (
        col(GOLD_HEALTH_COLUMNS[code]).alias(name)
        for code, name in GOLD_INDICATORS.items()
        if name
    )
    return lookup(
        overdoses_df,
        health_df.withColumnRenamed("country", "country_code"),
        OVERDOSE_KEY,
        "inner",
    ).select(
        col("country_name").alias("country"), "year", *indicator_cols, *DEATH_COLUMNS
    )


def get_feature_descriptions(descriptions_df: DataFrame) -> DataFrame:
    """Return the descriptions of the gold indicators, excluding the target (life expectancy)."""
    feature_codes = [code for code in GOLD_INDICATORS if code != LIFE_EXPECTANCY]
    return descriptions_df.filter(col("indicator").isin(feature_codes)).select(
        "indicator", "description"
    )
