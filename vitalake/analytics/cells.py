"""Aggregate silver tables to one value per key for analysis, excluding zeros, which represent missing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from vitalake.functions.statistics import nonzero_mean
from vitalake.schemas import COUNTRY_YEAR, DEATH_COLUMNS, INDICATOR_KEY, LIFE_EXPECTANCY


def cells(indicators_df: DataFrame) -> DataFrame:
    """Average the non-zero values per indicator, country and year, excluding rows with a null country.

    Duplicate keys are aggregated into one row, so each time series has at most one row per year.
    """
    valid_df = indicators_df.filter(col("country").isNotNull() & (col("value") != 0))
    return valid_df.groupBy(*INDICATOR_KEY).agg(avg("value").alias("value"))


def select_indicator_cells(
    indicators_df: DataFrame, indicator_code: str, output_col: str
) -> DataFrame:
    """Return one indicator's non-zero mean per country and year, in a column named ``output_col``."""
    return cells(indicators_df.filter(col("indicator") == indicator_code)).select(
        *COUNTRY_YEAR, col("value").alias(output_col)
    )


def life_expectancy(indicators_df: DataFrame) -> DataFrame:
    return select_indicator_cells(indicators_df, LIFE_EXPECTANCY, "life_expectancy")


def unpivot_deaths(overdoses_df: DataFrame) -> DataFrame:
    """Aggregate and unpivot the overdose table to match ``cells``, treating each deaths column as an indicator."""
    means_df = overdoses_df.groupBy(col("country_code").alias("country"), "year").agg(
        *(nonzero_mean(col(column)).alias(column) for column in DEATH_COLUMNS)
    )
    return (
        means_df.unpivot(COUNTRY_YEAR, DEATH_COLUMNS, "indicator", "value")
        .dropna()
        .select(*INDICATOR_KEY, "value")
    )


def labels(descriptions_df: DataFrame) -> DataFrame:
    """Deduplicate descriptions, keeping the lexicographically greatest one per indicator."""
    return descriptions_df.groupBy("indicator").agg(
        F.max("description").alias("description")
    )
