"""Data quality checks for dropped rows, imputed values and overwrites in the gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, count_if, lit, struct, when

from vitalake.feeds.gold import filter_gold_indicators
from vitalake.operators.groups import max_per_key
from vitalake.operators.lookup import lookup
from vitalake.schemas import (
    COUNTRY_YEAR,
    DEATH_COLUMNS,
    GOLD_METRICS,
    GOLD_HEALTH_COLUMNS,
    OVERDOSE_KEY,
)

# A cell's state is the bitwise OR of its values' flags: 1 for zero, 2 for any other value.
_CELL_STATES = {"absent_cells": 0, "zero_cells": 1, "diluted_cells": 3, "real_cells": 2}

# Relative tolerance for floating-point error: means of the same values can vary with summation order.
_ROUNDING_TOLERANCE = 1e-9


def find_unmatched_keys(indicators_df: DataFrame, overdoses_df: DataFrame) -> DataFrame:
    """Return country-years found in only one silver table, with the missing side (``lacks``) and dropped row count."""
    key_counts_df = (
        filter_gold_indicators(indicators_df)
        .select(
            col("country").alias("country_code"),
            "year",
            lit(True).alias("is_indicator"),
        )
        .union(overdoses_df.select(*OVERDOSE_KEY, lit(False)))
        .groupBy(*OVERDOSE_KEY)
        .agg(
            count_if("is_indicator").alias("indicator_rows"),
            count("*").alias("lost_rows"),
        )
    )
    indicator_rows = col("indicator_rows")
    missing_side = when(indicator_rows == 0, "indicators").when(
        indicator_rows == col("lost_rows"), "overdoses"
    )
    return key_counts_df.select(
        *OVERDOSE_KEY, missing_side.alias("lacks"), "lost_rows"
    ).dropna(subset=["lacks"])


def filled_cells(indicators_df: DataFrame) -> DataFrame:
    """Count cells per year and gold indicator whose source values are missing, all zero, partly zero or all non-zero."""
    flag = when(col("value") == 0, 1).otherwise(2)
    state_exprs = (
        bit_or(when(col("indicator") == code, flag).otherwise(0)).alias(column)
        for code, column in GOLD_HEALTH_COLUMNS.items()
    )
    indicator_cols = [
        col(column).alias(code) for code, column in GOLD_HEALTH_COLUMNS.items()
    ]
    return (
        filter_gold_indicators(indicators_df)
        .groupBy(*COUNTRY_YEAR)
        .agg(*state_exprs)
        .unpivot("year", indicator_cols, "indicator", "state")
        .groupBy("year", "indicator")
        .agg(
            *(
                count_if(col("state") == state).alias(name)
                for name, state in _CELL_STATES.items()
            )
        )
    )


def find_name_collisions(
    indicators_df: DataFrame, overdoses_df: DataFrame
) -> DataFrame:
    """Return gold keys shared by multiple country codes, where one country's values overwrite another's."""
    indicator_keys_df = (
        filter_gold_indicators(indicators_df)
        .select(col("country").alias("country_code"), "year")
        .distinct()
    )
    return (
        overdoses_df.select(col("country_name").alias("country"), *OVERDOSE_KEY)
        .dropna()
        .distinct()
        .transform(lookup, indicator_keys_df, OVERDOSE_KEY, "left_semi")
        .groupBy(*COUNTRY_YEAR)
        .agg(
            count("*").alias("codes"),
            F.min("country_code").alias("first_code"),
            F.max("country_code").alias("last_code"),
        )
        .filter(col("codes") > 1)
    )


def preview_gold_refresh(
    features_df: DataFrame, stored_gold_df: DataFrame
) -> DataFrame:
    """Preview how merging the feature view would change matched cells in stored gold, per year and metric.

    A cell is ``filled`` if it goes from zero to non-zero, ``erased`` if it goes from non-zero to zero, and ``revised``
    if it changes between non-zero values. Many erased cells indicate that a feed is missing from silver.
    """
    metric_cols = GOLD_METRICS + DEATH_COLUMNS
    updates_df = max_per_key(features_df, COUNTRY_YEAR, metric_cols).select(
        *COUNTRY_YEAR, struct(*metric_cols).alias("fresh")
    )
    stack_args = ", ".join(
        f"'{name}', double({name}), double(fresh.{name})" for name in metric_cols
    )
    old, new = col("old"), col("new")
    return (
        lookup(stored_gold_df, updates_df, COUNTRY_YEAR, "inner")
        .selectExpr(
            "year", f"stack({len(metric_cols)}, {stack_args}) AS (figure, old, new)"
        )
        .groupBy("year", "figure")
        .agg(
            count("*").alias("matched_cells"),
            count_if((old == 0) & (new != 0)).alias("filled"),
            count_if((old != 0) & (new == 0)).alias("erased"),
            count_if(
                (old != 0)
                & (new != 0)
                & (F.abs(new - old) > _ROUNDING_TOLERANCE * F.abs(old))
            ).alias("revised"),
        )
    )
