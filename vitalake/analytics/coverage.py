"""Country and year coverage, distinct counts and value distributions per indicator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from vitalake.analytics.cells import labels
from vitalake.functions.csv_text import is_hxl_tag
from vitalake.operators.lookup import lookup
from vitalake.schemas import INGESTION_DATE

# 2**14 HyperLogLog registers: at most 8 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def coverage(indicators_df: DataFrame, descriptions_df: DataFrame) -> DataFrame:
    """Count each indicator's rows and the distinct countries and country-years with a non-zero value.

    The years of a series fit in a 64-bit bitmask, which avoids a shuffle for each distinct count.
    """
    is_valid = col("country").isNotNull() & (col("value") != 0)
    valid_year = when(is_valid, col("year"))
    year_count = coalesce(
        bit_count(bit_or(when(is_valid, expr("shiftleft(1L, year % 64)")))), lit(0)
    )
    series_df = indicators_df.groupBy("indicator", "country").agg(
        count("*").alias("row_count"),
        count_if(col("value") == 0).alias("zero_rows"),
        year_count.alias("years"),
        F.min(valid_year).alias("first_year"),
        F.max(valid_year).alias("last_year"),
    )
    total_country_years = (
        indicators_df.groupBy("country")
        .agg(year_count.alias("years"))
        .select(F.sum("years"))
        .scalar()
    )
    summary_df = series_df.groupBy("indicator").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("zero_rows").alias("zero_rows"),
        count("first_year").alias("countries"),
        F.sum("years").alias("country_years"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    coverage_ratio = coalesce(
        try_divide("country_years", total_country_years), lit(0.0)
    )
    return lookup(summary_df, labels(descriptions_df), ["indicator"]).select(
        "indicator",
        "description",
        *summary_df.columns[1:],
        coverage_ratio.alias("coverage"),
    )


def reach_sketches(health_bronze_df: DataFrame) -> DataFrame:
    """Count rows and build HLL sketches of countries and country-periods per health indicator and ingestion date."""

    def build_sketch(*columns: str) -> Column:
        all_non_null = concat(*columns).isNotNull()
        return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), _HLL_LG_CONFIG_K)

    return (
        health_bronze_df.filter(~is_hxl_tag(col("gho_code")))
        .groupBy(col("gho_code").alias("indicator"), INGESTION_DATE)
        .agg(
            count("*").alias("row_count"),
            build_sketch("country_code").alias("countries"),
            build_sketch("country_code", "year_code").alias("country_periods"),
        )
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge ``reach_sketches`` output from any set of loads into approximate distinct counts per indicator."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("countries", "country_periods")
    )
    return sketches_df.groupBy("indicator").agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def estimate_value_quantiles(indicators_df: DataFrame) -> DataFrame:
    """Return the count, minimum, maximum and five approximate quantiles of each indicator's non-zero values."""
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        indicators_df.filter(col("value") != 0)
        .groupBy("indicator")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
            F.max("value").alias("max_value"),
        )
    )
