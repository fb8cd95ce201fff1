"""Indicator correlations, and detection of redundant indicators and country code aliases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from vitalake.functions.csv_text import is_hxl_tag
from vitalake.functions.statistics import safe_corr
from vitalake.operators.components import label_components
from vitalake.operators.correlation import correlate_pairs
from vitalake.operators.lookup import lookup
from vitalake.schemas import COUNTRY_YEAR, LIFE_EXPECTANCY
from vitalake.scratch import materialise


def correlate_with_life_expectancy(
    cells_df: DataFrame,
    life_expectancy_df: DataFrame,
    group_cols: Sequence[str],
    min_pairs: int,
) -> DataFrame:
    """Join cells to life expectancy on country and year, and return ``pair_count`` and ``correlation`` per group."""
    return (
        cells_df.filter(col("indicator") != LIFE_EXPECTANCY)
        .join(life_expectancy_df, COUNTRY_YEAR)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("pair_count"),
            safe_corr(col("value"), col("life_expectancy")).alias("correlation"),
        )
        .filter(col("pair_count") >= min_pairs)
    )


def correlate_indicators(cells_df: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Correlate each pair of indicators that share at least ``min_pairs`` country-years."""
    correlations_df = correlate_pairs(
        materialise(cells_df), "indicator", COUNTRY_YEAR, min_pairs
    )
    return correlations_df.withColumnsRenamed({"a": "indicator_a", "b": "indicator_b"})


def group_redundant_indicators(
    cells_df: DataFrame, min_pairs: int = 60, min_correlation: float = 0.9
) -> DataFrame:
    """Group highly correlated indicators into connected components, each represented by the one with the most cells."""
    cells_df = materialise(cells_df)
    edges_df = correlate_pairs(cells_df, "indicator", COUNTRY_YEAR, min_pairs).filter(
        F.abs("correlation") >= min_correlation
    )
    cell_counts_df = cells_df.groupBy("indicator").agg(count("*").alias("cell_count"))
    components_df = materialise(
        label_components(cell_counts_df, "indicator", edges_df.select("a", "b"))
    )
    groups_df = components_df.groupBy("component").agg(
        min_by("indicator", struct(-col("cell_count"), "indicator")).alias(
            "representative"
        ),
        count("*").cast("int").alias("group_size"),
    )
    return lookup(components_df, groups_df, ["component"]).drop("component")


def group_country_aliases(names_df: DataFrame) -> DataFrame:
    """Group country codes that share a name into connected components. Expects two columns: code and name.

    Linking each code to the minimum code for each of its names gives the same components as linking all pairs.
    """
    pairs_df = materialise(
        names_df.toDF("country_code", "name")
        .filter(~is_hxl_tag(col("country_code")))
        .distinct()
    )
    named_df = pairs_df.filter(col("name") != "")
    min_codes_df = named_df.groupBy("name").agg(
        F.min("country_code").alias("least_code")
    )
    edges_df = lookup(named_df, min_codes_df, ["name"], "inner").select(
        "country_code", "least_code"
    )
    components_df = label_components(
        pairs_df.select("country_code").distinct(), "country_code", edges_df
    )
    group_sizes_df = components_df.groupBy("component").agg(
        count("*").alias("group_size")
    )
    return lookup(components_df, group_sizes_df, ["component"]).withColumnRenamed(
        "component", "group_code"
    )
