"""Indicator aggregates by region and income group, which are present in the health feed but dropped in silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, grouping_id, lit, struct, when

from vitalake.operators.lookup import lookup
from vitalake.operators.ordering import running_total

_GROUP_COLUMNS = ["indicator", "year", "level", "region", "income_group"]

# Aggregation level names, indexed by grouping_id.
_GROUPING_LEVELS = ["region_income", "region", "income", "world"]


def get_country_groupings(health_bronze_df: DataFrame) -> DataFrame:
    """Return the most frequent ``region`` and ``income_group`` per ``country``, or null where one is missing.

    Ties are broken by the lowest code.
    """
    codes_df = health_bronze_df.selectExpr(
        "country_code AS country",
        "region_code AS region",
        "worldbankincomegroup_code AS income_group",
    )
    counts_df = (
        codes_df.unpivot("country", None, "kind", "code")
        .dropna()
        .groupBy("country", "kind", "code")
        .count()
    )
    mode_exprs = (
        F.min(when(col("kind") == kind, struct(-col("count"), "code")))["code"].alias(
            kind
        )
        for kind in codes_df.columns[1:]
    )
    return counts_df.groupBy("country").agg(*mode_exprs)


def aggregate_by_region_and_income(
    cells_df: DataFrame, groupings_df: DataFrame
) -> DataFrame:
    """Compute the count, mean and exact median per indicator and year by region, income group, both and globally.

    The median is selected by position in the sorted values, so no task has to hold a whole group in memory.
    """
    base_cols = ["indicator", "year", "value"]
    grouping_sets = [
        [*base_cols, *dims]
        for dims in (["region", "income_group"], ["region"], ["income_group"], [])
    ]
    value_counts_df = (
        lookup(cells_df, groupings_df, ["country"])
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            get(lit(_GROUPING_LEVELS), grouping_id().cast("int")).alias("level"),
            F.count("*").alias("cells"),
        )
    )
    offset = col("total_before")
    count = col("cells")
    total = col("group_total")
    lower_median, upper_median = (
        F.max(when(floor(midpoint).between(offset, offset + count - 1), col("value")))
        for midpoint in ((total - 1) / 2, total / 2)
    )
    return (
        running_total(value_counts_df, _GROUP_COLUMNS, ["value"], "cells")
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.sum(count).alias("country_count"),
            (F.sum(col("value") * count) / F.sum(count)).alias("mean_value"),
            ((lower_median + upper_median) / 2).alias("median_value"),
        )
    )
