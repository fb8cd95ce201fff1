"""Wide tables for exploration and modelling, with one column per indicator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from vitalake.analytics.cells import cells
from vitalake.analytics.series import fill_gaps, flag_outliers
from vitalake.functions.names import (
    code_to_column_name,
    column_to_code,
    quote,
    string_array_literal,
)
from vitalake.schemas import COUNTRY_YEAR, GOLD_INDICATORS, INDICATOR_KEY


def pivot_indicators(df: DataFrame) -> DataFrame:
    """Pivot to one row per country and year with the mean of each indicator, or 0 if it is missing.

    Only the indicator codes are collected to the driver, to build the schema. Each country-year is aggregated into
    a sparse array and expanded to full width in the final projection. ``pivot`` would hold a full-width row in
    memory for every country-year in a task, however sparse the data.
    """
    codes = sorted(
        row.indicator for row in df.select("indicator").dropna().distinct().collect()
    )
    names = [code_to_column_name(code, taken=COUNTRY_YEAR) for code in codes]
    positions_df = df.sparkSession.tvf.posexplode(string_array_literal(codes)).toDF(
        "position", "indicator"
    )
    means_df = df.groupBy(*INDICATOR_KEY).agg(avg("value").alias("value"))
    entry = when(col("position").isNotNull(), struct("position", "value"))
    sparse_df = (
        means_df.join(broadcast(positions_df), "indicator", "left")
        .repartition(*COUNTRY_YEAR)
        .groupBy(*COUNTRY_YEAR)
        .agg(sort_array(collect_list(entry)).alias("filled"))
    )
    return sparse_df.withColumn(
        "figures", _sparse_to_dense(col("filled"), len(codes))
    ).selectExpr(
        *COUNTRY_YEAR,
        *(
            f"coalesce(figures[{position}], 0D) AS {quote(name)}"
            for position, name in enumerate(names)
        ),
    )


def profile_columns(wide_df: DataFrame) -> DataFrame:
    """Compute the row count, non-zero count, sum and maximum of each indicator column from ``pivot_indicators``."""
    indicator_cols = [name for name in wide_df.columns if name not in COUNTRY_YEAR]
    columns_sql = ", ".join(map(quote, indicator_cols))
    stats_df = (
        wide_df.selectExpr(
            f"posexplode(CAST(array({columns_sql}) AS ARRAY<DOUBLE>)) AS (position, cell)"
        )
        .groupBy("position")
        .agg(
            count("*").alias("table_rows"),
            count_if(col("cell") != 0).alias("nonzero_cells"),
            F.sum("cell").alias("column_sum"),
            F.max("cell").alias("column_max"),
        )
    )
    code = get(string_array_literal(map(column_to_code, indicator_cols)), "position")
    return stats_df.select(code.alias("indicator"), "*").drop("position")


def impute_gold_indicators(df: DataFrame) -> DataFrame:
    """Return the nine gold indicator columns per country code and covered year, with gaps and outliers imputed.

    ``estimated_figures`` counts the imputed values in each row. A value is null (not 0) only if the country never
    reported that indicator.
    """
    aliases = {code: name for code, name in GOLD_INDICATORS.items() if name}
    flagged_df = flag_outliers(cells(df.filter(col("indicator").isin(*aliases))))
    agg_exprs = (
        F.max(when(col("indicator") == code, col("value"))).alias(name)
        for code, name in aliases.items()
    )
    return (
        fill_gaps(flagged_df.filter(~col("is_outlier")))
        .groupBy(*COUNTRY_YEAR)
        .agg(
            *agg_exprs, count_if(col("origin") != "observed").alias("estimated_figures")
        )
    )


def _sparse_to_dense(entries: Column, size: int) -> Column:
    """Expand (position, value) entries, sorted by position, into a zero-filled array of length ``size``."""

    def zeros(previous_entry: Column, end_position: Column) -> Column:
        return array_repeat(
            lit(0.0), end_position - coalesce(previous_entry["position"] + 1, lit(0))
        )

    def left_pad(entry: Column, index: Column) -> Column:
        return concat(
            zeros(get(entries, index - 1), entry["position"]), array(entry["value"])
        )

    return concat(
        flatten(transform(entries, left_pad)),
        zeros(try_element_at(entries, lit(-1)), lit(size)),
    )
