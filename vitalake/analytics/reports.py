"""Sorted gold table reports and country rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import approx_count_distinct, col, lag, when

from vitalake.analytics.cells import cells
from vitalake.operators.ordering import (
    MAX_WINDOW_ROWS,
    rank_in_slices,
    rank_in_window,
    sort_evenly,
)
from vitalake.schemas import LAST_TRAINING_YEAR
from vitalake.scratch import materialise


def filter_up_to_year(
    gold_df: DataFrame, *columns: str, last_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return gold rows up to and including ``last_year``, ordered by year. Selects all columns by default."""
    return sort_evenly(gold_df.filter(col("year") <= last_year), "year").select(
        *(columns or gold_df.columns)
    )


def get_first_rows(gold_df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by all columns. Each task keeps only its local top N."""
    return gold_df.orderBy(*gold_df.columns).limit(num_rows)


def rank_countries(
    indicators_df: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Rank countries by descending value per indicator and year, with the places gained since the previous year.

    Group size is bounded by the number of countries, so that count decides whether one task can rank a whole group.
    """
    (country_count,) = indicators_df.select(approx_count_distinct("country")).first()
    if country_count <= max_window_rows:
        ranked_df = rank_in_window(
            cells(indicators_df), ["indicator", "year"], "value", descending=True
        )
    else:
        ranked_df = rank_in_slices(
            materialise(cells(indicators_df)),
            ["indicator", "year"],
            "value",
            descending=True,
        )
    window = Window.partitionBy("indicator", "country").orderBy("year")
    previous_rank = when(
        lag("year").over(window) == col("year") - 1, lag("rank").over(window)
    )
    return ranked_df.select(
        "indicator",
        "year",
        "country",
        "value",
        col("rank").alias("country_rank"),
        col("group_size").alias("country_count"),
        (previous_rank - col("rank")).alias("rank_change"),
    )
