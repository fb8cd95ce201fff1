"""Time series analysis per indicator and country.

All functions take the output of ``cells``, so each series has at most one row per year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    median,
    min_by,
    regr_slope,
    sequence,
    when,
)

from vitalake.schemas import FIRST_YEAR, INDICATOR_KEY, LAST_YEAR

SERIES_KEY = ["indicator", "country"]

# Slopes below this magnitude are floating-point noise and are treated as zero.
_FLAT_TOLERANCE = 1e-9


def flag_outliers(
    cells_df: DataFrame, min_observations: int = 5, mad_multiplier: float = 10.0
) -> DataFrame:
    """Add ``series_median``, ``series_mad`` (median absolute deviation) and an ``is_outlier`` flag to each cell.

    An outlier deviates from the median by more than both ``mad_multiplier`` MADs and half the median's magnitude.
    Series shorter than ``min_observations`` are never flagged.
    """
    window = Window.partitionBy(*SERIES_KEY)
    abs_deviation = F.abs(col("value") - col("series_median"))
    threshold = greatest(mad_multiplier * col("series_mad"), F.abs("series_median") / 2)
    return (
        cells_df.withColumns(
            {
                "series_median": median("value").over(window),
                "length": count("*").over(window),
            }
        )
        .withColumn("series_mad", median(abs_deviation).over(window))
        .withColumn(
            "is_outlier",
            (col("length") >= min_observations) & (abs_deviation > threshold),
        )
        .drop("length")
    )


def fill_gaps(cells_df: DataFrame) -> DataFrame:
    """Fill each series for all covered years, interpolating gaps linearly and back- or forward-filling the ends.

    ``origin`` marks each row as 'observed', 'interpolated' or 'carried'. Each cell is exploded into the years up to
    the next one, and the first cell also into the years before it, so the added rows are never shuffled.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    intervals_df = cells_df.select(
        *SERIES_KEY,
        col("year").alias("known_year"),
        col("value").alias("known"),
        lead("year").over(window).alias("next_year"),
        lead("value").over(window).alias("next"),
        when(lag("year").over(window).isNull(), FIRST_YEAR)
        .otherwise(col("year"))
        .alias("from_year"),
    )
    years = sequence("from_year", coalesce(col("next_year") - 1, lit(LAST_YEAR)))
    offset = col("year") - col("known_year")
    is_interior = (offset > 0) & col("next").isNotNull()
    interpolated = col("known") + (col("next") - col("known")) * offset / (
        col("next_year") - col("known_year")
    )
    return intervals_df.withColumn("year", explode(years)).select(
        *INDICATOR_KEY,
        when(is_interior, interpolated).otherwise(col("known")).alias("value"),
        when(offset == 0, "observed")
        .when(is_interior, "interpolated")
        .otherwise("carried")
        .alias("origin"),
    )


def compute_trends(cells_df: DataFrame, min_observations: int = 3) -> DataFrame:
    """Compute the year range, start and end values, and least-squares slope per year of each series."""
    # Offsetting the years gives the same slope with less floating-point error.
    slope = regr_slope("value", col("year") - FIRST_YEAR)
    return (
        cells_df.groupBy(*SERIES_KEY)
        .agg(
            count("*").cast("int").alias("year_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            min_by("value", "year").alias("start_value"),
            max_by("value", "year").alias("end_value"),
            when(F.abs(slope) >= _FLAT_TOLERANCE, slope).otherwise(0.0).alias("slope"),
        )
        .filter(col("year_count") >= min_observations)
    )


def find_declines(cells_df: DataFrame, min_declines: int = 2) -> DataFrame:
    """Find maximal runs of consecutive yearly declines, with ``peak_year``, ``end_year``, ``falls`` and ``loss``."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    is_decline = (lag("year").over(window) == col("year") - 1) & (
        lag("value").over(window) > col("value")
    )
    return (
        cells_df.withColumn("peak_year", when(is_decline, None).otherwise(col("year")))
        .withColumn("peak_year", F.max("peak_year").over(window))
        .groupBy(*SERIES_KEY, "peak_year")
        .agg(
            F.max("year").alias("end_year"),
            (count("*") - 1).cast("int").alias("falls"),
            (F.max("value") - F.min("value")).alias("loss"),
        )
        .filter(col("falls") >= min_declines)
    )
