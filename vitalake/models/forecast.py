"""Forecasts for annual time series that grow or decline at a roughly constant rate.

A log-linear trend is fitted per country, with exponentially lower weights for older years. The decay factor
(``discount``) and the fraction of the slope to extrapolate (``damping``) are tuned across all countries
by rolling-origin backtesting.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    ln,
    percentile_approx,
    sequence,
    sqrt,
    when,
)

from vitalake.functions.statistics import safe_exp
from vitalake.schemas import LAST_TRAINING_YEAR

_DISCOUNTS = (0.5, 0.65, 0.8, 0.95)
_DAMPINGS = (0.5, 0.8, 1.0)
_BACKTEST_ORIGINS = 3

# Lower bound applied before taking the logarithm, which is undefined for non-positive values.
_EPSILON = 1e-30


def forecast(
    series: DataFrame,
    last_year: int = LAST_TRAINING_YEAR,
    horizon: int = 2,
    min_years: int = 5,
    max_ratio: float = 50.0,
) -> DataFrame:
    """Return ``actual`` and ``forecast`` values for the years after ``last_year``, for countries with enough history.

    ``series`` has one ``value`` per country and year. Training uses only the years up to ``last_year``, and
    drops values at least ``max_ratio`` times larger or smaller than their country's median as data errors.
    """
    country_window = Window.partitionBy("country")
    log_value = ln(greatest("value", lit(_EPSILON)))
    # The approximate median is an observed value, so at least one row per country passes this check.
    is_inlier = F.abs(
        log_value - percentile_approx(log_value, 0.5).over(country_window)
    ) < log(max_ratio)
    history = (
        series.filter(col("year") <= last_year)
        .withColumns(
            {
                "level": when(is_inlier, log_value),
                "years": count("*").over(country_window),
            }
        )
        .filter((col("years") >= min_years) & col("level").isNotNull())
        .select("country", "year", "level")
    )
    discount, damping = _tune_hyperparameters(history, last_year, horizon)
    forecasts = _extrapolate(history, [last_year], [discount], [damping], horizon)
    return forecasts.join(series, ["country", "year"], "left").select(
        "country",
        "year",
        col("value").alias("actual"),
        safe_exp(col("expected")).alias("forecast"),
    )


def _tune_hyperparameters(
    history: DataFrame, last_year: int, horizon: int
) -> tuple[float, float]:
    """Return the discount and damping with the lowest backtest error. Square-root loss limits the impact of spikes."""
    origins = [last_year - horizon - offset for offset in range(_BACKTEST_ORIGINS)]
    errors = (
        _extrapolate(history, origins, _DISCOUNTS, _DAMPINGS, horizon)
        .join(history, ["country", "year"])
        .groupBy("discount", "damping")
        .agg(avg(sqrt(F.abs(col("expected") - col("level")))).alias("error"))
    )
    best = errors.dropna().orderBy("error", "discount", "damping").first()
    return (best.discount, best.damping) if best else (max(_DISCOUNTS), max(_DAMPINGS))


def _extrapolate(
    history: DataFrame,
    origins: Sequence[int],
    discounts: Sequence[float],
    dampings: Sequence[float],
    horizon: int,
) -> DataFrame:
    """Forecast the ``expected`` log value after each origin from the history up to it, per discount and damping."""
    time = col("year") - col("origin")
    level = col("level")
    weight = F.pow("discount", -time)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = when(
        count("*") > 1,
        (weighted_mean(time * level) - weighted_mean(time) * weighted_mean(level))
        / (weighted_mean(time * time) - weighted_mean(time) ** 2),
    ).otherwise(0.0)
    trends = (
        history.withColumn("origin", explode(lit(list(origins))))
        .filter(time <= 0)
        .withColumn("discount", explode(lit(list(discounts))))
        .groupBy("country", "origin", "discount")
        .agg(
            F.max("year").alias("last_known"),
            (weighted_mean(level) + slope * (F.max(time) - weighted_mean(time))).alias(
                "last_level"
            ),
            slope.alias("slope"),
        )
    )
    expected = col("last_level") + col("damping") * col("slope") * (
        col("year") - col("last_known")
    )
    return (
        trends.withColumn("damping", explode(lit(list(dampings))))
        .withColumn(
            "year", explode(sequence(col("origin") + 1, col("origin") + horizon))
        )
        .select("country", "year", "discount", "damping", expected.alias("expected"))
    )
