"""Two-way fixed effects regression of life expectancy on drug deaths, controlling for country and year.

The model is fitted by least squares. Country effects are removed by demeaning within each country,
so only the year effects are solved for, using one small matrix per drug.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, ln, sqrt, when

from vitalake.operators.lookup import lookup
from vitalake.schemas import COUNTRY_YEAR, DEATH_COLUMNS, FIRST_YEAR, LAST_YEAR
from vitalake.scratch import materialise
from vitalake.sources.literals import literal_table

# Minimum residual sum of squares of log deaths for the effect to be identifiable.
_MIN_VARIATION = 1e-6


def estimate_death_effects(
    overdoses: DataFrame, life_expectancy: DataFrame
) -> DataFrame:
    """Return each drug's ``observations`` and ``countries`` counts, the ``effect`` of log deaths and its ``std_error``.

    Deaths are the mean of a country-year's positive values. Standard errors are clustered by country.
    """
    spark = overdoses.sparkSession
    panel = materialise(
        overdoses.withColumnRenamed("country_code", "country")
        .unpivot(COUNTRY_YEAR, DEATH_COLUMNS, "drug", "deaths")
        .filter("deaths > 0")
        .groupBy("drug", *COUNTRY_YEAR)
        .agg(ln(avg("deaths")).alias("x"))
        .join(life_expectancy.withColumnRenamed("life_expectancy", "y"), COUNTRY_YEAR)
    )
    year_effects = literal_table(
        spark,
        _solve_year_effects(panel),
        "drug string, year int, x_trend double, y_trend double",
    )
    residuals = panel.join(broadcast(year_effects), ["drug", "year"]).withColumns(
        {name: _demean_by_country(col(name) - col(f"{name}_trend")) for name in "xy"}
    )
    x, y = col("x"), col("y")
    aggregates = (
        count("*").alias("years"),
        F.sum(x * x).alias("xx"),
        F.sum(x * y).alias("xy"),
    )
    country_stats = materialise(residuals.groupBy("drug", "country").agg(*aggregates))

    variation = when(F.sum("xx") >= _MIN_VARIATION, F.sum("xx"))
    effects = country_stats.groupBy("drug").agg(
        (F.sum("xy") / variation).alias("effect")
    )
    estimates = (
        lookup(country_stats, broadcast(effects), ["drug"])
        .groupBy("drug")
        .agg(
            F.sum("years").alias("observations"),
            count("*").alias("countries"),
            F.max("effect").alias("effect"),
            (
                sqrt(F.sum((col("xy") - col("effect") * col("xx")) ** 2)) / variation
            ).alias("std_error"),
        )
    )
    drugs = literal_table(spark, zip(DEATH_COLUMNS), "drug string")
    return drugs.join(estimates, "drug", "left").fillna(
        0, ["observations", "countries"]
    )


def _demean_by_country(value: Column) -> Column:
    """Subtract the mean per drug and country. Each window partition has at most one row per covered year."""
    return value - avg(value).over(Window.partitionBy("drug", "country"))


def _solve_year_effects(panel: DataFrame) -> Iterator[tuple]:
    """Yield the ``x`` and ``y`` fixed effects per drug and year. A year's sums form one row of the normal equations."""
    years = range(FIRST_YEAR, LAST_YEAR + 1)
    columns = [
        col("x"),
        col("y"),
        *((col("year") == year).cast("double") for year in years),
    ]
    demeaned = panel.select(
        "drug", "year", array(*map(_demean_by_country, columns)).alias("values")
    )
    sums = array(*(F.sum(col("values")[index]) for index in range(len(columns))))
    for drug, rows in groupby(
        sorted(demeaned.groupBy("drug", "year").agg(sums).collect()),
        lambda row: row.drug,
    ):
        _, observed_years, equations = map(np.array, zip(*rows, strict=True))
        solution = np.linalg.lstsq(
            equations[:, 2 + observed_years - FIRST_YEAR], equations[:, :2], rcond=1e-11
        )[0]
        yield from (
            (drug, year, *effects)
            for year, effects in zip(
                observed_years.tolist(), solution.tolist(), strict=True
            )
        )
