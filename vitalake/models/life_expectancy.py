"""Training, scoring and feature attribution for a life expectancy model on silver indicators and overdose deaths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from vitalake.analytics.cells import cells, unpivot_deaths, life_expectancy
from vitalake.analytics.series import find_declines
from vitalake.models.additive import AdditiveModel
from vitalake.schemas import (
    COUNTRY_YEAR,
    DEATH_COLUMNS,
    LAST_TRAINING_YEAR,
    LIFE_EXPECTANCY,
)
from vitalake.scratch import materialise

_RIDGE_PENALTY = 30


def features(indicators: DataFrame, overdoses: DataFrame) -> DataFrame:
    """Return the features in long format: overdose deaths and every indicator except life expectancy."""
    return cells(indicators.filter(col("indicator") != LIFE_EXPECTANCY)).union(
        unpivot_deaths(overdoses)
    )


def train(
    indicators: DataFrame, overdoses: DataFrame, last_year: int = LAST_TRAINING_YEAR
) -> AdditiveModel:
    """Fit the model on the years up to ``last_year``."""
    indicators, overdoses = (
        df.filter(col("year") <= last_year) for df in (indicators, overdoses)
    )
    examples = life_expectancy(indicators).withColumnRenamed("life_expectancy", "label")
    return AdditiveModel.fit(features(indicators, overdoses), examples, _RIDGE_PENALTY)


def score(
    model: AdditiveModel,
    indicators: DataFrame,
    overdoses: DataFrame,
    after_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Return the actual and predicted life expectancy for each country-year after ``after_year``."""
    indicators, overdoses = (
        df.filter(col("year") > after_year) for df in (indicators, overdoses)
    )
    return model.predict(life_expectancy(indicators), features(indicators, overdoses))


def explain(
    model: AdditiveModel, indicators: DataFrame, overdoses: DataFrame
) -> DataFrame:
    """Return one row per feature, most important first. Attributions are in years of life, and 0 if unseen in training.

    - ``effect``: the change in the prediction per unit increase in the feature's robust z-score.
    - ``importance``: its mean absolute contribution over all country-years with a life expectancy.
      ``country_years`` counts how many of those have the feature.
    - ``importance_in_declines``: the same metric, restricted to periods of consecutive decline in life expectancy.
    - ``change_in_declines``: the mean change in its contribution over a decline. The model attributes declines to
      the features with the most negative values. Only declines with the feature at both endpoints contribute.
    """
    target_cells = cells(indicators.filter(col("indicator") == LIFE_EXPECTANCY))
    year_in_decline = explode(sequence("peak_year", "end_year")).alias("year")
    decline_years = find_declines(target_cells).select(
        "country", year_in_decline, "peak_year", "end_year"
    )
    examples = materialise(
        target_cells.select(*COUNTRY_YEAR).join(decline_years, COUNTRY_YEAR, "left")
    )
    at_peak, at_end = (
        col("year") == col(endpoint) for endpoint in ("peak_year", "end_year")
    )
    num_examples, num_decline_years, num_declines = examples.agg(
        F.count("*"), F.count("peak_year"), count_if(at_peak)
    ).first()

    contribution = col("contribution")
    by_decline = (
        model.contributions(features(indicators, overdoses))
        .join(examples, COUNTRY_YEAR)
        .groupBy(
            "indicator", when(col("peak_year").isNotNull(), col("country")), "peak_year"
        )
        .agg(
            F.count("*").alias("years"),
            F.sum(F.abs(contribution)).alias("size"),
            (
                F.sum(when(at_end, contribution)) - F.sum(when(at_peak, contribution))
            ).alias("change"),
        )
    )

    def mean(value: Column, count: int) -> Column:
        return try_divide(coalesce(F.sum(value), lit(0.0)), lit(count))

    summary = by_decline.groupBy("indicator").agg(
        F.sum("years").alias("country_years"),
        mean(col("size"), num_examples).alias("importance"),
        mean(when(col("peak_year").isNotNull(), col("size")), num_decline_years).alias(
            "importance_in_declines"
        ),
        mean(col("change"), num_declines).alias("change_in_declines"),
    )
    return (
        features(indicators, overdoses)
        .select("indicator")
        .distinct()
        .join(summary, "indicator", "left")
        .join(model.terms, "indicator", "full")
        .fillna(
            0,
            [
                "weight",
                "country_years",
                "importance",
                *(summary.columns[-2:] if num_declines else []),
            ],
        )
        .select(
            col("indicator").alias("feature"),
            when(col("indicator").isin(DEATH_COLUMNS), "deaths")
            .otherwise("indicator")
            .alias("kind"),
            col("weight").alias("effect"),
            *summary.columns[1:],
        )
        .orderBy(desc("importance"), "feature")
    )
