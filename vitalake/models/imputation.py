"""Imputation of a positive indicator, such as doctor density, whose missing values appear as zero in gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ln, when

from vitalake.functions.statistics import safe_exp
from vitalake.models.additive import AdditiveModel
from vitalake.operators.ordering import rank_in_slices
from vitalake.schemas import COUNTRY_YEAR
from vitalake.scratch import materialise

# Regularise strongly: the model is applied to unseen countries, and a country's years are highly correlated.
_RIDGE_PENALTY = 200


def impute(cells: DataFrame, indicator: str, holdout_interval: int = 5) -> DataFrame:
    """Return the indicator's ``actual`` value and an ``estimate`` from the other indicators per observed country-year.

    By default, every fifth country in code order is ``held_out`` of training to validate the estimates.
    The target is log-transformed, so estimates are never negative.
    """
    cells = materialise(cells)
    is_target = col("indicator") == indicator
    ranked_countries = rank_in_slices(cells.select("country").distinct(), [], "country")
    country_years = materialise(
        cells.groupBy(*COUNTRY_YEAR)
        .agg(F.max(when(is_target, col("value"))).alias("actual"))
        .join(ranked_countries, "country")
        .select(
            *COUNTRY_YEAR,
            (col("rank") % holdout_interval == 0).alias("held_out"),
            "actual"
        )
    )
    training_rows = country_years.filter(~col("held_out") & (col("actual") > 0))
    examples = training_rows.select(*COUNTRY_YEAR, ln("actual").alias("label"))
    features = cells.filter(~is_target)
    predictions = AdditiveModel.fit(features, examples, _RIDGE_PENALTY).predict(
        country_years, features
    )
    return predictions.select(
        *country_years.columns, safe_exp(col("prediction")).alias("estimate")
    )
