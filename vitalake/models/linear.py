"""Least-squares models of life expectancy on the gold table.

Spark aggregates the labelled rows into their moments in one scan. Fitting any feature subset, penalty
or year range then only requires solving a small linear system, and only scoring reads the rows again.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, expr, greatest, lit, sqrt

from vitalake.operators.moments import Moments, moments_by
from vitalake.schemas import (
    COUNTRY_YEAR,
    DEATH_COLUMNS,
    GOLD_METRICS,
    LAST_TRAINING_YEAR,
)
from vitalake.sources.literals import literal_table

LABEL = "life_expectancy"
FEATURES = [name for name in GOLD_METRICS + DEATH_COLUMNS if name != LABEL]

# Relative and absolute (rounding noise) tolerances for treating an error as tied with the minimum.
_TIE_TOLERANCE = 1e-9
_NOISE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Ridge:
    """A ridge regression on standardised ``FEATURES``. A constant feature has standard deviation 0 and weight 0."""

    intercept: float
    mean: np.ndarray
    deviation: np.ndarray
    weight: np.ndarray

    @classmethod
    def fit(cls, moments: Moments, penalty: float) -> "Ridge":
        """Minimise the mean squared error plus ``penalty`` times the sum of squared weights."""
        correlation = moments.correlation
        stddev = moments.deviation
        penalised = correlation[:-1, :-1] + penalty * np.eye(len(FEATURES))
        weights = np.linalg.solve(penalised, correlation[:-1, -1] * stddev[-1])
        return cls(float(moments.mean[-1]), moments.mean[:-1], stddev[:-1], weights)

    @property
    def slope(self) -> np.ndarray:
        """The coefficients in each feature's original units."""
        return np.divide(
            self.weight,
            self.deviation,
            out=np.zeros_like(self.weight),
            where=self.deviation > 0,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to Parquet, one row per non-constant feature."""
        terms = zip(FEATURES, self.mean, self.deviation, self.weight, strict=True)
        table = literal_table(
            spark, terms, "feature string, mean double, deviation double, weight double"
        )
        table.filter("deviation > 0").withColumn(
            "intercept", lit(self.intercept)
        ).write.parquet(path)


def predict_later_years(
    gold: DataFrame,
    model_path: str,
    penalty: float = 0.01,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Fit and save a ridge model on the training years, and return a ``prediction`` for every later row."""
    training_moments = _compute_moments(gold.filter(col("year") <= last_training_year))
    scoring_rows = gold.filter(col("year") > last_training_year)
    if training_moments is None:
        return scoring_rows.select(
            *COUNTRY_YEAR, LABEL, lit(0.0).alias("prediction")
        ).filter(lit(False))
    model = Ridge.fit(training_moments, penalty)
    model.save(gold.sparkSession, model_path)
    model_columns = {
        "intercept": lit(model.intercept),
        "mean": lit(model.mean),
        "slope": lit(model.slope),
    }
    return scoring_rows.withColumns(model_columns).select(
        *COUNTRY_YEAR, LABEL, _prediction().alias("prediction")
    )


def backtest(
    gold: DataFrame,
    test_years: Sequence[int] = range(2012, 2017),
    penalty_exponents: Sequence[int] = range(-3, 1),
) -> DataFrame:
    """Return the RMSE per test year and penalty (``10 ** exponent``) of a ridge model fitted on all prior years."""
    fold = greatest("year", lit(min(test_years) - 1))
    moments_by_year = moments_by(
        _filter_labelled(gold).filter(col("year") < max(test_years)),
        [*FEATURES, LABEL],
        fold,
    )
    models = []
    for test_year in test_years:
        if prior_moments := [
            moments for year, moments in moments_by_year.items() if year < test_year
        ]:
            training_moments = reduce(add, prior_moments)
            for exponent in penalty_exponents:
                model = Ridge.fit(training_moments, 10.0**exponent)
                models.append(
                    (
                        test_year,
                        exponent,
                        training_moments.count,
                        model.intercept,
                        model.mean,
                        model.slope,
                    )
                )
    model_table = literal_table(
        gold.sparkSession,
        models,
        "year int, penalty_exponent int, train_rows bigint, intercept double, mean array<double>, slope array<double>",
    )
    return (
        _filter_labelled(gold)
        .filter(col("year").isin(*test_years))
        .join(broadcast(model_table), "year")
        .groupBy(col("year").alias("test_year"), "penalty_exponent", "train_rows")
        .agg(
            count("*").alias("test_rows"),
            sqrt(avg((_prediction() - col(LABEL)) ** 2)).alias("rmse"),
        )
    )


def select_features_forward(
    gold: DataFrame, steps: int = 5, min_rows: int = 20
) -> DataFrame:
    """Greedily add the feature that most improves the least-squares fit at each step. Break ties alphabetically."""
    moments = _compute_moments(gold)
    selected: list[int] = []
    results = []
    if moments and moments.count >= min_rows and moments.deviation[-1] > 0:
        for step in range(1, steps + 1):
            candidates = (
                index for index in range(len(FEATURES)) if index not in selected
            )
            errors = {
                index: _unexplained_variance_ratio(
                    moments.correlation, [*selected, index]
                )
                for index in candidates
            }
            tie_threshold = (
                min(errors.values()) * (1 + _TIE_TOLERANCE) + _NOISE_TOLERANCE
            )
            best = min(
                (index for index, error in errors.items() if error <= tie_threshold),
                key=FEATURES.__getitem__,
            )
            selected.append(best)
            results.append(
                (
                    step,
                    FEATURES[best],
                    max(
                        [1 - errors[best], *(r_squared for _, _, r_squared in results)]
                    ),
                )
            )
    return literal_table(
        gold.sparkSession, results, "step int, feature string, r_squared double"
    )


def _unexplained_variance_ratio(
    correlation: np.ndarray, feature_indices: list[int]
) -> float:
    """Return the fraction of label variance left unexplained by the given features, which may be collinear."""
    label_correlation = correlation[feature_indices, -1]
    weights = np.linalg.lstsq(
        correlation[np.ix_(feature_indices, feature_indices)],
        label_correlation,
        rcond=1e-13,
    )[0]
    return max(float(1 - label_correlation @ weights), 0.0)


def _filter_labelled(gold: DataFrame) -> DataFrame:
    return gold.filter(col(LABEL) != 0)


def _compute_moments(gold: DataFrame) -> Moments | None:
    return moments_by(_filter_labelled(gold), [*FEATURES, LABEL], lit(0)).get(0)


def _prediction() -> Column:
    """Build the prediction expression from a row's features and its ``intercept``, ``mean`` and ``slope`` columns."""
    terms = (
        f"slope[{index}] * ({name} - mean[{index}])"
        for index, name in enumerate(FEATURES)
    )
    return expr(" + ".join(["intercept", *terms]))
