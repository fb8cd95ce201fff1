"""Ridge regression on all indicators, robust to the missing values and outliers in silver.

A cell is one indicator's value for a country and year. Each indicator is standardised: log-scaled if inherently
positive, then centred on its median and divided by a robust spread. Missing cells are treated as the median and
contribute nothing, and outliers are clipped. A prediction is the intercept plus one contribution per cell, so scoring
is a join and a sum over the available cells, and the contributions decompose the prediction exactly.
"""

import json
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    from_json,
    greatest,
    hypot,
    lit,
    ln,
    percentile,
    rint,
    signum,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from vitalake import filesystem
from vitalake.functions.statistics import clip
from vitalake.operators.lookup import lookup
from vitalake.schemas import COUNTRY_YEAR, INDICATOR_KEY
from vitalake.session import cached
from vitalake.sources.literals import literal_table

# Default outlier threshold. A larger absolute robust z-score may indicate a data error, such as a wrong unit.
MAX_Z_SCORE = 5.0

# The weights are held and broadcast as one vector; more features than this is an error.
MAX_FEATURES = 100_000

_SCALE_SCHEMA = "indicator string, unit double, centre double, spread double"


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: an intercept, ``terms`` with each feature's indicator, scale and weight, and a z-score limit."""

    intercept: float
    terms: DataFrame
    max_spreads: float = MAX_Z_SCORE

    @classmethod
    def fit(
        cls,
        cells: DataFrame,
        examples: DataFrame,
        penalty: float,
        max_spreads: float = MAX_Z_SCORE,
    ) -> "AdditiveModel":
        """Fit the model to ``examples`` (country, year, label), using all cells of the same country-years as features.

        The ridge ``penalty`` is expressed in rows: a weight supported by that many rows is halved, which prevents
        overfitting to rare indicators. Beyond a z-score of ``max_spreads``, cells are clipped and labels down-weighted.
        """
        spark = cells.sparkSession
        with cached(examples), cached(
            cells.join(examples, COUNTRY_YEAR, "left_semi")
        ) as training_cells:
            label_stats = _approx_central_quantiles(
                examples.select(col("label").alias("value"))
            ).first()
            scales = sorted(_fit_scales(training_cells).take(MAX_FEATURES + 1))
            if len(scales) > MAX_FEATURES:
                raise ValueError(f"cannot fit more than {MAX_FEATURES} indicators")
            intercept, weights = 0.0, []
            if label_stats["count"]:
                indexed_scales = ((*scale, index) for index, scale in enumerate(scales))
                z_scores = _standardise_values(
                    training_cells,
                    literal_table(
                        spark, indexed_scales, f"{_SCALE_SCHEMA}, position int"
                    ),
                    max_spreads,
                )
                weighted_examples = examples.withColumn(
                    "trust", _sample_weight(label_stats, max_spreads)
                )
                regression = LinearRegression(
                    regParam=penalty / label_stats["count"],
                    standardization=False,
                    weightCol="trust",
                )
                with cached(
                    _assemble_features(weighted_examples, z_scores, max(len(scales), 1))
                ) as training_data:
                    model = regression.fit(training_data)
                intercept, weights = model.intercept, model.coefficients.toArray()
        terms = (
            (*scale, weight) for scale, weight in zip(scales, weights, strict=False)
        )
        return cls(
            intercept,
            literal_table(spark, terms, f"{_SCALE_SCHEMA}, weight double"),
            max_spreads,
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.terms.write.parquet(f"{path}/terms")
        params = {"intercept": self.intercept, "max_spreads": self.max_spreads}
        filesystem.write_text(
            self.terms.sparkSession, f"{path}/model.json", json.dumps(params)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        params = json.loads(filesystem.read_text(spark, f"{path}/model.json"))
        return cls(terms=spark.read.parquet(f"{path}/terms"), **params)

    def contributions(self, cells: DataFrame) -> DataFrame:
        """Return each cell's contribution to its country-year prediction, skipping indicators unseen in training."""
        contribution = col("weight") * col("score")
        return _standardise_values(cells, self.terms, self.max_spreads).select(
            *INDICATOR_KEY, contribution.alias("contribution")
        )

    def predict(self, country_years: DataFrame, cells: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to distinct country-years. Those without any cells get the intercept."""
        totals = (
            self.contributions(cells)
            .groupBy(*COUNTRY_YEAR)
            .agg(F.sum("contribution").alias("prediction"))
        )
        prediction = self.intercept + coalesce("prediction", lit(0.0))
        return country_years.join(totals, COUNTRY_YEAR, "left").withColumn(
            "prediction", prediction
        )


def _approx_central_quantiles(df: DataFrame, *group_keys: str) -> DataFrame:
    """Return each group's count and quantiles (low, median, high), one standard deviation apart for normal data.

    Values are first counted in fine logarithmic bins. This bounds a group's size as ``percentile_approx``
    does, but is independent of row order, so training is deterministic.
    """
    value = col("value")
    binned_value = coalesce(
        signum(value) * exp(rint(ln(F.abs(value)) * 500) / 500), lit(0.0)
    )
    quantiles = percentile("value", [0.16, 0.5, 0.84], col("count"))
    quantile_columns = (
        quantiles[index].alias(name)
        for index, name in enumerate(["low", "median", "high"])
    )
    histogram = df.groupBy(*group_keys, binned_value.alias("value")).count()
    return histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("count"), *quantile_columns
    )


def _sample_weight(label_stats: Row, max_spreads: float) -> Column:
    """Return a weight of 1 within the outlier limit, decaying beyond it with the squared distance from the median.

    At full weight, a single label in the wrong unit would ruin a least-squares fit.
    """
    if label_stats.low == label_stats.high:
        return lit(1.0)
    limit = max_spreads * (label_stats.high - label_stats.low) / 2
    return (limit / greatest(F.abs(col("label") - label_stats.median), lit(limit))) ** 2


def _fit_scales(cells: DataFrame) -> DataFrame:
    """Fit per-indicator scaling. ``asinh(value / unit)`` is logarithmic far above the unit and linear below it.

    Small samples, often from a single country, underestimate the spread, so it is inflated more at lower counts.
    This also keeps the spread positive when an indicator's central quantiles are equal.
    """
    low = col("low")
    median = col("median")
    high = col("high")
    unit = (
        when(low > 0, median / 100)
        .when(low < high, 3 * (high - low))
        .when(low < 0, -low)
        .otherwise(1.0)
    )
    spread = hypot(
        (_asinh_transform(high) - _asinh_transform(low)) / 2, 1 / sqrt("count")
    )
    quantiles = _approx_central_quantiles(cells, "indicator").withColumn("unit", unit)
    return quantiles.select("indicator", "unit", _asinh_transform(median), spread)


def _asinh_transform(value: Column) -> Column:
    return asinh(value / col("unit"))


def _standardise_values(
    cells: DataFrame, scales: DataFrame, max_spreads: float
) -> DataFrame:
    """Add a ``score`` column with each cell's robust z-score within its indicator, clipped at ``max_spreads``."""
    z_score = (_asinh_transform(col("value")) - col("centre")) / col("spread")
    return lookup(cells, broadcast(scales), ["indicator"], "inner").withColumn(
        "score", clip(z_score, max_spreads)
    )


def _assemble_features(
    examples: DataFrame, z_scores: DataFrame, num_features: int
) -> DataFrame:
    """Return each example's label, sample weight (``trust``) and sparse ``features`` vector, plus one dummy row.

    The dummy row has every feature set and a near-zero weight. It prevents constant features, which would make Spark
    fall back from its exact solver to an approximate one.
    Spark has no function that builds a sparse vector, so vectors are parsed from JSON to avoid a Python UDF.
    """
    entries = z_scores.groupBy(*COUNTRY_YEAR).agg(
        sort_array(collect_list(struct("position", "score"))).alias("entries")
    )
    all_features_sql = f"transform(sequence(0, {num_features - 1}), n -> named_struct('position', n, 'score', 1D))"
    dummy_row = examples.sparkSession.sql(
        f"SELECT 0D AS label, 1E-9 AS trust, {all_features_sql} AS entries"
    )
    training_rows = (
        examples.join(entries, COUNTRY_YEAR, "left")
        .select(dummy_row.columns)
        .union(dummy_row)
    )
    vector = struct(
        lit(0).alias("type"),
        lit(num_features).alias("size"),
        coalesce("entries.position", array()).alias("indices"),
        coalesce("entries.score", array()).alias("values"),
    )
    decoded = from_json(
        to_json(struct(vector.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    return training_rows.select("label", "trust", decoded["features"].alias("features"))
