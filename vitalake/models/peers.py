"""Peer groups of countries with similar health and economic profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    sqrt,
    stddev_pop,
)

from vitalake.functions.statistics import nonzero_mean
from vitalake.schemas import GOLD_METRICS
from vitalake.scratch import materialise
from vitalake.session import cached, run_in_parallel
from vitalake.sources.literals import literal_table

# Means of equal values can differ by rounding error. Treat a stddev this small relative to the mean as zero.
_ROUNDING_TOLERANCE = 1e-13


def build_country_profiles(gold: DataFrame) -> DataFrame:
    """Return the standardised mean non-zero value of each gold metric per country. Missing or constant metrics are 0."""
    country_means = materialise(
        gold.filter(col("country").isNotNull())
        .groupBy("country")
        .agg(*(nonzero_mean(col(name)).alias(name) for name in GOLD_METRICS))
    )
    scales = country_means.agg(
        *(array(avg(name), stddev_pop(name)).alias(name) for name in GOLD_METRICS)
    ).first()

    def standardise(name: str) -> Column:
        mean, stddev = scales[name]
        if mean is None or stddev <= _ROUNDING_TOLERANCE * abs(mean):
            return lit(0.0)
        return coalesce((col(name) - mean) / stddev, lit(0.0))

    return country_means.withColumns({name: standardise(name) for name in GOLD_METRICS})


def cluster(gold: DataFrame, max_clusters: int = 5, num_runs: int = 8) -> DataFrame:
    """Return each country's zero-based ``cluster`` and its Euclidean ``distance`` to the cluster centroid.

    The cluster count is capped at the number of distinct profiles. k-means only finds a local optimum, so it runs
    with several seeds and the lowest-cost model is used.
    """
    profiles = build_country_profiles(gold).withColumn(
        "features", array_to_vector(array(*GOLD_METRICS))
    )
    k = len(profiles.select(*GOLD_METRICS).distinct().take(max_clusters))
    if k < 2:
        return profiles.select(
            "country", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, initSteps=k, maxIter=50, tol=0.005).fit(profiles)

    with cached(profiles):
        models = run_in_parallel(
            gold.sparkSession, *(partial(fit_kmeans, seed) for seed in range(num_runs))
        )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        profiles
    )

    centroid_rows = sorted(
        assignments.groupBy("prediction").agg(array(*map(avg, GOLD_METRICS))).collect()
    )
    centroids = literal_table(
        gold.sparkSession,
        ((cluster_id, *row) for cluster_id, row in enumerate(centroid_rows)),
        "cluster int, prediction int, centre array<double>",
    )
    squared_distance = sum(
        (col(name) - col("centre")[index]) ** 2
        for index, name in enumerate(GOLD_METRICS)
    )
    distance = sqrt(squared_distance).alias("distance")
    return assignments.join(broadcast(centroids), "prediction").select(
        "country", "cluster", distance
    )
