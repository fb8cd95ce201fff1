"""Single-scan column means and covariances: the sufficient statistics for a least-squares fit."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, posexplode


@dataclass(frozen=True)
class Moments:
    """Summary statistics whose size depends only on the column count. Use ``+`` to merge those of disjoint row sets."""

    count: int
    mean: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    covariance: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        self_weight = self.count / count
        other_weight = other.count / count
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + other_weight * delta,
            np.minimum(self.least, other.least),
            np.maximum(self.greatest, other.greatest),
            self_weight * self.covariance
            + other_weight * other.covariance
            + self_weight * other_weight * np.outer(delta, delta),
        )

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for constant columns."""
        return np.where(
            self.least < self.greatest, np.sqrt(np.diag(self.covariance)), 0.0
        )

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, with zeros in the rows and columns of constant columns."""
        scale = np.outer(self.deviation, self.deviation)
        return np.divide(
            self.covariance, scale, out=np.zeros_like(scale), where=scale > 0
        )


def moments_by(
    df: DataFrame, columns: Sequence[str], fold: Column
) -> dict[int, Moments]:
    """Compute the moments of non-null columns for each value of ``fold``, a low-cardinality integer expression.

    Each covariance matrix row is aggregated as a separate group. One wide aggregate for the whole matrix would be
    too large for Spark's code generation.
    """
    value = col("_value")
    matrix_rows_df = (
        df.select(fold.alias("_fold"), *(col(name).cast("double") for name in columns))
        .select("*", posexplode(array(*columns)).alias("_position", "_value"))
        .groupBy("_fold", "_position")
        .agg(
            F.count("*"),
            avg(value),
            F.min(value),
            F.max(value),
            array(*(covar_pop(value, name) for name in columns)),
        )
    )
    moments_by_fold = {}
    for fold_id, fold_rows in groupby(
        sorted(matrix_rows_df.collect()), key=lambda row: row[0]
    ):
        _, _, counts, *stats = zip(*fold_rows, strict=True)
        moments_by_fold[fold_id] = Moments(counts[0], *map(np.array, stats))
    return moments_by_fold
