"""Pearson correlation of every pair of sparse variables, using pairwise-complete observations.

A self-join would emit a row for every variable pair in every observation. Instead, observations are hash-partitioned
into shards of bounded size, and matrix products compute each shard's moments for all pairs at once. Only these
moments are shuffled per pair. Large variable sets are split into blocks so that each matrix fits in task memory.

Moments are centred on each pair's own means and merged with the algorithm of Chan, Golub and LeVeque (1979). This
avoids precision loss from large offsets or outliers and requires only one pass over the cells.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from vitalake.functions.statistics import clip, has_multiple_values
from vitalake.operators.lookup import lookup
from vitalake.scratch import materialise
from vitalake.shipping import ship_library

_OBSERVATIONS_PER_MATMUL = 2048

# Below this ratio of centred to raw sum of squares, catastrophic cancellation makes the variance unreliable.
_MIN_VARIANCE_RATIO = 1e-5

_MOMENT_COLUMNS = [
    "pair_count",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
]


def correlate_pairs(
    cells_df: DataFrame,
    variable_col: str,
    observation_cols: Sequence[str],
    min_pairs: int,
    *,
    cells_per_shard: int = 1_000_000,
    variables_per_block: int = 1024,
) -> DataFrame:
    """Return pair_count and correlation for variables ``a`` < ``b`` with at least ``min_pairs`` shared observations.

    ``cells_df`` must have one non-null ``value`` per variable (a string) and observation, and is read more than once.
    The correlation is null if either variable is constant over the shared observations.
    """
    cells_df = cells_df.select(
        col(variable_col).alias("variable"), *observation_cols, "value"
    )
    counts_df = cells_df.groupBy("variable").agg(F.count("*").alias("cells"))
    variables_df = materialise(counts_df.where(col("cells") >= min_pairs))
    variable_count, cell_count = variables_df.agg(
        F.count("*"), coalesce(F.sum("cells"), lit(1))
    ).first()
    num_blocks = max(1, ceil(variable_count / variables_per_block))
    full_shards = cell_count / cells_per_shard
    # Shrink shards to as little as a tenth of the target size to avoid idle cores.
    num_shards = max(
        ceil(full_shards),
        min(
            ceil(10 * full_shards),
            cells_df.sparkSession.sparkContext.defaultParallelism,
        ),
    )

    moments_df = _compute_shard_moments(
        lookup(cells_df, variables_df, ["variable"], "semi"),
        list(observation_cols),
        num_shards,
        num_blocks,
    )
    return _merge_shard_moments(moments_df).where(col("pair_count") >= min_pairs)


def _compute_shard_moments(
    cells_df: DataFrame, observation_cols: list[str], num_shards: int, num_blocks: int
) -> DataFrame:
    """Compute ``_MOMENT_COLUMNS`` per variable pair and shard. Each tile covers the pairs between two blocks."""
    block_id = pmod(xxhash64("variable"), lit(num_blocks))
    tile_id = least(block_id, "other_block") * num_blocks + greatest(
        block_id, "other_block"
    )
    shard_id = pmod(xxhash64(*observation_cols), lit(num_shards))
    tiled_df = cells_df.withColumn(
        "other_block", explode(sequence(lit(0), lit(num_blocks - 1)))
    ).select(
        *cells_df.columns,
        block_id.cast("int").alias("block"),
        (tile_id * num_shards + shard_id).cast("int").alias("task"),
    )

    def compute_tile_moments(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        col_idx, names = pd.factorize(pdf["variable"], sort=True)
        observation_ids = pdf.groupby(observation_cols, sort=False).ngroup().to_numpy()
        chunk_ids, row_idx = np.divmod(observation_ids, _OBSERVATIONS_PER_MATMUL)
        values = pdf["value"].to_numpy()
        medians = pdf["value"].groupby(col_idx).median().to_numpy()
        counts, means, sum_squares, cross_products = np.zeros(
            (4, len(names), len(names))
        )
        for chunk_id in range(chunk_ids.max() + 1):
            cell_idx = np.flatnonzero(chunk_ids == chunk_id)
            observed_mask, matrix = np.zeros(
                (2, row_idx[cell_idx].max() + 1, len(names))
            )
            observed_mask[row_idx[cell_idx], col_idx[cell_idx]] = 1
            matrix[row_idx[cell_idx], col_idx[cell_idx]] = values[cell_idx]
            chunk_counts, chunk_means, chunk_sum_squares, chunk_cross_products = (
                _compute_pairwise_moments(matrix, observed_mask, medians)
            )
            weight = chunk_counts / np.maximum(counts + chunk_counts, 1)
            delta = chunk_means - means
            sum_squares += chunk_sum_squares + delta**2 * counts * weight
            cross_products += chunk_cross_products + delta * delta.T * counts * weight
            means += delta * weight
            counts += chunk_counts

        variable_blocks = np.zeros(len(names), dtype=int)
        variable_blocks[col_idx] = pdf["block"]
        pair_tiles = np.minimum.outer(
            variable_blocks, variable_blocks
        ) * num_blocks + np.maximum.outer(variable_blocks, variable_blocks)
        a, b = np.nonzero(np.triu(counts, 1) * (pair_tiles == key[0] // num_shards))
        moments = (
            counts[a, b],
            means[a, b],
            means[b, a],
            sum_squares[a, b],
            sum_squares[b, a],
            cross_products[a, b],
        )
        return pd.DataFrame(
            {
                "a": names[a],
                "b": names[b],
                **dict(zip(_MOMENT_COLUMNS, moments, strict=True)),
            }
        )

    schema = "a string, b string, " + ", ".join(
        f"{name} double" for name in _MOMENT_COLUMNS
    )
    ship_library(cells_df.sparkSession)
    # Use one partition per shard and tile, because the groups are small but CPU-intensive.
    return (
        tiled_df.repartitionById(num_shards * num_blocks**2, "task")
        .groupBy("task")
        .applyInPandas(compute_tile_moments, schema)
    )


def _compute_pairwise_moments(
    matrix: np.ndarray, observed_mask: np.ndarray, shifts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return counts, means, centred sums of squares and cross-products. Entry [a, b] describes a over rows with b."""
    shifted = (matrix - shifts) * observed_mask
    counts = observed_mask.T @ observed_mask
    sums = shifted.T @ observed_mask
    raw_sum_squares = (shifted**2).T @ observed_mask
    offsets = sums / np.maximum(counts, 1)
    means = shifts[:, None] + offsets
    sum_squares = raw_sum_squares - sums * offsets
    cross_products = shifted.T @ shifted - sums * offsets.T

    # Pairs whose shared values are far from the shifts lose precision. Recompute them, shifting by a shared row.
    is_unstable = sum_squares < _MIN_VARIANCE_RATIO * raw_sum_squares
    is_unstable = np.triu(is_unstable | is_unstable.T, 1)
    for a in np.flatnonzero(is_unstable.any(axis=1)):
        row_idx = np.flatnonzero(observed_mask[:, a])[:, None]
        b = np.flatnonzero(is_unstable[a])
        shared_mask = observed_mask[row_idx, b]
        first_shared_idx = row_idx[shared_mask.argmax(axis=0), 0]
        centred = []
        for i, j in ((a, b), (b, a)):
            deltas = (matrix[row_idx, i] - matrix[first_shared_idx, i]) * shared_mask
            offset = deltas.sum(axis=0) / counts[a, b]
            centred.append((deltas - offset) * shared_mask)
            means[i, j], sum_squares[i, j] = matrix[first_shared_idx, i] + offset, (
                centred[-1] ** 2
            ).sum(axis=0)
        cross_products[a, b] = (centred[0] * centred[1]).sum(axis=0)
    return counts, means, sum_squares, cross_products


def _merge_shard_moments(moments_df: DataFrame) -> DataFrame:
    """Merge per-shard moments into each pair's count and correlation, accounting for between-shard variance."""
    pair_window = Window.partitionBy("a", "b")
    count = col("pair_count")
    mean_deltas = {
        f"gap_{side}": col(f"mean_{side}")
        - F.sum(count * col(f"mean_{side}")).over(pair_window)
        / F.sum(count).over(pair_window)
        for side in "ab"
    }

    def root_sum_squares(side: str) -> Column:
        ss_within = F.sum(f"squares_{side}")
        ss_between = F.sum(count * col(f"gap_{side}") ** 2)
        return sqrt(
            ss_within
            + when(has_multiple_values(col(f"mean_{side}")), ss_between).otherwise(0.0)
        )

    cross_products = F.sum(col("products") + count * col("gap_a") * col("gap_b"))
    correlation = clip(
        try_divide(cross_products, root_sum_squares("a") * root_sum_squares("b")), 1.0
    )
    aggregates = F.sum(count).cast("long").alias("pair_count"), correlation.alias(
        "correlation"
    )
    return moments_df.withColumns(mean_deltas).groupBy("a", "b").agg(*aggregates)
