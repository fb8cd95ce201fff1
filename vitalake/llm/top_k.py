"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Queries and candidates are hash-partitioned into blocks, and each task searches one candidate block for one query
block. It sorts the candidates along every dimension and scans those lists, scoring each candidate it encounters.
The values at the current depth give an upper bound on the score of any unseen candidate, so the search stops once
that bound falls below the k-th score. The per-block results are then merged.

Queries scan the lists in batches of a few hundred, so that one matrix product scores their candidates. Each query has
its own bound and terminates as soon as that bound allows.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from vitalake.shipping import ship_library

_HIT_COLUMNS = ["query_id", "query_hash", "vec_id", "score"]

# Maximum number of scores a task holds in memory at once. Determines the query batch size.
_MAX_SCORES_PER_BATCH = 1 << 22

# Sentinel below every real score, used for unfilled ranks and self-matches.
_NO_SCORE = np.iinfo(np.int64).min


def quantise(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector or a component is null or not finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` top candidates per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Other columns are ignored, as are rows where either is
    null. A query never matches its own id. Ties go to the smaller id. Duplicate queries are deduplicated, while a
    duplicate candidate takes one rank per row. Shorter vectors are zero-padded. An empty input gives no rows.
    Vectors large enough that a score could overflow 64 bits raise an error.

    Each block holds about ``block_values`` components, which bounds task memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(queries.sparkSession)
    query_df, query_blocks = _assign_blocks(queries, "query_block", block_values)
    candidate_df, candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_values
    )
    query_df = query_df.withColumn(
        "candidate_block", explode(sequence(lit(0), lit(candidate_blocks - 1)))
    )
    candidate_df = candidate_df.withColumn(
        "query_block", explode(sequence(lit(0), lit(query_blocks - 1)))
    )

    block_keys = ["query_block", "candidate_block"]
    hits = (
        query_df.groupBy(*block_keys)
        .cogroup(candidate_df.groupBy(*block_keys))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            ", ".join(f"{c} long" for c in _HIT_COLUMNS),
        )
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = hits.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _assign_blocks(
    df: DataFrame, block_col: str, block_values: int
) -> tuple[DataFrame, int]:
    """Return the distinct non-null rows with their ``copies`` count and block id, and the number of blocks."""
    valid_df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    num_blocks = ceil(
        (valid_df.agg(F.sum(size("vector") + 1)).first()[0] or 1) / block_values
    )
    distinct_df = valid_df.groupBy("vec_id", "vector").agg(count("*").alias("copies"))
    hashed_df = distinct_df.withColumn("hash", xxhash64("vec_id", "vector"))
    return (
        hashed_df.withColumn(block_col, pmod("hash", lit(num_blocks)).cast("int")),
        num_blocks,
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((0, len(_HIT_COLUMNS)), np.int64)]
    if queries.num_rows and candidates.num_rows:
        width = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (queries, candidates)
            ),
        )
        rows = np.repeat(
            np.arange(candidates.num_rows),
            np.minimum(candidates["copies"].to_numpy(), k),
        )
        index = SortedLists(
            candidates["vec_id"].to_numpy()[rows],
            _to_matrix(candidates["vector"], width)[rows],
        )
        ids = queries["vec_id"].to_numpy()
        hashes = queries["hash"].to_numpy()
        vectors = _to_matrix(queries["vector"], width)
        # Batch by sign pattern, since queries with the same signs scan the same ends of the lists.
        order = np.lexsort(np.sign(vectors).T)
        batch_size = max(_MAX_SCORES_PER_BATCH // len(rows), 1)
        for batch in np.split(order, range(batch_size, len(order), batch_size)):
            top, _ = index.search(vectors[batch], k, excluded_ids=ids[batch])
            hits.append(
                np.column_stack(
                    [
                        ids[batch][top.query],
                        hashes[batch][top.query],
                        top.vec_id,
                        top.score,
                    ]
                )
            )
    return pa.table(list(np.concatenate(hits).T), names=_HIT_COLUMNS)


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).fill_null(0).to_numpy()
    return matrix


class Hits(NamedTuple):
    """Scored (query, vector) pairs, with each query identified by its index in the batch."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def best_with(self, other: "Hits", k: int) -> "Hits":
        """Merge with ``other`` and keep the top ``k`` hits per query, sorted by query and then descending score."""
        query, vec_id, score = map(np.append, self, other)
        order = np.lexsort((vec_id, -score, query))
        order = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
        ]
        return Hits(query[order], vec_id[order], score[order])

    def kth_scores(self, num_queries: int, k: int) -> np.ndarray:
        """Return the minimum score needed to enter each query's top ``k``. Only valid on a result of ``best_with``."""
        counts = np.bincount(self.query, minlength=num_queries)
        return np.append(self.score, _NO_SCORE)[
            np.where(counts == k, np.cumsum(counts) - 1, -1)
        ]


class SortedLists:
    """A block of vectors with a sort index for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._ascending = np.argsort(vectors, axis=0)
        self._largest = np.abs(vectors.astype(float)).max(axis=0)

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray
    ) -> tuple[Hits, int]:
        """Return the top ``k`` vectors for each row of ``queries``, and the number of pairs scored."""
        dtype = self._exact_type(queries)
        top_hits = Hits(*np.empty((3, 0), np.int64))
        kth = np.full(len(queries), _NO_SCORE)
        active = np.arange(len(queries))
        seen = np.zeros(len(self._ids), bool)
        depth = num_scored = 0
        while len(active) and not seen.all():
            active_queries = queries[active]
            depth_range = slice(depth, depth := min(2 * depth + k, len(seen)))
            new = np.flatnonzero(self._met(active_queries, depth_range) & ~seen)
            scores = (
                active_queries.astype(dtype) @ self._vectors[new].astype(dtype).T
            ).astype(np.int64)
            scores[excluded_ids[active, None] == self._ids[new]] = _NO_SCORE
            seen[new], num_scored = True, num_scored + scores.size

            rows, columns = _find_top_k_candidates(scores, kth[active], k)
            top_hits = top_hits.best_with(
                Hits(active[rows], self._ids[new[columns]], scores[rows, columns]), k
            )
            kth = top_hits.kth_scores(len(queries), k)
            # An unseen vector that only equals the k-th score could still win the tie-break on id.
            active = active[self._bounds(active_queries, depth) >= kth[active]]
        return top_hits, num_scored

    def _exact_type(self, queries: np.ndarray) -> type:
        """Return float64, which multiplies much faster, if it represents every partial sum exactly; otherwise int64."""
        max_magnitude = (np.abs(queries.astype(float)) @ self._largest).max()
        if max_magnitude >= 2.0**63:
            raise OverflowError(
                "an inner product may not fit 64 bits; quantise with a smaller scale"
            )
        return np.float64 if max_magnitude < 2.0**52 else np.int64

    def _met(self, queries: np.ndarray, depth_range: slice) -> np.ndarray:
        """Return a mask of the vectors in ``depth_range``, scanning down for positive weights and up for negative ones.

        The final range marks every vector, because an all-zero query scans no list.
        """
        visited = np.full(len(self._ids), depth_range.stop == len(self._ids))
        visited[self._ascending[::-1][depth_range, (queries > 0).any(axis=0)]] = True
        visited[self._ascending[depth_range, (queries < 0).any(axis=0)]] = True
        return visited

    def _bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of any vector not seen in its lists down to ``depth``."""
        low, high = np.take_along_axis(
            self._vectors, self._ascending[[depth - 1, -depth]], axis=0
        )
        return (queries * np.where(queries > 0, high, low)).sum(axis=1)


def _find_top_k_candidates(
    scores: np.ndarray, kth: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of scores that may enter their row's top ``k``, given its k-th score so far."""
    if scores.shape[1] > k and (kth == _NO_SCORE).any():
        kth = np.maximum(kth, np.partition(scores, -k, axis=1)[:, -k])
    return np.nonzero(scores >= np.maximum(kth, _NO_SCORE + 1)[:, None])
