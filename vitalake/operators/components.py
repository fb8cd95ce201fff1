"""Connected components of a graph of any size and diameter.

Edges are rewired until every component is a star rooted at its minimum node. Each iteration contracts paths
locally within each task, then applies the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which converge in O(log^2 n) iterations regardless of partitioning.
Neither step collects adjacency lists, so high-degree nodes are not a bottleneck.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from vitalake.functions.statistics import has_multiple_values
from vitalake.operators.lookup import lookup
from vitalake.scratch import materialise
from vitalake.shipping import ship_library


def label_components(
    nodes_df: DataFrame,
    node_col: str,
    edges_df: DataFrame,
    *,
    edges_per_task: int = 500_000,
) -> DataFrame:
    """Add a ``component`` column holding the minimum node ID reachable through the two-column ``edges_df``."""
    contracted_df = materialise(
        _contract_locally(_orient_edges(edges_df), edges_per_task)
    )
    while not _is_star_forest(contracted_df):
        rewired_df = _small_star(_large_star(contracted_df)).repartition(
            ceil(contracted_df.count() / edges_per_task)
        )
        contracted_df = materialise(_contract_locally(rewired_df, edges_per_task))
    roots_df = contracted_df.distinct().toDF(node_col, "component")
    return lookup(nodes_df, roots_df, [node_col]).withColumn(
        "component", coalesce("component", node_col)
    )


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 of an in-memory graph with the minimum node ID in their component."""
    parents = np.arange(num_nodes)
    while (is_unmerged := parents[src] != parents[dst]).any():
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Direct edges from the larger ID (node) to the smaller (parent), dropping self-loops and duplicates."""
    non_loop_df = edges_df.toDF("a", "b").filter(col("a") != col("b"))
    return non_loop_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    ).distinct()


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    return _orient_edges(
        lookup(edges_df, grandparents_df, ["parent"]).select(
            "node", coalesce("least", "parent")
        )
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and reattach its other parents to that parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return _orient_edges(
        lookup(edges_df, _min_parents(edges_df), ["node"]).select(child, "least")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that no node has multiple parents and all parents are roots. Parent self-loops let one test cover both."""
    with_self_loops_df = edges_df.union(edges_df.select("parent", "parent"))
    return (
        with_self_loops_df.groupBy("node")
        .agg(has_multiple_values(col("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _contract_locally(edges_df: DataFrame, max_edges: int) -> DataFrame:
    """Contract each partition's local components into stars, buffering about ``max_edges`` edges at a time."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer.clear()
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    ship_library(edges_df.sparkSession)
    return edges_df.mapInArrow(contract_partition, edges_df.schema)


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    roots = find_local_components(
        len(nodes),
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
    )
    return pa.record_batch([nodes, nodes.take(roots)], schema=edges.schema).filter(
        roots != np.arange(len(nodes))
    )
