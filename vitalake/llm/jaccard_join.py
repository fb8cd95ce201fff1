"""Self-join documents on the Jaccard similarity of their word shingles, without materialising pairs as rows.

1. Deduplicate identical texts into one *node*, each with a MinHash signature.
2. Sort nodes that share an LSH band to co-locate likely matches, and split them into size-bounded *blocks*. A *tile*
   is a pair of blocks, and holds the nodes of each that share a band with the other block. Every candidate pair
   belongs to exactly one tile, and large buckets are spread across many tiles.
3. Prune each tile's candidate pairs using only signatures. Fetch text only for nodes that still have a candidate.
4. Verify the remaining pairs exactly, emitting one row per tile and node with its link count and local component.
5. Merge the local connected components into duplicate classes.

Exact duplicates need no comparisons. A group of n distinct but similar texts has about n * n / 2 links and needs as
many comparisons, distributed across its tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from vitalake.llm import ragged
from vitalake.llm.corpus import document_key, repeat_documents
from vitalake.llm.minhash import HASH_BYTES, SimilarityConfig
from vitalake.llm.tasks import map_texts, sanitize_text
from vitalake.operators.components import label_components, find_local_components
from vitalake.operators.lookup import lookup
from vitalake.operators.ordering import running_total
from vitalake.operators.upsert import prefilter_by_load_keys
from vitalake.scratch import materialise

DEFAULT_SIMILARITY = SimilarityConfig()

_TILE_KEY = ["low_block", "high_block"]


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    block_texts: int = 1024,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id``, ``n_links``, ``is_first`` and ``key``.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact duplicates. A class is a
    connected component of the similarity graph, and ``class_id`` is its smallest ``doc_id``. ``is_first`` marks one
    representative per class: the row with the smallest id, nulls last, with ties broken by text hash. ``key`` is the
    ``document_key``.

    A text shorter than the shingle length is one shingle. Null, empty and blank texts match each other and nothing
    else. Long texts are not truncated. Repeated rows count as exact duplicates, and null ids are preserved. Columns
    other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows.

    A block holds at most ``block_texts`` texts, and ``block_bytes`` plus one text. A task holds two blocks at a time.
    """
    rows = materialise(
        docs.select(
            document_key().alias("key"),
            unhex(sha2(sanitize_text("text"), 256)).alias("digest"),
            coalesce(octet_length("text"), lit(0)).alias("n_bytes"),
            map_texts("text", similarity.signatures, "binary", 1 << 20).alias(
                "signature"
            ),
        ).withColumn("row", monotonically_increasing_id())
    )
    nodes = materialise(
        rows.groupBy("digest")
        .agg(
            _pick_representative("n_bytes", "signature").alias("first"),
            count("*").alias("copies"),
        )
        .select(
            "digest",
            "copies",
            col("first.row").alias("node"),
            "first.key",
            "first.n_bytes",
            "first.signature",
        )
    )
    assignments = _assign_to_tiles(nodes, similarity, block_texts, block_bytes)
    pruned = materialise(
        _prune_candidates(
            assignments.join(nodes.select("node", "signature"), "node"), similarity
        )
    )
    verified = materialise(
        _verify_candidates(
            pruned.join(_fetch_candidate_texts(pruned, nodes, docs), "node"), similarity
        )
    )
    return _assign_duplicate_classes(rows, nodes, verified)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one representative document per ``jaccard_join`` class, preserving all columns."""
    repeat_counts = jaccard_join(docs, similarity).select(
        "key", col("is_first").cast("int").alias("times")
    )
    return repeat_documents(docs, repeat_counts)


def _pick_representative(*columns: str) -> Column:
    """Build an aggregate that selects a group's representative row, including the given columns."""
    return F.min(struct(col("key.doc_id").isNull(), "key", "row", *columns))


def _assign_to_tiles(
    nodes: DataFrame, similarity: SimilarityConfig, block_texts: int, block_bytes: int
) -> DataFrame:
    """Return each ``node`` with its ``block``, once per tile in which it has a candidate match."""
    width = HASH_BYTES * similarity.hashes_per_band
    bands = (
        xxhash64(lit(n), substring("signature", n * width + 1, width))
        for n in range(similarity.bands)
    )
    node_buckets = nodes.select("node", explode(array(*bands)).alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("anchor"), count("*").alias("size")
    )
    members = materialise(
        lookup(
            node_buckets, buckets.filter("size > 1").drop("size"), ["bucket"], "inner"
        )
    )

    # Near-duplicates usually share an anchor (the smallest node id in their buckets), so sorting by it co-locates them.
    anchors = members.groupBy("node").agg(F.min("anchor").alias("anchor"))
    padded_size = greatest("n_bytes", lit(-(-block_bytes // block_texts))).alias("room")
    with_offsets = running_total(
        anchors.join(nodes.select("node", padded_size), "node"),
        [],
        ["anchor", "node"],
        "room",
    )
    blocks = with_offsets.select(
        "node", expr(f"total_before div {block_bytes}").alias("block")
    )

    members = materialise(members.select("node", "bucket").join(blocks, "node"))
    # A node's buckets usually span the same blocks, so deduplicate the block lists (at most 256 each) before exploding.
    bucket_chunks = members.groupBy("bucket", shiftright("block", 8))
    bucket_blocks = bucket_chunks.agg(
        sort_array(collect_set("block")).alias("blocks")
    ).select("bucket", "blocks")
    candidate_blocks = (
        lookup(members, bucket_blocks, ["bucket"], "inner")
        .select("node", "block", "blocks")
        .distinct()
    )
    assignments = candidate_blocks.select(
        "node", "block", explode("blocks").alias("other")
    ).distinct()
    low = least("block", "other").alias("low_block")
    high = greatest("block", "other").alias("high_block")
    return assignments.select("node", "block", low, high)


def _prune_candidates(
    assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune by signature, returning each remaining node's index in the tile (``seat``) and bitmap of candidate indices."""

    def prune_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        blocks = tile["block"].to_numpy()
        indices = np.arange(tile.num_rows)
        order = indices if tile["low_block"][0] == tile["high_block"][0] else blocks
        is_candidate = similarity.likely_pairs(
            tile["signature"].combine_chunks(), order[:, None] < order
        )
        bitmaps = pa.array(map(bytes, np.packbits(is_candidate, axis=1)), pa.binary())
        indexed = (
            tile.select([*_TILE_KEY, "node"])
            .append_column("seat", [indices])
            .append_column("partners", bitmaps)
        )
        return indexed.filter(is_candidate.any(axis=0) | is_candidate.any(axis=1))

    return assignments.groupBy(*_TILE_KEY).applyInArrow(
        prune_tile,
        "low_block long, high_block long, node long, seat long, partners binary",
    )


def _fetch_candidate_texts(
    candidates: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Fetch ``text`` and ``copies`` for each candidate node. With few candidates, only their texts are shuffled."""
    candidate_nodes = materialise(
        nodes.select("node", "key", "copies").join(candidates, "node", "semi")
    )
    prefiltered = prefilter_by_load_keys(
        docs.select("doc_id", "text"), candidate_nodes.select("key.doc_id"), ["doc_id"]
    )
    texts = prefiltered.select(document_key().alias("key"), "text").join(
        candidate_nodes, "key"
    )
    return texts.select(
        "node", "copies", sanitize_text("text").alias("text")
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify pairs exactly, returning the matching row count and smallest connected node per tile and matched node."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        bitmaps = ragged.utf8_bytes(tile["partners"].combine_chunks())[0].reshape(
            len(nodes), -1
        )
        left, right = np.nonzero(
            np.unpackbits(bitmaps, axis=1)[:, tile["seat"].to_numpy()]
        )
        is_match = (
            similarity.jaccard(tile["text"].combine_chunks(), left, right)
            >= similarity.threshold
        )
        left, right = left[is_match], right[is_match]
        link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        roots = nodes[find_local_components(len(nodes), left, right)]
        return pa.table(
            {"node": nodes, "links": link_counts.astype(np.int64), "root": roots}
        ).filter(link_counts > 0)

    return candidates.groupBy(*_TILE_KEY).applyInArrow(
        verify_tile, "node long, links long, root long"
    )


def _assign_duplicate_classes(
    rows: DataFrame, nodes: DataFrame, verified: DataFrame
) -> DataFrame:
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    components = label_components(link_counts, "node", verified.select("node", "root"))
    components = materialise(components.join(nodes.select("node", "key"), "node"))
    first_rows = (
        components.withColumnRenamed("node", "row")
        .groupBy("component")
        .agg(_pick_representative().alias("first"))
    )
    classes = lookup(components.drop("key"), first_rows, ["component"])
    text_classes = nodes.join(classes, "node", "left").select(
        "digest",
        coalesce("first.key", "key")["doc_id"].alias("class_id"),
        coalesce("first.row", "node").alias("first_row"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    is_first = (col("row") == col("first_row")).alias("is_first")
    return lookup(rows, text_classes, ["digest"]).select(
        "key.doc_id", "class_id", "n_links", is_first, "key"
    )
