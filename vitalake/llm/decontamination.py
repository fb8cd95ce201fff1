"""Detect benchmark contamination with greedy string tiling (Wise, 1993), which also matches reordered passages.

A *tile* is a contiguous word sequence shared by a benchmark item and a document. Tiles are matched longest first and
never overlap. An item's *coverage* is the fraction of its words inside a tile. Words are compared in lowercase, using
only their letters and digits. In scripts written without spaces, each character is treated as a word.

Tiling is expensive, so documents are first joined to the benchmark on *seeds*: hashes of n-grams of the minimum tile
length. Matching seeds give an upper bound on an item's coverage, and only pairs that can reach the threshold are tiled.
Tiling is restricted to the words in those seeds, so a long document quoting thousands of items isn't rescanned per item.
The benchmark is broadcast in size-bounded blocks and the corpus is scanned once per block, without a shuffle.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, octet_length, struct

from vitalake.llm import ragged
from vitalake.llm.corpus import document_key
from vitalake.llm.hashing import KarpRabin, hash_strings
from vitalake.llm.tasks import map_texts, sanitize_text
from vitalake.llm.words import Words
from vitalake.operators.lookup import lookup
from vitalake.operators.ordering import running_total
from vitalake.scratch import materialise

_TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("coverage", pa.float64()),
            ("tiles", pa.list_(_TILE_TYPE)),
        ]
    )
)
_MATCHES_DDL = "array<struct<item_id: long, coverage: double, tiles: array<struct<item_start: int, doc_start: int, length: int>>>>"

# A lookup table on this many leading bits of each seed rejects most document seeds without a binary search.
_PREFILTER_BITS = 22

# Sentinels that mask words excluded from tiling. Each side has its own value, so masked words never match.
_TAKEN_IN_ITEM, _TAKEN_IN_DOCUMENT = 1, 2


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    threshold: float = 0.5,
    min_tile: int = 4,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return document-item pairs with coverage of at least ``threshold``: ``key``, ``item_id``, ``coverage``, ``tiles``.

    ``key`` is the ``document_key``. A tile has at least ``min_tile`` words, and its positions are 0-based word offsets.
    Ties in tile length are broken by position in the item, then in the document. Null texts are treated as empty, texts
    shorter than ``min_tile`` never match, and long texts are not truncated. Benchmark items are deduplicated, while
    duplicate documents produce duplicate rows. Null ids are preserved, other columns are ignored, and empty input
    returns no rows.
    """

    def find_block_overlaps(block: pa.Table) -> DataFrame:
        index_bc = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(block, min_tile)
        )
        matches = map_texts(
            "text", lambda texts: index_bc.value.matches(texts, threshold), _MATCHES_DDL
        )
        return docs.select(document_key().alias("key"), inline(matches))

    return materialise(
        reduce(
            DataFrame.union,
            map(find_block_overlaps, _iter_benchmark_blocks(benchmark, block_bytes)),
        )
    )


def flag_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return one row per document: ``doc_id``, ``contaminated``, and the ``item_id`` and ``coverage`` of its best match.

    Ties in coverage are broken by the smallest item id. Uncontaminated documents have a null item id and coverage 0.
    """
    best_item_id = F.min(struct(-col("coverage"), "item_id"))["item_id"].alias(
        "item_id"
    )
    best_matches = overlaps.groupBy("key").agg(
        best_item_id, F.max("coverage").alias("coverage")
    )
    flagged = lookup(
        docs.select(document_key().alias("key")), best_matches, ["key"]
    ).fillna({"coverage": 0.0})
    return flagged.select(
        "key.doc_id", (col("coverage") > 0).alias("contaminated"), "item_id", "coverage"
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return the documents with no benchmark overlap, preserving all columns."""
    keyed = docs.select(document_key().alias("key"), struct("*").alias("document"))
    return keyed.join(overlaps.select("key"), "key", "anti").select("document.*")


def greedy_string_tiling(
    item: np.ndarray, document: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Greedily tile two sequences of word hashes, returning ``(item_start, doc_start, length)`` for each tile."""
    item = item.copy()
    document = document.copy()
    tiles = []
    max_len = min(len(item), len(document))
    while max_len >= min_tile and (
        tile := _find_longest_match(item, document, min_tile, max_len)
    ):
        tiles.append(tile)
        item_start, doc_start, length = tile
        item[item_start : item_start + length] = _TAKEN_IN_ITEM
        document[doc_start : doc_start + length] = _TAKEN_IN_DOCUMENT
        max_len = min(length, len(item) - sum(t[2] for t in tiles))
    return tiles


def _find_longest_match(
    item: np.ndarray, document: np.ndarray, min_len: int, max_len: int
) -> tuple[int, int, int] | None:
    """Find the longest match by binary search on length, trying ``max_len`` first as a fast path for verbatim copies."""
    item_hasher, doc_hasher, best_match, length = (
        KarpRabin(item),
        KarpRabin(document),
        None,
        max_len,
    )
    while min_len <= max_len:
        item_hashes, doc_hashes = item_hasher.windows(length), doc_hasher.windows(
            length
        )
        candidates = (
            (int(a), int(b), length)
            for a in np.flatnonzero(np.isin(item_hashes, doc_hashes))
            for b in np.flatnonzero(doc_hashes == item_hashes[a])
        )
        match = next(
            (
                (a, b, n)
                for a, b, n in candidates
                if (item[a : a + n] == document[b : b + n]).all()
            ),
            None,
        )
        if match:
            best_match, min_len = match, length + 1
        else:
            max_len = length - 1
        length = (min_len + max_len) // 2
    return best_match


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield deduplicated items in tables of at most ``block_bytes`` plus one item. Always yields at least one table."""
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()
    with_offsets = running_total(
        items, [], ["item_id", "text"], octet_length("text") + 16
    )
    blocks = materialise(
        with_offsets.select(
            "item_id", "text", expr(f"total_before div {block_bytes}").alias("block")
        )
    )
    for block_id in sorted(
        row.block for row in blocks.select("block").distinct().collect()
    ) or [0]:
        yield blocks.filter(col("block") == block_id).toArrow()


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of the normalised words and their per-text offsets."""
    raw_words = Words.split(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.forms), r"[^\pL\pM\pN ]+", " "
    )
    normalised = pc.replace_substring_regex(
        normalised, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    tokens = Words.split(normalised, " ").lowered()
    return raw_words.joined(
        ragged.to_list_array(hash_strings(tokens.forms)[tokens.form_of], tokens.bounds)
    )


class _BenchmarkIndex:
    """Search index over one benchmark block, holding its items' word hashes and sorted seeds."""

    def __init__(self, block: pa.Table, min_tile: int):
        self._ids = block["item_id"].to_pylist()
        self._min_tile = min_tile
        self._words, self._bounds = _hash_words(block["text"].combine_chunks())
        starts = ragged.concat_ranges(
            self._bounds[:-1], np.maximum(np.diff(self._bounds) - min_tile + 1, 0)
        )
        seeds = KarpRabin(self._words).runs(starts, starts + min_tile)
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._seed_starts = starts[order]
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[seeds >> 64 - _PREFILTER_BITS] = True

    def matches(self, texts: pa.Array, threshold: float) -> pa.Array:
        words, offsets = _hash_words(texts)
        seeds = KarpRabin(words).windows(self._min_tile)
        hits = np.flatnonzero(self._sieve[seeds >> 64 - _PREFILTER_BITS])
        hits = hits[
            self._seeds.take(np.searchsorted(self._seeds, seeds[hits]), mode="clip")
            == seeds[hits]
        ]
        results = [[] for _ in range(len(texts))]
        for doc_idx, (hits_start, hits_end) in enumerate(
            pairwise(np.searchsorted(hits, offsets).tolist())
        ):
            if hits_start < hits_end:
                start = offsets[doc_idx]
                end = offsets[doc_idx + 1]
                doc_hits = hits[hits_start:hits_end]
                doc_hits = doc_hits[doc_hits + self._min_tile <= end]
                doc_hits = doc_hits[np.argsort(seeds[doc_hits])]
                results[doc_idx] += self._covered(
                    words[start:end], seeds[doc_hits], doc_hits - start, threshold
                )
        return pa.array(results, _MATCHES_ARROW_TYPE)

    def _covered(
        self,
        document: np.ndarray,
        seeds: np.ndarray,
        positions: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple]:
        """Yield ``(id, coverage, tiles)`` for items reaching ``threshold``, given sorted document seeds and positions."""
        covered_positions = self._words_under(
            self._seed_starts[_find_matching_positions(self._seeds, seeds)]
        )
        items, max_covered = np.unique(
            np.searchsorted(self._bounds, covered_positions, "right") - 1,
            return_counts=True,
        )
        for item_idx in items[
            max_covered / (self._bounds[items + 1] - self._bounds[items]) >= threshold
        ]:
            item = self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]]
            match_starts = positions[
                _find_matching_positions(seeds, KarpRabin(item).windows(self._min_tile))
            ]
            tiles = self._tiles_within(item, document, self._words_under(match_starts))
            if (
                tiles
                and (coverage := sum(tile[2] for tile in tiles) / len(item))
                >= threshold
            ):
                yield self._ids[item_idx], coverage, tiles

    def _words_under(self, seed_starts: np.ndarray) -> np.ndarray:
        return np.unique(seed_starts[:, None] + np.arange(self._min_tile))

    def _tiles_within(
        self, item: np.ndarray, document: np.ndarray, positions: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Run ``greedy_string_tiling`` on the document words at the sorted ``positions``. Tiles never span a gap."""
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        excerpt = np.insert(document[positions], gaps, _TAKEN_IN_DOCUMENT)
        doc_pos = np.insert(positions, gaps, -1)
        return [
            (start, int(doc_pos[i]), length)
            for start, i, length in greedy_string_tiling(item, excerpt, self._min_tile)
        ]


def _find_matching_positions(
    sorted_values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the indices of all elements of ``sorted_values`` that occur in ``targets``."""
    starts, ends = (
        np.searchsorted(sorted_values, np.unique(targets), side)
        for side in ("left", "right")
    )
    return ragged.concat_ranges(starts, ends - starts)
