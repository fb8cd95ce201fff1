"""Store token ids as length-delimited binary records, with a separate offset index for random access.

A dataset is a directory of ``shard-NNNNN.records`` files and a Parquet table ``index``. Each file is a sequence of
records, one per document, in little-endian byte order:

    uint64   payload length in bytes
    uint32   masked CRC-32 of the length field
    payload  token ids, two bytes each if the vocabulary fits and four otherwise
    uint32   masked CRC-32 of the payload

Checksums are masked by rotating right by 15 bits and adding a constant, so that embedded checksums don't weaken
a checksum computed over the enclosing data.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from vitalake import filesystem
from vitalake.llm import ragged
from vitalake.llm.encoding import shared_encoder
from vitalake.llm.tasks import prepare_workers, sanitize_text, iter_slices
from vitalake.operators.lookup import lookup
from vitalake.operators.ordering import sort_evenly, sum_before
from vitalake.scratch import materialise

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_CRC_MASK_DELTA = 0xA282EAD8

INDEX_COLUMNS = [
    "doc_id",
    "start",
    "n_tokens",
    "shard",
    "offset",
    "n_bytes",
    "id_bytes",
]
_ENTRY_COLUMNS = [*INDEX_COLUMNS, "attempt"]


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def encode_record(payload: bytes) -> bytes:
    """Frame a payload with its length prefix and checksums."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def decode_record(record: bytes) -> bytes:
    """Validate a record's length and checksums, and return its payload."""
    payload = record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    if encode_record(payload) != record:
        raise CorruptRecordError("a record's length or checksum is wrong")
    return payload


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def write_records(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the records to a new directory in ascending ``doc_id`` order.

    Null or empty texts produce only ``end_id``, and long texts are not split. Null ids sort first. Rows with duplicate
    ids each get a record, ordered by text hash. Other columns are ignored. Empty input produces an empty index.
    ``path`` must be accessible to all executors, on a file system that PyArrow supports.

    Each task attempt writes its own staging file, and only files from attempts that Spark accepted are committed, so
    the write tolerates executor loss and re-executed tasks. The dataset is complete once its index exists.
    """
    spark = docs.sparkSession
    path = filesystem.qualify_path(spark, path)
    if filesystem.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    prepare_workers(spark)

    texts = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    sorted_docs = sort_evenly(texts, "doc_id", "text_hash").select(
        "doc_id", sanitize_text("text").alias("text")
    )
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    staging_path = filesystem.make_unique_path(path, "_attempts")
    filesystem.make_directory(spark, staging_path)
    try:
        write = partial(_write_shard, staging_path, tokenizer_json, end_id)
        entries = materialise(
            sorted_docs.mapInArrow(
                write, ", ".join(f"{name} long" for name in _ENTRY_COLUMNS)
            )
        )
        shards = entries.groupBy("shard", "attempt").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        # Unlike foreachPartition, mapInArrow reuses the existing Python workers instead of starting a second pool.
        shards.mapInArrow(
            partial(_publish_shards, staging_path, path), shards.schema
        ).count()
    finally:
        filesystem.discard(spark, staging_path)

    shard_starts = shards.select(
        "shard",
        sum_before("n_tokens", Window.orderBy("shard")).alias("in_earlier_shards"),
    )
    index = lookup(entries, shard_starts, ["shard"]).withColumn(
        "start", col("in_earlier_shards") + col("start")
    )
    index.select(INDEX_COLUMNS).orderBy("start").write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: each record's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and file location."""
    return spark.read.parquet(f"{path}/index")


def read_records(
    index: DataFrame, path: str, *, seed: int | None = None, task_bytes: int = 32 << 20
) -> DataFrame:
    """Read and verify the records listed in ``index``, in file order or shuffled by ``seed``.

    Returns ``doc_id``, ``start``, ``token_ids`` and ``ids_crc32``. The CRC-32 is computed over the ids as 32-bit
    integers, so it is independent of their stored width. Only the index is sorted and shuffled, never the tokens. Each
    task reads about ``task_bytes``. A corrupt record fails the job.
    """
    spark = index.sparkSession
    prepare_workers(spark)
    sort_keys = ["start"] if seed is None else [xxhash64(lit(seed), "start"), "start"]
    n_tasks = (index.agg(F.sum("n_bytes")).first()[0] or 0) // task_bytes + 1
    sorted_index = (
        index.select(INDEX_COLUMNS)
        .repartitionByRange(n_tasks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    fetch = partial(_fetch_records, filesystem.qualify_path(spark, path))
    return sorted_index.mapInArrow(
        fetch, "doc_id long, start long, token_ids array<int>, ids_crc32 long"
    )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:05}.records"


def _write_shard(
    path: str, definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to one file and yield their index entries, with ``start`` relative to that file."""
    sub_batches = (
        batch[part]
        for batch in batches
        for part in iter_slices(pc.binary_length(batch["text"]))
    )
    encoder = shared_encoder(definition)
    task_context = TaskContext.get()
    shard = task_context.partitionId()
    attempt = task_context.taskAttemptId()
    id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    eos = end_id.to_bytes(id_bytes, "little")
    token_offset = 0
    fs, directory = filesystem.open_in_task(path)
    with fs.open_output_stream(f"{directory}/{attempt}") as file:
        for docs in sub_batches:
            ids, id_offsets = encoder(docs["text"])
            ids = ids.astype(f"<u{id_bytes}", copy=False)
            records = [
                encode_record(ids[start:stop].tobytes() + eos)
                for start, stop in pairwise(id_offsets.tolist())
            ]
            n_tokens, n_bytes = np.diff(id_offsets).astype(np.int64) + 1, np.fromiter(
                map(len, records), np.int64
            )
            starts, byte_offsets = token_offset + ragged.lengths_to_offsets(
                n_tokens
            ), file.tell() + ragged.lengths_to_offsets(n_bytes)
            file.write(b"".join(records))
            token_offset = starts[-1]
            entries = np.broadcast_arrays(
                starts[:-1],
                n_tokens,
                shard,
                byte_offsets[:-1],
                n_bytes,
                id_bytes,
                attempt,
            )
            yield pa.record_batch([docs["doc_id"], *entries], names=_ENTRY_COLUMNS)


def _publish_shards(
    attempts: str, path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move each shard's accepted staging file to its final path, skipping any already moved by an earlier attempt."""
    (fs, staging_dir), (_, output_dir) = map(filesystem.open_in_task, (attempts, path))
    for shards in batches:
        for shard, attempt in zip(
            shards["shard"].to_pylist(), shards["attempt"].to_pylist(), strict=True
        ):
            if not fs.get_file_info(
                target := f"{output_dir}/{_shard_name(shard)}"
            ).is_file:
                fs.move(f"{staging_dir}/{attempt}", target)
        yield shards


def _fetch_records(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = filesystem.open_in_task(path)
    for entries in (
        batch[part] for batch in batches for part in iter_slices(batch["n_bytes"])
    ):
        sequences = _read_sequences(fs, directory, entries)
        token_ids = ragged.to_list_array(
            np.concatenate(sequences),
            ragged.lengths_to_offsets(list(map(len, sequences))),
        )
        checksums = pa.array(map(zlib.crc32, sequences), pa.int64())
        columns = [entries["doc_id"], entries["start"], token_ids, checksums]
        yield pa.record_batch(
            columns, names=["doc_id", "start", "token_ids", "ids_crc32"]
        )


def _read_sequences(
    fs: FileSystem, directory: str, entries: pa.RecordBatch
) -> list[np.ndarray]:
    """Read the token ids for each index entry, opening each file once and coalescing reads of adjacent records."""
    shards, offsets, sizes, widths = (
        entries[name].to_numpy() for name in ("shard", "offset", "n_bytes", "id_bytes")
    )
    sequences = [None] * entries.num_rows
    for shard in np.unique(shards):
        rows = np.flatnonzero(shards == shard)
        gaps = np.flatnonzero(offsets[rows[1:]] != (offsets + sizes)[rows[:-1]]) + 1
        with fs.open_input_file(
            shard_path := f"{directory}/{_shard_name(shard)}"
        ) as file:
            for run in np.split(rows, gaps):
                reader = pa.BufferReader(
                    file.read_at(sizes[run].sum(), offsets[run[0]])
                )
                for row in run:
                    try:
                        payload = decode_record(reader.read(sizes[row]))
                    except CorruptRecordError as error:
                        raise CorruptRecordError(
                            f"{error}, in {shard_path} at byte {offsets[row]}"
                        ) from None
                    sequences[row] = np.frombuffer(payload, f"<u{widths[row]}").astype(
                        "<i4"
                    )
    return sequences
