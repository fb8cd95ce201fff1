"""Tests for token records: exact round trips against the tokenizer library and the on-disk binary format."""

import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows
from vitalake.llm import queries
from vitalake.llm.records import read_index, read_records, write_records

FRAGMENTS = [
    *"the 's 're ' It é 中文 😀 12 !? <|endoftext|> <| \0".split(),
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{ZERO WIDTH SPACE}",
    ],
]


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_file):
    return tokenizer_file(queries.ENCODING_TOKENIZER)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "the records")


@pytest.fixture
def written(documents, configure, path, tokenizer_path):
    """Write a multi-shard dataset and return its texts in document ID order."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [generate_text(seed, seed % 9) for seed in range(200)]
    write_records(
        documents(random.Random(1).sample(list(enumerate(texts)), 200)),
        path,
        tokenizer_path,
        2,
    )
    return texts


def reference_encode(
    tokenizer_path: str, texts: list[str | None], end_id: int = 2
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.ENCODING_TOKENIZER, 2), ("word_bpe_49k.json", 70_000)]
)
def test_round_trip_matches_reference_tokenizer(
    spark, documents, tokenizer_file, path, name, end_id
):
    rng = random.Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)]
    write_records(documents(enumerate(texts)), path, tokenizer_file(name), end_id)
    records = read_records(read_index(spark, path), path).collect()
    assert [row.token_ids for row in records] == reference_encode(
        tokenizer_file(name), texts, end_id
    )


def test_shards_contain_framed_records_in_id_order(written, path, tokenizer_path):
    def masked_crc32(data: bytes) -> int:
        return (
            (zlib.crc32(data) >> 15) + (zlib.crc32(data) << 17) + 0xA282EAD8
        ) % 2**32

    shards = sorted(Path(path).glob("*.records"))
    data = b"".join(shard.read_bytes() for shard in shards)
    offset = 0
    sequences = []
    while offset < len(data):
        length, length_checksum = struct.unpack_from("<QI", data, offset)
        *ids, checksum = struct.unpack_from(f"<{length // 2}HI", data, offset + 12)
        assert (length_checksum, checksum) == (
            masked_crc32(data[offset : offset + 8]),
            masked_crc32(data[offset + 12 : offset + 12 + length]),
        )
        sequences.append(ids)
        offset += length + 16
    assert len(shards) > 1
    assert sorted(Path(path).iterdir()) == [Path(path, "index"), *shards]
    assert sequences == reference_encode(tokenizer_path, written)


def test_seeded_shuffle_is_deterministic_and_complete(spark, written, path):
    index = read_index(spark, path)
    unshuffled, shuffled, same_seed, other_seed = (
        read_records(index, path, seed=s, task_bytes=3000).collect()
        for s in (None, 1, 1, 2)
    )
    assert shuffled == same_seed != other_seed != unshuffled
    assert sorted(shuffled) == unshuffled
    assert read_records(index.filter("doc_id IN (7, 150)"), path).collect() == [
        unshuffled[7],
        unshuffled[150],
    ]


@pytest.mark.parametrize(
    "position",
    [0, 9, 12, -1],
    ids=["length", "length checksum", "payload", "payload checksum"],
)
def test_corrupt_record_raises_checksum_error(spark, written, path, position):
    shard = min(Path(path).glob("*.records"))
    data = bytearray(shard.read_bytes())
    # Flip one bit to simulate corruption.
    data[position] ^= 1
    shard.write_bytes(data)
    with pytest.raises(PythonException, match="checksum is wrong"):
        read_records(read_index(spark, path), path).collect()


def test_writes_one_record_per_edge_case_row(spark, odd_docs, path, tokenizer_path):
    write_records(odd_docs, path, tokenizer_path, 2)
    records = read_records(read_index(spark, path), path).collect()
    assert [row.doc_id for row in records] == [None, None, 1, 2, 3, 4, 5, 6, 6, 7, 7]
    assert sorted(row.token_ids for row in records) == sorted(
        reference_encode(tokenizer_path, [text for _, text in EDGE_CASE_ROWS])
    )
    assert [row.start for row in records] == [
        0,
        *accumulate(len(row.token_ids) for row in records[:-1]),
    ]


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(
    spark, documents, path, tokenizer_path
):
    write_records(documents([]), path, tokenizer_path, 2)
    assert read_records(read_index(spark, path), path).collect() == []
    with pytest.raises(FileExistsError):
        write_records(documents([]), path, tokenizer_path, 2)


def test_query_matches_reference_tokenizer(spark, data_dir, tokenizer_path):
    ids, texts = zip(
        *sorted(
            spark.read.parquet(f"{data_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect()
        )
    )
    sequences = reference_encode(tokenizer_path, texts)
    lengths = list(map(len, sequences))
    checksums = (
        zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        for token_ids in sequences
    )
    expected = zip(
        ids, accumulate(lengths[:-1], initial=0), lengths, checksums, strict=True
    )
    assert_rows(queries.token_records(spark, data_dir), list(expected))
