"""Corpus table helpers: reading, join keys, holdout folds and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from vitalake.scratch import materialise
from vitalake.sources.datasets import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

_COPIES_PER_CHUNK = 1 << 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def document_key() -> Column:
    """Build the join key for per-document results. It is never null and distinguishes texts that share an id."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def repeat_documents(
    docs: DataFrame, repeat_counts: DataFrame, key: Column | None = None
) -> DataFrame:
    """Replicate each document, with all its columns, by the ``times`` count for its ``key``. A count of 0 drops it.

    ``repeat_counts`` has one row per document, keyed by ``document_key`` unless another key is given. For duplicate
    keys, the counts are summed and one arbitrary row is replicated.

    Documents are shuffled once, as the streamed side of a shuffle hash join with the counts. They are sorted only if
    there are duplicate keys, to deduplicate them before the shuffle.
    """
    keyed = docs.select(
        (document_key() if key is None else key).alias("key"),
        struct("*").alias("document"),
    )
    totals = materialise(
        repeat_counts.groupBy("key").agg(
            F.sum("times").alias("times"), count("*").alias("rows")
        )
    )
    deduplicated = (
        keyed if totals.filter("rows > 1").isEmpty() else keyed.dropDuplicates(["key"])
    )
    selected = deduplicated.join(totals.filter("times > 0").hint("shuffle_hash"), "key")
    # Explode in two stages to avoid building one huge array for large repeat counts.
    chunks = selected.withColumn(
        "left", explode(sequence("times", lit(1), lit(-_COPIES_PER_CHUNK)))
    )
    copy_indices = sequence(lit(1), least("left", lit(_COPIES_PER_CHUNK)))
    return chunks.withColumn("copy", explode(copy_indices)).select("document.*")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id``, ``text`` and ``label`` (0 or 1), deterministically by id hash.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids are reduced to one row with the maximum label and
    text. Ids are sampled first, so the corpus is scanned once and only the sample is shuffled.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_column).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
