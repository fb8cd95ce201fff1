"""Queries that run each operator with production settings on the full tables in a corpus directory.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from vitalake.llm import (
    decontamination,
    language,
    mixing,
    quality,
    records,
    secret_scan,
    token_counts,
    top_k,
    toxicity,
)
from vitalake.llm.corpus import in_fold, read_corpus_table
from vitalake.llm.jaccard_join import jaccard_join
from vitalake.operators.lookup import lookup
from vitalake.operators.partitioning import spread
from vitalake.scratch import scratch_path

TOKEN_COUNT_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
ENCODING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    counts = token_counts.prefix_token_counts(
        "text", _tokenizer_path(TOKEN_COUNT_MODEL, tokenizer_dir)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    doc_counts = spread(_read_documents(spark, data_dir)).select(
        "doc_id", n_bytes.alias("n_bytes"), counts.alias("counts")
    )
    return doc_counts.select(
        "doc_id",
        "n_bytes",
        token_counts.total_tokens("counts").alias("n_tokens"),
        (token_counts.total_tokens("counts") > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.longest_prefix("counts", CONTEXT_TOKENS).alias("fitting_chars"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every hundredth embedding, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantise("embedding", 1024).alias("vector")
    )
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, 10
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and per-language spans, using a model trained with a 25% holdout."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    prediction = language.identify_language(
        "text", language.train_language_model(docs.filter(~held_out))
    )
    return (
        spread(docs)
        .select("doc_id", held_out.alias("held_out"), prediction.alias("found"))
        .select(
            "doc_id",
            "held_out",
            col("found.lang").alias("lang_pred"),
            "found.score",
            _format_spans("found.spans", "lang"),
        )
    )


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token id records, then read back each record's token offset, length and checksum."""
    return encode_and_verify(
        _read_documents(spark, data_dir), tokenizer_dir=tokenizer_dir
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, using a model trained with a 20% holdout."""
    return _score_documents(
        spark,
        data_dir,
        toxicity.toxicity_score("text", toxicity_model(spark, data_dir)),
        TOXICITY_THRESHOLD,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs = _read_documents(spark, data_dir)
    overlaps = decontamination.find_overlaps(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs, overlaps)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model trained with a 20% holdout."""
    model = quality.train_quality_model(
        _read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )
    return _score_documents(
        spark, data_dir, quality.quality_score("text", model), QUALITY_THRESHOLD
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the pattern-based matches."""
    docs = _read_documents(spark, data_dir)
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_samples(docs)
    )
    findings = docs.select(
        "doc_id", secret_scan.find_secrets("text", model).alias("found")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    counts = (
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.PATTERNS
    )
    digest = sha2(
        _format_spans(filter_by_kind(*secret_scan.PATTERNS), "kind"), 256
    ).alias("base_sha256")
    return findings.select("doc_id", *counts, digest, _format_spans("found", "kind"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with non-uniform source weights."""
    return weighted_mix(_read_documents(spark, data_dir)).select(
        "key.doc_id", "size", "source_size", "target", "taken"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the corpus's labelled documents, excluding the holdout set."""
    return toxicity.train_toxicity_model(
        _read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def weighted_mix(docs: DataFrame) -> DataFrame:
    """Return the amount sampled from each document, joined with its source's size and target."""
    doc_sizes = mixing.measure_documents(docs)
    targets = mixing.compute_source_targets(
        doc_sizes, mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    sampled_amounts = mixing.compute_sampled_amounts(
        doc_sizes, mixing.schedule_mix(doc_sizes, targets)
    )
    return lookup(sampled_amounts, targets, ["source"], nulls_match=True)


def encode_and_verify(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write records, by default to a new folder under ``spark.checkpoint.dir``, and describe them as read back."""
    spark = docs.sparkSession
    path = path or scratch_path(spark, "records")
    records.write_records(
        docs, path, _tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    verified = records.read_records(records.read_index(spark, path), path)
    return verified.select(
        "doc_id", "start", size("token_ids").cast("long").alias("n_tokens"), "ids_crc32"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~in_fold(5, 0))


def _score_documents(
    spark: SparkSession, data_dir: str, score: Column, threshold: float
) -> DataFrame:
    docs = spread(_read_documents(spark, data_dir))
    scored = docs.select(
        "doc_id", in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _format_spans(spans: Column | str, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end``."""
    parts = transform(
        spans,
        lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return array_join(parts, ",").alias("spans")


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
