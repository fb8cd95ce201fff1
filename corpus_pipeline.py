"""Build training records from raw documents: filter toxic text, deduplicate, decontaminate, mix sources and tokenize.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, which contains the labels and
benchmark tables. Every stage except the last returns only the columns of ``documents``.
Empty input produces empty output, and texts are never truncated.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalake.llm import queries
from vitalake.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from vitalake.llm.decontamination import drop_contaminated, find_overlaps
from vitalake.llm.jaccard_join import drop_near_duplicates
from vitalake.llm.mixing import resample_documents
from vitalake.llm.toxicity import toxicity_score
from vitalake.scratch import materialise
from vitalake.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out likely toxic documents. Scores depend only on the text, and null text is treated as empty."""
    score = toxicity_score("text", queries.toxicity_model(spark, sf_dir))
    return docs.select(DOCUMENT_COLUMNS).filter(score < queries.TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (lowest ID, nulls last). Texts with no words form a single cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing at least half of a benchmark item, regardless of ID. Null and empty texts are kept."""
    overlaps = find_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), overlaps)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so that each source approximates its target size. Copies keep their ``doc_id``.

    Texts with no words are dropped, null is treated as its own source, and duplicate rows count as separate documents.
    """
    return resample_documents(docs.select(DOCUMENT_COLUMNS), queries.weighted_mix(docs))


def as_token_records(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write a record for each row, by default to a new folder under ``spark.checkpoint.dir``, and describe it.

    Null ids come first, each repeat gets its own record, and a null or empty text gives the end id alone.
    """
    return queries.encode_and_verify(docs, path)


STAGES = [
    ("toxicity", without_toxic),
    ("jaccard_join", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("source_mix", mixed_to_weights),
    ("token_records", as_token_records),
]


def run(spark: SparkSession, sf_dir: str, records_path: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet before the next stage reads it."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_kwargs = {"path": records_path} if stage is as_token_records else {}
        docs = materialise(stage(spark, docs, sf_dir, **stage_kwargs))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the corpus, with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the records and their index"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)
    records_df = run(build_session(args.master), args.data_dir, args.output)
    records_df.selectExpr("count(*) AS records", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
