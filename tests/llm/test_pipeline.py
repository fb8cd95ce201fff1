"""End-to-end tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, collect_rows
from vitalake.llm.__main__ import main
from vitalake.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from vitalake.llm.records import read_index, read_records
from vitalake.scratch import materialise

CLEAN_DOCS = {doc_id: generate_text(doc_id, 100) for doc_id in range(100)}
# "grobsnit" is a synthetic insult.
TOXIC_DOCS = {
    doc_id: f"grobsnit {generate_text(doc_id)} grobsnit" for doc_id in range(100, 130)
}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[1],
    201: CLEAN_DOCS[1] + " again",
    202: CLEAN_DOCS[2].upper(),
}
CONTAMINATED_DOCS = {300: f"{generate_text(300)} {generate_text(999, 30)}"}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, text, "north", "a" if n % 4 == 0 else "b", len(text))
            for n, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in range(125)],
        benchmark=[(1, generate_text(999, 30)), (2, generate_text(1008))],
    )


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    docs, ids_by_stage = read_corpus_table(spark, corpus, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENT_COLUMNS
        docs = materialise(stage(spark, docs, corpus))
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))

    assert ids_by_stage[:3] == [
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS],
        [*CLEAN_DOCS, *CONTAMINATED_DOCS],
        [*CLEAN_DOCS],
    ]
    assert (
        sum(doc_id % 4 == 0 for doc_id in ids_by_stage[3]),
        len(ids_by_stage[3]),
    ) == (71, 100)
    assert set(ids_by_stage[3]) < set(CLEAN_DOCS) and ids_by_stage[4] == ids_by_stage[3]

    corpus_pipeline.main(["--data-dir", corpus, "--output", str(tmp_path)])
    cli_records = read_records(read_index(spark, str(tmp_path)), str(tmp_path))
    assert collect_rows(cli_records.drop("token_ids")) == collect_rows(
        docs.drop("n_tokens")
    )


def test_cli_runs_single_query(spark, corpus, tmp_path):
    main(
        [
            "benchmark_contamination",
            "--data-dir",
            corpus,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result").filter("contaminated"),
        [(300, True, 1, 1)],
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("toxicity", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
        ("jaccard_join", [1, 4, 5, 6, 7, 7, None]),
        ("decontamination", [1, 2, 3, 4, 5, 6, 6, 7, None, None]),
        ("source_mix", [4, 5, 6, 6, 7, 7, None]),
        ("token_records", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, frame, corpus, name, expected
):
    stage = dict(corpus_pipeline.STAGES)[name]
    schema = read_corpus_table(spark, corpus, "documents").schema
    result = stage(
        spark,
        with_conflicting_columns(
            frame([(*row, None, None, None) for row in EDGE_CASE_ROWS], schema)
        ),
        corpus,
    )
    assert sorted((row.doc_id for row in result.collect()), key=str) == sorted(
        expected, key=str
    )
    assert result.columns == DOCUMENT_COLUMNS or name == "token_records"
    assert stage(spark, frame([], schema), corpus).count() == 0
