"""Streaming tests across multiple runs, each interrupted once between writing a batch and committing it."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from queue import Queue

import pytest

from tests.samples import (
    ECONOMY_BRONZE,
    HEALTH_BRONZE,
    OVERDOSE_BRONZE,
    day,
    deaths_row,
    economy_row,
    health_row,
    overdose_row,
    variable,
)
from tests.support import assert_rows, counting_rows
from vitalake import schemas
from vitalake.feeds import economy
from vitalake.streaming import latest, monitors
from vitalake.streaming.drill import stop_and_restart
from vitalake.streaming.overdose_ledger import OverdoseLedger
from vitalake.streaming.readers import read_table_stream
from vitalake.streaming.refine import refine_indicators, refine_overdoses
from vitalake.streaming.runner import Pace, stop_stream
from vitalake.tables.loads import Load
from vitalake.tables.newest import MergeOnReadTable
from vitalake.tables.versioned import VersionedTable

EARLY = "2020-01-01T00:00:00Z"
LATE = "2021-01-01T00:00:00Z"
ALAND = {1: ("Aland", "AA")}
FULL_DOCUMENT = overdose_row(
    ALAND,
    variable("Opioid", LATE, (1, 2000, 5)),
    variable("Alcohol", LATE, (1, 2000, 6)),
)
OUTDATED_DOCUMENT = overdose_row(ALAND, variable("Opioid", EARLY, (1, 2000, 9)))


@pytest.fixture
def arrive(spark, frame, tmp_path):
    """Return a helper that appends rows to a source table and returns the table as a stream."""

    def append_rows(schema, *rows, table: str = "input"):
        frame(rows, schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / table)
        )
        return read_table_stream(spark, str(tmp_path / table), schema)

    return append_rows


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda name, *table_args: VersionedTable(
        spark, str(tmp_path / name), *table_args
    ).create()


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_refine_indicators_applies_each_batch_exactly_once(
    arrive, new_table, checkpoint
):
    tables = new_table("figures", schemas.INDICATORS_SCHEMA, "year"), new_table(
        "descriptions", schemas.DESCRIPTIONS_SCHEMA
    )
    first_batch = [
        economy_row(value="1"),
        economy_row(value="2", indicator_name="Harvesters"),
    ]
    second_batch = [
        economy_row(value="9"),
        economy_row(value="3", ingestion_date=day(2)),
        economy_row(country_iso3=None),
    ]
    for batch in (first_batch, second_batch):
        bronze_df = arrive(ECONOMY_BRONZE, *batch)
        stop_and_restart(
            partial(
                refine_indicators, bronze_df, economy.normalise, *tables, checkpoint
            )
        )
    assert_rows(
        tables[0].read(),
        [("E.1", "AA", 2010, 3), ("E.1", "AA", 2010, 3), ("E.1", None, 2010, 1.5)],
    )
    assert_rows(tables[1].read(), [("E.1", "Tractors")] * 2)


def test_later_overdose_batch_overwrites_entire_rows(arrive, new_table, checkpoint):
    table = new_table("overdoses", schemas.OVERDOSES_SCHEMA)
    for document in (FULL_DOCUMENT, OUTDATED_DOCUMENT):
        refine_overdoses(arrive(OVERDOSE_BRONZE, document), table, checkpoint)
    assert_rows(table.read(), [deaths_row("Aland", "AA", 2000, opioids=9)])


def test_ledger_preserves_newer_values_and_unaffected_entities(
    spark, arrive, checkpoint, output
):
    ledger = OverdoseLedger(spark, output, buckets=64)
    other_entities_row = overdose_row(
        {3: ("Cland", "CC")}, variable("Cocaine", EARLY, (2, 2001, 7), (3, 2001, 8))
    )
    ledger.follow(
        arrive(OVERDOSE_BRONZE, FULL_DOCUMENT, other_entities_row), checkpoint
    )
    files_before = set(ledger.read().inputFiles())

    late_entity_row = overdose_row({2: ("Bland", "BB")})
    stop_and_restart(
        partial(
            ledger.follow,
            arrive(OVERDOSE_BRONZE, OUTDATED_DOCUMENT, late_entity_row),
            checkpoint,
        )
    )
    assert len(files_before & set(ledger.read().inputFiles())) == 1
    assert_rows(
        ledger.read(),
        [
            deaths_row("Aland", "AA", 2000, opioids=5, alcohol=6),
            deaths_row("Bland", "BB", 2001, cocaine=7),
            deaths_row("Cland", "CC", 2001, cocaine=8),
        ],
    )
    with pytest.raises(ValueError, match="buckets"):
        OverdoseLedger(spark, output, buckets=8)


def test_ledger_does_not_shuffle_unaffected_entities(spark, frame, output):
    def make_bronze_df(entity_ids: range, updated_at: str, deaths: int):
        points = [
            (entity_id, year, deaths)
            for entity_id in entity_ids
            for year in range(2000, 2019)
        ]
        entities = {
            entity_id: (f"Land {entity_id}", f"C{entity_id}")
            for entity_id in entity_ids
        }
        return frame(
            [overdose_row(entities, variable("Opioid", updated_at, *points))],
            OVERDOSE_BRONZE,
        )

    ledger = OverdoseLedger(spark, output)
    ledger.take(make_bronze_df(range(800), EARLY, 1))
    with counting_rows(spark) as metrics:
        ledger.take(make_bronze_df(range(40), LATE, 2))
    assert metrics["wrote"] > 600 * 19
    assert metrics["shuffled"] < 8 * 40 * 19
    assert_rows(
        ledger.read().groupBy("opioids_deaths").count(), [(1, 760 * 19), (2, 40 * 19)]
    )


def test_small_batches_have_bounded_write_amplification(
    spark, frame, new_table, checkpoint, output
):
    rows = [economy_row(country_iso3=f"C{i}", value=str(i)) for i in range(32_000)]
    frame(rows, ECONOMY_BRONZE).repartition(16).write.parquet(output)
    table = latest.latest_indicators_table(
        new_table("latest", schemas.dated(schemas.INDICATORS_SCHEMA), "year")
    )
    row_counts = []
    pace = replace(
        Pace.by_files(1), after_batch=lambda _: row_counts.append(table.read().count())
    )
    with counting_rows(spark) as metrics:
        bronze_df = read_table_stream(spark, output, ECONOMY_BRONZE, pace)
        latest.keep_latest_figures(
            bronze_df, economy.normalise, table, checkpoint, pace
        )
    assert row_counts == pytest.approx(range(2000, 32_001, 2000), abs=50)
    # Rewriting the table for each batch would write 8.5 times the input.
    assert len(rows) <= metrics["wrote"] < 4 * len(rows)


def test_new_checkpoint_overrides_batches_appended_by_old_checkpoint(
    spark, frame, new_table
):
    base_table = new_table(
        "means", spark.range(0).selectExpr("id", "id AS value").schema
    )
    base_table.replace(spark.range(10_000).selectExpr("id", "id AS value"))
    table = MergeOnReadTable(base_table, ["id"])
    for load, value in [
        (Load("old", 5), 9),
        (Load("old", 6), 8),
        (Load("old", 6), 99),
        (Load("new", 0), 7),
    ]:
        table.add(frame([(1, value), (load.number, value)], base_table.schema), load)
    assert_rows(table.read().filter("id != value"), [(1, 7), (0, 7), (5, 9), (6, 8)])


def test_processing_time_stream_ingests_late_rows_until_stopped(
    spark, arrive, new_table, checkpoint
):
    table = latest.latest_indicators_table(
        new_table("latest", schemas.dated(schemas.INDICATORS_SCHEMA), "year")
    )
    written_batches = Queue()
    pace = replace(Pace().repeating("1 second"), after_batch=written_batches.put)
    bronze_df = arrive(
        ECONOMY_BRONZE,
        economy_row(value="1", ingestion_date=day(9)),
        economy_row(country_iso3=None),
    )
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            latest.keep_latest_figures,
            bronze_df,
            economy.normalise,
            table,
            checkpoint,
            pace,
        )
        try:
            written_batches.get(timeout=120)
            late_rows = (
                economy_row(value="7"),
                economy_row(year="2011"),
                economy_row(year="2011", value="2"),
            )
            arrive(ECONOMY_BRONZE, *late_rows)
            written_batches.get(timeout=120)
        finally:
            stop_stream(spark, checkpoint)
        stream_future.result()
    assert_rows(
        table.read(), [("E.1", "AA", 2010, 1, day(9)), ("E.1", "AA", 2011, 2, day(1))]
    )


def test_running_means_do_not_double_count_rows(arrive, new_table, checkpoint):
    table = latest.running_means_table(new_table("gold", schemas.GOLD_HEALTH_SCHEMA))
    indicator = schemas.LIFE_EXPECTANCY
    for batch in (
        [(indicator, None, 2000, 60.0), (indicator, "AA", 2000, 70.0)],
        [(indicator, None, 2000, 0.0)] * 2,
    ):
        stop_and_restart(
            partial(
                latest.keep_gold_health,
                arrive(schemas.INDICATORS_SCHEMA, *batch),
                table,
                checkpoint,
            )
        )
    assert_rows(
        table.read().select("country", "whosis_000001", "hwf_0001"),
        [(None, 20, 0), ("AA", 70, 0)],
    )


def test_load_counts_include_late_rows_once(spark, arrive, checkpoint, output):
    for overrides in (
        {"gho_code": "#tag", "ingestion_date": day(20)},
        {"country_code": None},
    ):
        health_df = arrive(HEALTH_BRONZE, health_row(**overrides), table="health")
        economy_df = arrive(ECONOMY_BRONZE, economy_row(value=None), table="economy")
        stop_and_restart(
            partial(monitors.count_loads, health_df, economy_df, output, checkpoint)
        )
    assert_rows(
        VersionedTable(spark, output).read(),
        [
            ("who", day(20), 1, 1, 0, 0),
            ("who", day(1), 1, 0, 1, 0),
            ("wb", day(1), 2, 0, 0, 2),
        ],
    )


def test_deduplication_state_persists_across_restarts(
    spark, arrive, checkpoint, output
):
    schema = schemas.text_schema(["a", "b"])
    for batch in (
        [("x", None), ("x", None), ("y", "1")],
        [("x", None), ("y", "1 "), (None, None)],
    ):
        stop_and_restart(
            partial(
                monitors.pass_on_once,
                arrive(schema, *batch),
                schema.names,
                output,
                checkpoint,
            )
        )
    assert_rows(
        spark.read.parquet(output).select(*schema.names),
        [("x", None), ("y", "1"), ("y", "1 "), (None, None)],
    )


def test_alerts_use_nonzero_mean_and_are_not_duplicated_on_restart(
    spark, frame, arrive, checkpoint, output
):
    stored_rows = [("E.1", "AA", 2010, value) for value in (0.0, -90.0, -110.0)]
    stored_df = frame(
        stored_rows + [("E.1", f"C{i}", 2010, 0.0) for i in range(100)],
        schemas.INDICATORS_SCHEMA,
    )
    descriptions_df = frame(
        [("E.1", "a"), ("E.1", "b"), ("E.1", None)], schemas.DESCRIPTIONS_SCHEMA
    )
    rows = [economy_row(value=value) for value in ("-110", "-111", "-111", "NaN")] + [
        economy_row(country_iso3="C1")
    ]
    bronze_df = arrive(ECONOMY_BRONZE, *rows)
    stop_and_restart(
        partial(
            monitors.alert_on_revisions,
            bronze_df,
            stored_df,
            descriptions_df,
            output,
            checkpoint,
        )
    )
    alerts_df = spark.read.parquet(output).select(*schemas.REVISION_ALERTS_SCHEMA.names)
    assert_rows(alerts_df, [("E.1", "b", "AA", 2010, day(1), -111, -100)] * 2)


def test_file_and_byte_limits_are_mutually_exclusive():
    assert (Pace.by_files().max_files, Pace.by_bytes().max_bytes) == (10, 10 * 2**20)
    with pytest.raises(ValueError, match="not by both"):
        Pace(max_files=1, max_bytes=1)
