"""Tests for load boundaries and for per-load merge, rollback and incremental refresh jobs, using synthetic rows."""

from dataclasses import replace
from functools import partial, reduce
from itertools import count
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    day,
    deaths_row,
    economy_row,
    health_row,
    overdose_row,
    variable,
    write_export,
)
from tests.support import assert_rows, counting_rows, collect_rows
from vitalake import cli
from vitalake.maintenance import journal
from vitalake.operators.groups import with_group_totals
from vitalake.plans import incremental, jobs, trial
from vitalake.plans.lake import Lake
from vitalake.schemas import INDICATORS_SCHEMA, LIFE_EXPECTANCY
from vitalake.sources.datasets import read_table
from vitalake.streaming import refine
from vitalake.streaming.drill import PlannedStop
from vitalake.streaming.runner import ONE_LOAD, Pace
from vitalake.tables.newest import get_batch_backlog
from vitalake.tables.versioned import VersionedTable

ALAND = {1: ("Aland", "AA")}
GDP = "NY.GDP.PCAP.CD"

# Per feed: bronze rows that would overwrite each other as separate loads, and the expected result as a single load.
SINGLE_LOAD_CASES = {
    "who": (
        [health_row(numeric=value) for value in "321"],
        [("H1", "AA", 2010, value) for value in (1, 2, 3)],
    ),
    "wb": (
        [economy_row(value=value) for value in "321"],
        [("E.1", "AA", 2010, value) for value in (1, 2, 3)],
    ),
    "overdose": (
        [
            overdose_row(
                ALAND, variable("Opioid", "2021-01-01T00:00:00Z", (1, 2000, 5))
            ),
            overdose_row({}, variable("Alcohol", None, (1, 2000, 6))),
            overdose_row(
                ALAND, variable("Opioid", "2020-01-01T00:00:00Z", (1, 2000, 9))
            ),
        ],
        [deaths_row("Aland", "AA", 2000, opioids=5, alcohol=6)],
    ),
}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.open(spark, str(tmp_path), f"test_{uuid4().hex}")


@pytest.fixture
def arrive(lake, frame):
    """Return a function that appends rows to a feed's bronze table as a single file."""

    def append_to_bronze(feed: str, *rows: tuple) -> None:
        frame(rows, lake.bronze(feed).schema).coalesce(1).write.parquet(
            lake.bronze(feed).path, "append"
        )

    return append_to_bronze


@pytest.fixture(params=SINGLE_LOAD_CASES)
def feed(request, arrive):
    """Seed a feed's bronze table with one file per row and return the feed name."""
    for row in SINGLE_LOAD_CASES[request.param][0]:
        arrive(request.param, row)
    return request.param


@pytest.fixture
def run(lake):
    return lambda *args: cli.main(
        [*args, "--base-path", lake.base_path, "--database", lake.database]
    )


def stop(*_) -> None:
    raise PlannedStop


def merged_by_hand(stored: list[tuple], load: list[tuple]) -> list[tuple]:
    """Upsert (country, value, day) rows into stored (country, value) rows, as a pure Python reference."""
    existing_keys = {country for country, _ in stored} - {None}
    latest = {
        country: value
        for country, value, _ in sorted(load, key=lambda row: (row[2], row[1]))
    }
    updated = [
        (country, latest.get(country, value) if country in existing_keys else value)
        for country, value in stored
    ]
    return updated + [
        (country, value) for country, value, _ in load if country not in existing_keys
    ]


def assert_single_load_result(lake: Lake, feed: str) -> None:
    assert_rows(
        (lake.overdoses if feed == "overdose" else lake.indicators).read(),
        SINGLE_LOAD_CASES[feed][1],
    )


@pytest.mark.parametrize(
    "pace",
    [ONE_LOAD, Pace.by_files(1), Pace.by_bytes(100)],
    ids=["whole", "files", "bytes"],
)
def test_run_merges_as_single_load_regardless_of_batch_size(spark, lake, feed, pace):
    batches = []
    for _ in range(2):
        jobs.run_silver(
            spark,
            lake.base_path,
            lake.database,
            feed,
            replace(pace, after_batch=batches.append),
        )
    assert len(batches) == (3 if pace.limited else 1)
    assert_single_load_result(lake, feed)


def test_rerun_recovers_from_failure_between_staging_and_merge(lake, feed, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(PlannedStop):
        patched.setattr(VersionedTable, "merge", stop)
        jobs.refine_feed(lake, feed, Pace.by_files(1))
    jobs.refine_feed(lake, feed, Pace.by_files(1))
    assert_single_load_result(lake, feed)


def test_run_without_batch_limit_includes_batches_staged_by_interrupted_run(lake, feed):
    with pytest.raises(StreamingQueryException):
        jobs.refine_feed(lake, feed, Pace(max_files=1, after_batch=stop))
    jobs.refine_feed(lake, feed)
    assert_single_load_result(lake, feed)


def test_partially_committed_load_is_merged_once_per_table(lake, arrive, monkeypatch):
    arrive("wb", economy_row(country_iso3=None))
    with monkeypatch.context() as patched, pytest.raises(PlannedStop):
        patched.setattr(refine, "merge_descriptions", stop)
        jobs.refine_feed(lake, "wb", Pace.by_files(1))
    arrive("wb", economy_row(indicator_code="E.2"))
    jobs.refine_feed(lake, "wb", Pace.by_files(1))
    assert_rows(
        lake.indicators.read(), [("E.1", None, 2010, 1.5), ("E.2", "AA", 2010, 1.5)]
    )
    assert_rows(lake.descriptions.read(), [("E.1", "Tractors"), ("E.2", "Tractors")])


def test_recurring_silver_job_rejects_batch_limit(lake):
    with pytest.raises(ValueError, match="no batch limit"):
        jobs.refine_feed(lake, "wb", Pace.by_files(1).repeating())


def test_merge_day_combines_both_feeds_into_one_load_and_is_idempotent(
    lake, frame, arrive, run
):
    lake.indicators.create().replace(
        frame(
            [("H1", "AA", 2010, 0.0)] * 2 + [("H1", "BB", 2010, 7.0)], INDICATORS_SCHEMA
        )
    )
    arrive(
        "who", health_row(numeric="2"), health_row(numeric="9", ingestion_date=day(2))
    )
    arrive(
        "wb",
        economy_row(indicator_code="H1", value="3"),
        economy_row(country_iso3=None, value="1e50"),
    )
    for date in ("2024-03-01", "2024-03-01", "2024-03-20"):
        run("merge-day", "--day", date)
    expected = [
        ("H1", "AA", 2010, 3),
        ("H1", "AA", 2010, 3),
        ("H1", "BB", 2010, 7),
        ("E.1", None, 2010, float("inf")),
    ]
    assert_rows(lake.indicators.read(), expected)
    assert lake.indicators.snapshot().version == 2


def test_rollback_matches_merging_only_remaining_loads(lake, frame, arrive, run):
    def merge_load(*rows: tuple) -> None:
        arrive(
            "wb",
            *(
                economy_row(country_iso3=country, value=str(value))
                for country, value in rows
            ),
        )
        run("silver-journalled", "--feed", "wb")

    def assert_silver(*expected: tuple) -> None:
        assert_rows(lake.indicators.read().select("country", "value"), expected)

    lake.indicators.create().replace(
        frame([("E.1", "OLD", 2010, 1.0), ("E.1", "OLD", 2010, 2.0)], INDICATORS_SCHEMA)
    )
    merge_load(("FIRST", 10), (None, 11))
    merge_load(("OLD", 20), ("FIRST", 21), ("NEW", 22), ("ONLY", 23), (None, 24))
    merge_load(("NEW", 30), ("NEW", 31), (None, 32))
    run("withdraw", "--feed", "wb", "--load", "2")
    run("silver-journalled", "--feed", "wb")
    assert_silver(
        ("OLD", 1),
        ("OLD", 2),
        ("FIRST", 10),
        ("NEW", 30),
        ("NEW", 31),
        (None, 11),
        (None, 32),
    )

    merge_load(("NEW", 40), ("OLD", 41))
    run("withdraw", "--feed", "wb", "--load", "3")
    assert_silver(("OLD", 41), ("OLD", 41), ("FIRST", 10), ("NEW", 40), (None, 11))
    assert lake.bronze_rows("wb").count() == 12
    with pytest.raises(ValueError, match="no load 9"):
        run("withdraw", "--feed", "wb", "--load", "9")


def test_rollback_handles_null_duplicate_and_hot_keys_and_empty_load(
    spark, lake, frame, arrive, monkeypatch
):
    stored = [("OLD", 1.0), ("OLD", 1.0), (None, 2.0), ("", 3.0)]
    loads = {
        1: [
            ("NEW", 10, 1),
            ("NEW", 10, 1),
            ("OLD", 11, 1),
            (None, 12, 1),
            (None, 12, 1),
        ],
        2: [],
        3: [
            ("NEW", 31, 1),
            ("NEW", 30, 2),
            ("NEW", 29, 2),
            ("OLD", 33, 1),
            ("OLD", 32, 2),
            (None, 34, 1),
            ("", 35, 1),
        ],
    }
    lake.indicators.create().replace(
        frame(
            [("E.1", country, 2010, value) for country, value in stored],
            INDICATORS_SCHEMA,
        )
    )
    for load in loads.values():
        rows = (
            economy_row(country_iso3=code, value=str(value), ingestion_date=day(d))
            for code, value, d in load
        )
        arrive("wb", economy_row(indicator_code=None), *rows)
        jobs.run_journalled_silver(spark, lake.base_path, lake.database, "wb")

    monkeypatch.setattr(
        journal, "with_group_totals", partial(with_group_totals, hot_group_rows=4)
    )
    for load_number in (2, 1, 3):
        del loads[load_number]
        rolled_back_df = jobs.roll_back_load(
            spark, lake.base_path, lake.database, "wb", load_number
        )
        assert_rows(
            rolled_back_df.select("country", "value"),
            reduce(merged_by_hand, loads.values(), stored),
        )


def test_rollback_computes_affected_keys_and_history_once(
    spark, lake, frame, arrive, configure
):
    countries = [f"C{i}" for i in range(1000)]
    lake.indicators.create().replace(
        frame([("E.1", country, 2010, 0.0) for country in countries], INDICATORS_SCHEMA)
    )
    for value in "12":
        arrive(
            "wb",
            *(economy_row(country_iso3=country, value=value) for country in countries),
        )
        jobs.run_journalled_silver(spark, lake.base_path, lake.database, "wb")

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with counting_rows(spark) as row_counts:
        rolled_back_df = jobs.roll_back_load(
            spark, lake.base_path, lake.database, "wb", 1
        )
    assert_rows(rolled_back_df, [("E.1", country, 2010, 2) for country in countries])
    assert row_counts["read"] < 8 * len(countries)
    assert row_counts["shuffled"] < 11 * len(countries)


def test_incremental_refresh_updates_gold_and_recovers_after_failure(
    spark, lake, frame, arrive, run, monkeypatch
):
    def refresh() -> None:
        run("refresh-touched", "--run-number", str(next(run_numbers)))

    run_numbers = count(1)
    stored = [
        (LIFE_EXPECTANCY, country, 2010, 60.0) for country in ("AA", "BB", None)
    ] + [(GDP, "AA", 2010, 5.0)]
    lake.indicators.create().replace(frame(stored, INDICATORS_SCHEMA))
    arrive(
        "who",
        health_row(gho_code=LIFE_EXPECTANCY, numeric="70"),
        health_row(country_code="BB"),
    )
    refresh()
    arrive("who", health_row(gho_code=LIFE_EXPECTANCY, country_code=None, numeric="80"))
    with monkeypatch.context() as patched, pytest.raises(PlannedStop):
        patched.setattr(incremental, "run_stream", stop)
        refresh()
    arrive("wb", economy_row(indicator_code=GDP, country_iso3="CC", value="9"))
    refresh()
    gold_df = spark.table(f"{lake.database}.gold_health_indicators")
    assert_rows(
        gold_df.select("country", "whosis_000001", "ny_gdp_pcap_cd", "last_run"),
        [("AA", 70, 5, 1), ("BB", 60, 0, 0), (None, 70, 0, 2), ("CC", 0, 9, 3)],
    )


@pytest.mark.parametrize("pace", [ONE_LOAD, Pace.by_files(1)], ids=["whole", "files"])
def test_refresh_rewrites_silver_once_for_both_feeds(spark, lake, frame, arrive, pace):
    stored = [("H1", f"C{i}", 2010, 1.0) for i in range(5000)]
    lake.indicators.create().replace(frame(stored, INDICATORS_SCHEMA))
    arrive("who", health_row(country_code="C0", numeric="2"))
    arrive("wb", economy_row(indicator_code=GDP, value="3"))
    with counting_rows(spark) as row_counts:
        for run_number in (1, 2):
            gold_df = incremental.refresh_touched(
                spark, lake.base_path, lake.database, run_number, pace
            )
    assert_rows(
        lake.indicators.read(),
        [("H1", "C0", 2010, 2), (GDP, "AA", 2010, 3), *stored[1:]],
    )
    assert_rows(gold_df.select("country", "ny_gdp_pcap_cd", "last_run"), [("AA", 3, 1)])
    assert row_counts["wrote"] < 1.1 * len(stored)
    assert row_counts["read"] < 4.1 * len(stored)
    assert get_batch_backlog(lake.indicators).loads() == []


def test_weekly_loads_are_complete_and_ordered_and_scan_export_once(
    spark, lake, tmp_path_factory
):
    exported_rows = [
        economy_row(ingestion_date=day(d)) for d in (1, 7, 7, 8, 14, 22, 31)
    ]
    data_dir = write_export(tmp_path_factory.mktemp("export"), wb_bronze=exported_rows)
    bronze = read_table(spark, data_dir, "wb_bronze")
    weekly_loads = trial.simulate_weekly_loads(lake, data_dir, ["wb"], 4)
    rows_read = 0
    for week, last_day in enumerate([7, 14, 21, 31], 1):
        with counting_rows(spark) as row_counts:
            assert next(weekly_loads) == week
        rows_read += row_counts["read"]
        assert collect_rows(lake.bronze_rows("wb")) == collect_rows(
            bronze.filter(bronze.ingestion_date <= day(last_day))
        )
    assert list(weekly_loads) == []
    assert rows_read == len(exported_rows)
