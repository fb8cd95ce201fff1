"""Tests that merging loads in pairs matches sequential merges and applies each load once, using synthetic rows."""

import pytest

from tests.samples import day
from tests.support import assert_rows
from vitalake.schemas import INDICATORS_SCHEMA, dated
from vitalake.streaming.drill import PlannedStop
from vitalake.streaming.refine import INDICATOR_MERGE
from vitalake.tables.loads import Load
from vitalake.tables.paired import MergeBuffer
from vitalake.tables.versioned import VersionedTable

LOAD = dated(INDICATORS_SCHEMA)


@pytest.fixture
def table(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path), INDICATORS_SCHEMA, "year").create()
    table.replace(frame([("A", "OLD", 2010, 1.0)] * 2, INDICATORS_SCHEMA))
    return table


@pytest.fixture
def merge(table, frame):
    """Merge (country, value, day) rows for one indicator, using a new MergeBuffer per call to simulate a restart."""

    def merge_load(load: Load, indicator: str, *records: tuple) -> None:
        rows = [
            (indicator, country, 2010, float(value), day(d))
            for country, value, d in records
        ]
        MergeBuffer(table, LOAD).merge(frame(rows, LOAD), INDICATOR_MERGE, load)

    return merge_load


def assert_indicator_rows(table: VersionedTable, *expected: tuple) -> None:
    MergeBuffer(table, LOAD).flush(INDICATOR_MERGE)
    assert_rows(table.read().drop("year"), expected)


def test_loads_with_disjoint_indicators_commit_one_version_despite_replays(
    table, merge
):
    for _ in range(2):
        for _ in range(2):
            merge(
                Load("first"),
                "A",
                ("OLD", 9, 1),
                ("OLD", 2, 2),
                (None, 3, 1),
                (None, 3, 1),
            )
        merge(Load("second"), "B", ("NEW", 4, 1), ("NEW", 5, 2), (None, 6, 1))
    duplicate_rows = [("A", "OLD", 2), ("A", None, 3)] * 2
    assert_indicator_rows(
        table, *duplicate_rows, ("B", "NEW", 4), ("B", "NEW", 5), ("B", None, 6)
    )
    assert table.snapshot().version == 2
    assert table.snapshot().last_loads == {"first": 0, "second": 0}


def test_loads_sharing_indicator_merge_sequentially_and_recover_between_commits(
    table, merge, monkeypatch
):
    def fail_on_second_load(self, snapshot, original_commit=VersionedTable._commit):
        if snapshot.contains(Load("second")):
            raise PlannedStop
        return original_commit(self, snapshot)

    second_load_rows = [("OLD", 2, 1), ("NEW", 3, 1), (None, 4, 1)]
    merge(Load("first"), "A", ("OLD", 9, 5), ("NEW", 8, 5), ("NEW", 7, 5), (None, 6, 5))
    with monkeypatch.context() as patched, pytest.raises(PlannedStop):
        patched.setattr(VersionedTable, "_commit", fail_on_second_load)
        merge(Load("second"), "A", *second_load_rows)
    merge(Load("second"), "A", *second_load_rows)
    assert_indicator_rows(
        table, *[("A", "OLD", 2), ("A", "NEW", 3)] * 2, ("A", None, 6), ("A", None, 4)
    )


def test_unpaired_load_is_flushed_and_empty_load_is_skipped(table, merge):
    merge(Load("first"), "A")
    merge(Load("second"), "A", ("OLD", 2, 1))
    assert table.snapshot().version == 1
    assert_indicator_rows(table, *[("A", "OLD", 2)] * 2)
    assert table.snapshot().last_loads == {"second": 0}
