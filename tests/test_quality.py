"""Tests for the quarantine output of the data quality checks. The ragged CSV file is synthetic."""

from tests.samples import ECONOMY_BRONZE, economy_row
from tests.support import assert_rows
from vitalake.feeds import economy
from vitalake.quality import bronze, files


def test_ragged_lines_are_quarantined_with_line_numbers(spark, frame, tmp_path):
    content = '\r\na,b\r\n#tag,"x,y"\r\nshort\r\n\r\n1,2,3'
    landing_df = frame(
        [("wb", "a.csv", content)], "feed string, file_name string, content string"
    )
    quarantine_path = str(tmp_path / "quarantine")
    assert_rows(
        files.check_records(landing_df, quarantine_path),
        [("wb", "a.csv", "ragged", 3, 1, 1, 1)],
    )
    expected = [
        ("wb", "a.csv", 4, "short", "short"),
        ("wb", "a.csv", 6, "long", "1,2,3"),
    ]
    assert_rows(spark.read.parquet(quarantine_path), expected)


def test_rejected_rows_are_quarantined_with_all_columns(spark, frame, tmp_path):
    invalid_row = economy_row(year="FY2009")
    bronze_df = frame(
        [invalid_row, invalid_row, economy_row(), economy_row(value=None)],
        ECONOMY_BRONZE,
    )
    quarantine_path = str(tmp_path / "quarantine")
    counts_df = bronze.audit_row_outcomes(
        bronze_df, economy.outcome(), "indicator_code", quarantine_path
    )
    assert_rows(
        counts_df,
        [("E.1", "bad_year", 2), ("E.1", "kept", 1), ("E.1", "kept_as_zero", 1)],
    )
    assert_rows(spark.read.parquet(quarantine_path), [(*invalid_row, "bad_year")] * 2)
