"""Tests for pivoting indicators into the wide exploration table, using synthetic data."""

from tests.support import assert_rows, counting_rows
from vitalake.analytics.wide import pivot_indicators
from vitalake.schemas import INDICATORS_SCHEMA


def test_pivot_averages_values_and_fills_missing_with_zero(frame):
    rows = [
        ("C", "AA", 2000, 3.0),
        ("A", "AA", 2000, 1.0),
        ("A", "AA", 2000, 4.0),
        ("B", None, 2000, -2.0),
    ]
    rows += [("D", "AA", 2001, 7.0), ("B", "AA", 2001, None), (None, "BB", None, 9.0)]
    wide_df = pivot_indicators(frame(rows, INDICATORS_SCHEMA))
    assert wide_df.columns == ["country", "year", "A", "B", "C", "D"]
    assert_rows(
        wide_df,
        [
            ("AA", 2000, 2.5, 0, 3, 0),
            (None, 2000, 0, -2, 0, 0),
            ("AA", 2001, 0, 0, 0, 7),
            ("BB", None, 0, 0, 0, 0),
        ],
    )


def test_pivot_returns_empty_table_for_empty_input(frame):
    wide_df = pivot_indicators(frame([], INDICATORS_SCHEMA))
    assert wide_df.columns == ["country", "year"]
    assert_rows(wide_df, [])


def test_pivot_peak_memory_stays_below_dense_table_size(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    num_countries, num_indicators = 150_000, 400
    indicators_df = spark.range(num_countries, numPartitions=1).selectExpr(
        f"concat('I', id % {num_indicators}) AS indicator",
        "string(id) AS country",
        "2000 AS year",
        "float(id) AS value",
    )
    with counting_rows(spark) as metrics:
        pivot_indicators(indicators_df).write.format("noop").mode("overwrite").save()
    assert 0 < metrics["peak_bytes"] < num_countries * num_indicators * 8 / 2
