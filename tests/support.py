"""Helpers for comparing Spark results with DuckDB and with hand-written rows."""

import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import SEEK_END, StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def collect_rows(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert collect_rows(df) == Counter(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan from ``explain``; this is the final adaptive plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the block's task metrics from Spark's event log.

    ``read``, ``shuffled`` and ``wrote`` are row counts. ``peak_bytes`` is the highest peak execution memory
    (used for sorts, aggregations and joins) of any single task.
    """
    (path,) = Path(spark.conf.get("spark.eventLog.dir")).glob(
        f"{spark.sparkContext.applicationId}*"
    )
    listener_bus = spark._jsc.sc().listenerBus()
    totals = Counter()
    listener_bus.waitUntilEmpty()
    with path.open("rb") as log:
        log.seek(0, SEEK_END)
        yield totals
        listener_bus.waitUntilEmpty()
        for line in log:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and (
                metrics := json.loads(line).get("Task Metrics")
            ):
                totals["read"] += metrics["Input Metrics"]["Records Read"]
                totals["shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals["wrote"] += metrics["Output Metrics"]["Records Written"]
                totals["peak_bytes"] = max(
                    totals["peak_bytes"], metrics["Peak Execution Memory"]
                )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by discarding all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an exported dataset."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the SQL result, within floating-point tolerance."""
    assert_tables_equal(df.toArrow(), run_sql(sql, data_dir))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    actual = _strip_time_zones(actual)
    expected = _strip_time_zones(expected)
    assert actual.schema == expected.schema, f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _strip_time_zones(table: pa.Table) -> pa.Table:
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
