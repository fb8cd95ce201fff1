"""Skew-resistant sorting, ranking and running totals that split large groups and ties across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    rank,
    spark_partition_id,
)

from vitalake.operators.lookup import lookup
from vitalake.scratch import materialise

# Maximum group size to rank in a single task.
MAX_WINDOW_ROWS = 1_000_000


def sort_evenly(rows: DataFrame, *columns: str) -> DataFrame:
    """Sort ascending, breaking ties by input partition ID so that equal values can span multiple tasks."""
    return rows.orderBy(*columns, spark_partition_id())


def rank_in_window(
    rows: DataFrame, group: Sequence[str], column: str, *, descending: bool = False
) -> DataFrame:
    """Add each row's ``rank`` by ``column`` within its group (ties share a rank) and the ``group_size``.

    Each group is processed by one task, so use this only for groups known to have at most ``MAX_WINDOW_ROWS`` rows.
    """
    rank_window = Window.partitionBy(*group).orderBy(
        desc(column) if descending else asc(column)
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "rank": rank().over(rank_window).cast("long"),
            "group_size": count("*").over(group_window),
        }
    )


def rank_in_slices(
    rows: DataFrame, group: Sequence[str], column: str, *, descending: bool = False
) -> DataFrame:
    """Rank like ``rank_in_window``, for groups of any size or for the whole table if ``group`` is empty.

    Ranks are derived from the cumulative row counts of the distinct values.

    ``rows`` is evaluated twice and must be deterministic, which recomputed floating-point means may not be.
    """
    sort_order = desc(column) if descending else asc(column)
    value_counts_df = rows.groupBy(*group, column).agg(count("*").alias("_rows"))
    ranks_df = running_total(value_counts_df, group, [sort_order], "_rows").select(
        *group,
        column,
        (col("total_before") + 1).alias("rank"),
        col("group_total").alias("group_size"),
    )
    return lookup(rows, ranks_df, [*group, column], nulls_match=True)


def running_total(
    rows: DataFrame,
    group: Sequence[str],
    order_cols: Sequence[Column | str],
    value_col: Column | str,
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_col`` over the preceding rows in each group, and the ``group_total``.

    Supports groups of any size. Rows are range-partitioned, and each row's total is the sum of earlier partitions
    plus the preceding rows in its own. The partitioned rows are materialised because Spark samples the range
    boundaries, which could change on re-evaluation. ``order_cols`` should leave no ties.
    """
    partitioned_df = materialise(
        rows.repartitionByRange(*group, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group)
    offsets_df = (
        partitioned_df.groupBy(*group, "_slice")
        .agg(F.sum(value_col).alias("_amount"))
        .select(
            *group,
            "_slice",
            sum_before("_amount", group_window.orderBy("_slice")).alias(
                "_in_earlier_slices"
            ),
            F.sum("_amount").over(group_window).alias("group_total"),
        )
    )
    partition_window = Window.partitionBy(*group, "_slice").orderBy(*order_cols)
    local_totals_df = partitioned_df.withColumn(
        "total_before", sum_before(value_col, partition_window)
    )
    return (
        lookup(local_totals_df, offsets_df, [*group, "_slice"], nulls_match=True)
        .withColumn("total_before", col("_in_earlier_slices") + col("total_before"))
        .drop("_slice", "_in_earlier_slices")
    )


def sum_before(value_col: Column | str, window: WindowSpec) -> Column:
    """Sum the preceding rows of an ordered window, returning 0 for the first row."""
    return coalesce(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
