"""Maintenance operations for the silver indicator table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from vitalake.schemas import INDICATOR_KEY
from vitalake.streaming.refine import INDICATOR_MERGE
from vitalake.tables.versioned import VersionedTable


def backfill_years(
    table: VersionedTable, corrections: DataFrame, years: Iterable[int]
) -> None:
    """Merge corrections (with ingestion dates) for the given years without rewriting other year partitions."""
    table.merge(corrections.filter(col("year").isin(*years)), INDICATOR_MERGE)


def collapse_repeats(figures: DataFrame) -> DataFrame:
    """Deduplicate by key, averaging values so that gold is unchanged. ``merged_rows`` counts each key's input rows."""
    return figures.groupBy(*INDICATOR_KEY).agg(
        avg("value").cast("float").alias("value"), count("*").alias("merged_rows")
    )


def compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the row count and mean value in each snapshot, for every key present in either."""
    combined = before.withColumn("side", lit("before")).unionByName(
        after.withColumn("side", lit("after"))
    )
    side_filters = {side: col("side") == side for side in ("before", "after")}
    return combined.groupBy(*INDICATOR_KEY).agg(
        *(
            count_if(condition).alias(f"rows_{side}")
            for side, condition in side_filters.items()
        ),
        *(
            avg(when(condition, col("value"))).alias(f"mean_{side}")
            for side, condition in side_filters.items()
        ),
    )
