"""Repartitioning helpers for expensive transformations and partitioned writes."""

from pyspark.sql import DataFrame

from vitalake.session import default_settings

# Each task keeps a writer open per output partition and falls back to sorting only when it reaches this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "5"}


def spread(df: DataFrame, *, drop_repeats: bool = False) -> DataFrame:
    """Repartition rows that are expensive to decode if there are too few input files to use all cores.

    If duplicates do not affect the result, set ``drop_repeats`` to deduplicate in the same shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism:
        return (
            df.repartition(parallelism, *df.columns).distinct()
            if drop_repeats
            else df.repartition(parallelism)
        )
    return df


def rebalance_for_write(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance for a partitioned write, splitting large partitions and coalescing small ones."""
    return df.hint("rebalance", partition_by) if partition_by else df


def write_partitioned(df: DataFrame, path: str, partition_by: str | None) -> None:
    """Write partitioned Parquet, skipping the sort in tasks that write to few partitions."""
    with default_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        df.write.parquet(path, partitionBy=partition_by)
