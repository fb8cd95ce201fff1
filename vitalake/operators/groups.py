"""Per-group aggregates and maximum rows for data with skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, struct, xxhash64

from vitalake.functions.names import quote
from vitalake.operators.lookup import lookup

# Approximate row count at which a group is considered hot. Hot groups are never shuffled into a single partition.
HOT_GROUP_ROWS = 200_000

# Only the largest groups are treated as hot. Any other group holds less than 1 / MAX_HOT_GROUPS of the rows.
MAX_HOT_GROUPS = 10_000

# Sampled rows needed to flag a group as hot. At 40, a group twice the threshold is missed once in a million times.
_SAMPLES_PER_HOT_GROUP = 40


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    cluster_by: str | None = None,
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add per-group ``aggregates`` to every row, treating null keys as equal.

    Regular groups use one shuffle and a window. Rows of hot groups are not shuffled: they are aggregated map-side,
    and the small result is broadcast back. Sampling only selects the strategy; both produce the same rows.

    If ``cluster_by`` names the first key, the output is clustered and sorted by it, ready for a partitioned write.
    """
    key_cols = [quote(key) for key in keys]

    def with_window_aggregates(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*key_cols)
        if cluster_by:
            num_buckets = max(
                int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4, 1
            )
            df = df.withColumn("_bucket", pmod(key_hash(keys), lit(num_buckets)))
            df, window = df.repartition(
                quote(cluster_by), "_bucket"
            ), Window.partitionBy(*key_cols, "_bucket")
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        ).drop("_bucket")

    hot_hashes = find_hot_key_hashes([rows], keys, hot_group_rows)
    if not hot_hashes:
        return with_window_aggregates(rows)
    is_hot = key_hash(keys).isin(hot_hashes)
    return with_window_aggregates(rows.filter(~is_hot)).unionByName(
        with_broadcast_totals(rows.filter(is_hot), keys, aggregates)
    )


def with_broadcast_totals(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-group ``aggregates`` with a broadcast join, without shuffling ``rows``. Intended for few groups."""
    aggregated_df = rows.groupBy(*map(quote, keys)).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return lookup(rows, broadcast(aggregated_df), keys, nulls_match=True)


def max_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum ``order_cols`` tuple for each key, aggregating map-side before the shuffle.

    Spark uses a sort-based aggregate for this maximum. Grouping by a hash first avoids most string comparisons.
    """
    max_struct = F.max(struct(*map(quote, order_cols))).alias("_best")
    return (
        rows.groupBy(key_hash(keys), *map(quote, keys))
        .agg(max_struct)
        .select(*map(quote, keys), "_best.*")
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. Collisions are rare but possible."""
    return xxhash64(*map(quote, keys))


def find_hot_key_hashes(
    dfs: Sequence[DataFrame], keys: Sequence[str], hot_group_rows: int
) -> list[int]:
    """Return the ``key_hash`` of each hot group, estimated from a combined sample of ``dfs``."""
    min_samples = min(_SAMPLES_PER_HOT_GROUP, hot_group_rows)
    sample_dfs = (
        df.sample(min_samples / hot_group_rows, seed=0).select(
            key_hash(keys).alias("hash")
        )
        for df in dfs
    )
    counts_df = reduce(DataFrame.union, sample_dfs).groupBy("hash").count()
    hot_groups = (
        counts_df.filter(col("count") >= min_samples)
        .orderBy(desc("count"))
        .take(MAX_HOT_GROUPS)
    )
    return [hash_value for hash_value, _ in hot_groups]
