"""MERGE as a DataFrame operator: update matched target rows and insert unmatched source rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    raise_error,
    size,
    struct,
    to_json,
    when,
)

from vitalake.functions.names import quote
from vitalake.operators.groups import (
    HOT_GROUP_ROWS,
    find_hot_key_hashes,
    key_hash,
    with_broadcast_totals,
    with_group_totals,
)
from vitalake.operators.lookup import lookup
from vitalake.operators.partitioning import rebalance_for_write

# The target is prefiltered only if the source is within both this row count and this fraction of the target's rows.
SMALL_LOAD_MAX_ROWS = 2_000_000
SMALL_LOAD_MAX_FRACTION = 0.1

# Keys with roughly this many rows or more are treated as hot and bypass collect_list.
MAX_LISTED_ROWS = 20_000


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging source rows into a target table.

    Attributes:
        keys: The merge keys. Rows match when all of these columns are equal.
        precedence: Ordering columns for source rows with the same key. The maximum row is used for updates,
            with the written columns as tiebreakers. Nulls sort lowest.
        columns: The non-key columns to write. Defaults to all source columns.
        nulls_match: Whether keys use null-safe equality. If not, source rows with a null key are always inserted.
        only_newer: Whether to update a target row only if the selected source row is greater in the same ordering.
        strict: Whether to fail, as SQL MERGE does, when multiple source rows match a target row.
    """

    keys: Sequence[str]
    precedence: Sequence[str] = ()
    columns: Sequence[str] | None = None
    nulls_match: bool = False
    only_newer: bool = False
    strict: bool = False

    def written(self, arriving: DataFrame) -> list[str]:
        """Return the non-key source columns to write."""
        return [
            name
            for name in (arriving.columns if self.columns is None else self.columns)
            if name not in self.keys
        ]


def upsert(
    stored: DataFrame,
    arriving: DataFrame,
    rule: MergeRule,
    *,
    cluster_by: str | None = None,
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Merge ``arriving`` (the source) into ``stored`` (the target) with a single shuffle of both.

    Every matched target row, including duplicates, is updated from the highest-precedence source row. All unmatched
    source rows are inserted, and unmatched target rows are kept. Written columns missing from the target are added,
    null in untouched rows. Target columns that are not written keep their values and are null in inserted rows.

    If ``cluster_by`` names one of the keys, the same shuffle also clusters the rows for a write partitioned by it.
    """
    keys = sorted(rule.keys, key=lambda key: key != cluster_by)
    source_df, rank_cols = _prepare_ranked_load(stored, arriving, rule)

    def with_aggregates(
        combined_df: DataFrame, aggregates: dict[str, Column]
    ) -> DataFrame:
        return with_group_totals(
            combined_df,
            keys,
            aggregates,
            cluster_by=cluster_by,
            hot_group_rows=hot_group_rows,
        )

    return _merge_by_totals(
        stored, source_df, rule, rank_cols, rule.written(arriving), with_aggregates
    )


def upsert_large(
    stored: DataFrame,
    arriving: DataFrame,
    rule: MergeRule,
    *,
    task: Column,
    tasks: int,
    hot_group_rows: int = MAX_LISTED_ROWS,
) -> DataFrame:
    """Upsert without sorting the target. The source must be known to fit in memory across ``tasks`` tasks.

    Both sides are shuffled once by ``task``, a partition ID below ``tasks`` that depends only on the keys, and
    hash-joined with the source as the build side. Rows with hot keys are not shuffled.
    """
    source_df, rank_cols = _prepare_ranked_load(stored, arriving, rule)
    write_cols = rule.written(arriving)
    evolved_target_df = insert_all(stored, arriving.limit(0), rule)
    hot_hashes = find_hot_key_hashes([stored, source_df], rule.keys, hot_group_rows)
    is_hot = key_hash(rule.keys).isin(hot_hashes)

    def repartition_non_hot(df: DataFrame) -> DataFrame:
        return (
            df.filter(~is_hot)
            .withColumn("_task", task.cast("int"))
            .repartitionById(tasks, "_task")
        )

    def with_hot_aggregates(
        combined_df: DataFrame, aggregates: dict[str, Column]
    ) -> DataFrame:
        return with_broadcast_totals(combined_df.filter(is_hot), rule.keys, aggregates)

    merged_df = _merge_by_join(
        repartition_non_hot(evolved_target_df),
        repartition_non_hot(source_df),
        rule,
        rank_cols,
        write_cols,
    ).select(*map(quote, evolved_target_df.columns))
    return (
        merged_df.unionByName(
            _merge_by_totals(
                stored, source_df, rule, rank_cols, write_cols, with_hot_aggregates
            )
        )
        if hot_hashes
        else merged_df
    )


def upsert_small(
    stored: DataFrame,
    arriving: DataFrame,
    rule: MergeRule,
    *,
    cluster_by: str | None = None,
) -> DataFrame:
    """Upsert without shuffling the target. The source must be known to be small enough to broadcast.

    The highest-precedence source row per key is broadcast-joined to one scan of the target, whose rows stay in their
    partitions regardless of key skew. A second scan reads only the key columns to identify new source keys.
    """
    source_df, rank_cols = _prepare_ranked_load(stored, arriving, rule)
    write_cols = rule.written(arriving)
    key_cols = [quote(key) for key in rule.keys]

    def broadcast_join(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        return lookup(
            df, broadcast(lookup_df), rule.keys, how, nulls_match=rule.nulls_match
        )

    top_source_row = F.max(struct(*rank_cols, *map(quote, write_cols)))
    aggregates = {
        "_winner": top_source_row,
        "_known": lit(True),
        "_arrivals": count("*"),
    }
    deduplicated_df = source_df.groupBy(*key_cols).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    evolved_target_df = insert_all(stored, arriving.limit(0), rule)
    updated_df = _apply_updates(
        broadcast_join(evolved_target_df, deduplicated_df, "left"), rule, write_cols
    ).drop(*aggregates)
    matched_keys_df = broadcast_join(
        stored.select(*key_cols), source_df.select(*key_cols), "semi"
    ).distinct()
    inserts_df = rebalance_for_write(
        broadcast_join(source_df.drop(*rank_cols), matched_keys_df, "anti"), cluster_by
    )
    return updated_df.unionByName(inserts_df, allowMissingColumns=True)


def insert_all(stored: DataFrame, arriving: DataFrame, rule: MergeRule) -> DataFrame:
    """Append all source rows without a shuffle. Use when no keys can match, such as when the target is empty."""
    source_df = arriving.select(
        *_cast_to_stored_types(stored, [*rule.keys, *rule.written(arriving)])
    )
    return stored.unionByName(source_df, allowMissingColumns=True)


def prefilter_by_load_keys(
    stored: DataFrame, arriving: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter the target to rows that may match the source, or return it unchanged if the source is too large.

    The source keys are broadcast as 64-bit hashes to avoid shuffling the target.
    """
    source_count = arriving.count()
    if (
        source_count > SMALL_LOAD_MAX_ROWS
        or source_count > SMALL_LOAD_MAX_FRACTION * stored.count()
    ):
        return stored
    hashes_df = broadcast(
        arriving.select(*_cast_to_stored_types(stored, keys)).select(
            key_hash(keys).alias("_hash")
        )
    )
    return stored.join(hashes_df, key_hash(keys) == col("_hash"), "left_semi")


def _prepare_ranked_load(
    stored: DataFrame, arriving: DataFrame, rule: MergeRule
) -> tuple[DataFrame, list[str]]:
    """Return the source's merge columns in target types, with copies of its precedence columns, and those copies' names."""
    rank_exprs = {
        f"_rank_{position}": _quoted_col(name)
        for position, name in enumerate(rule.precedence)
    }
    columns = _cast_to_stored_types(stored, [*rule.keys, *rule.written(arriving)])
    return arriving.withColumns(rank_exprs).select(*columns, *rank_exprs), list(
        rank_exprs
    )


def _merge_by_totals(
    stored: DataFrame,
    source_df: DataFrame,
    rule: MergeRule,
    rank_cols: Sequence[str],
    write_cols: Sequence[str],
    with_aggregates: Callable[[DataFrame, dict[str, Column]], DataFrame],
) -> DataFrame:
    """Merge a ranked source by unioning it with the target and adding per-key aggregates to every row."""
    combined_df = stored.withColumn("_stored", lit(True)).unionByName(
        source_df, allowMissingColumns=True
    )
    is_source = col("_stored").isNull()
    aggregates = {
        "_winner": F.max(when(is_source, struct(*rank_cols, *map(quote, write_cols)))),
        "_known": F.max("_stored"),
    }
    if rule.strict:
        aggregates["_arrivals"] = count_if(is_source)
    annotated_df = with_aggregates(combined_df, aggregates)
    return _apply_updates(
        annotated_df.filter(~(is_source & _is_matched(rule))), rule, write_cols
    ).drop("_stored", *rank_cols, *aggregates)


def _merge_by_join(
    stored: DataFrame,
    source_df: DataFrame,
    rule: MergeRule,
    rank_cols: Sequence[str],
    write_cols: Sequence[str],
) -> DataFrame:
    """Merge by joining per-key arrays of source rows within each ``_task``, exploding unmatched arrays into inserts."""
    key_aliases = {key: f"_key_{position}" for position, key in enumerate(rule.keys)}
    grouped_source_df = (
        source_df.groupBy("_task", *map(quote, rule.keys))
        .agg(collect_list(struct(*rank_cols, *map(quote, write_cols))).alias("_rows"))
        .withColumns({"_winner": array_max("_rows"), "_arrivals": size("_rows")})
        .withColumnsRenamed({**key_aliases, "_task": "_load_task"})
    )
    join_conditions = [
        expr(f"{quote(key)} {'<=>' if rule.nulls_match else '='} {alias}")
        for key, alias in key_aliases.items()
    ]
    joined_df = stored.withColumn("_known", lit(True)).join(
        grouped_source_df.hint("shuffle_hash"),
        [col("_task") == col("_load_task"), *join_conditions],
        "full",
    )
    is_new = col("_known").isNull()
    exploded_df = joined_df.withColumn(
        "_new", explode_outer(when(_is_matched(rule), None).when(is_new, col("_rows")))
    )
    insert_values = {key: col(alias) for key, alias in key_aliases.items()} | {
        name: col("_new")[name] for name in write_cols
    }
    return _apply_updates(exploded_df, rule, write_cols).withColumns(
        {
            name: when(is_new, value).otherwise(_quoted_col(name))
            for name, value in insert_values.items()
        }
    )


def _apply_updates(
    df: DataFrame, rule: MergeRule, write_cols: Sequence[str]
) -> DataFrame:
    """Overwrite ``write_cols`` with the values in ``_winner`` where the rule's update condition holds."""
    top_source_row, should_update = col("_winner"), _is_matched(rule)
    if rule.only_newer:
        should_update &= top_source_row > struct(
            *map(quote, [*rule.precedence, *write_cols])
        )
    return df.withColumns(
        {
            name: when(should_update, top_source_row[name]).otherwise(_quoted_col(name))
            for name in write_cols
        }
    )


def _is_matched(rule: MergeRule) -> Column:
    """Return whether a row's key exists in both source and target, subject to the rule's null handling."""
    matched = col("_known").isNotNull() & col("_winner").isNotNull()
    if not rule.nulls_match:
        for key in rule.keys:
            matched &= _quoted_col(key).isNotNull()
    if not rule.strict:
        return matched
    key_json = to_json(struct(*map(quote, rule.keys)))
    multiple_match_error = raise_error(
        concat(lit("several arriving rows match the stored key "), key_json)
    )
    return when(matched & (col("_arrivals") > 1), multiple_match_error).otherwise(
        matched
    )


def _cast_to_stored_types(stored: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Cast source columns to the target's types, leaving columns that are not in the target unchanged."""
    target_types = {field.name: field.dataType for field in stored.schema}
    return [
        (
            _quoted_col(name).cast(target_types[name]).alias(name)
            if name in target_types
            else _quoted_col(name)
        )
        for name in columns
    ]


def _quoted_col(name: str) -> Column:
    return col(quote(name))
