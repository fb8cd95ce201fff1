"""Dry-run checks for merges into the silver indicator table. No data is modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from vitalake.operators.groups import key_hash
from vitalake.schemas import INDICATOR_KEY, INGESTION_DATE


def find_ambiguous_keys(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """The keys at which several arriving rows compete for the same stored rows."""
    duplicate_keys_df = (
        source_df.groupBy(*INDICATOR_KEY)
        .agg(
            count("*").alias("arriving_rows"),
            count_distinct("value").alias("distinct_values"),
        )
        .filter(col("arriving_rows") > 1)
    )
    return duplicate_keys_df.join(
        target_df.groupBy(*INDICATOR_KEY).agg(count("*").alias("stored_rows")),
        INDICATOR_KEY,
    )


def build_change_log(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Classify each source key with a non-null country as insert, update or unchanged.

    Source and target are unioned and aggregated together, which takes one shuffle and no join.
    """
    candidates_df = source_df.select(
        *INDICATOR_KEY, struct(INGESTION_DATE, "value").alias("offer")
    )
    new_value = F.max("offer")["value"]
    old_value = F.max("value")
    target_count = count("value")
    action = (
        when(target_count == 0, "insert")
        .when((F.min("value") == new_value) & (old_value == new_value), "unchanged")
        .otherwise("update")
    )
    return (
        candidates_df.unionByName(
            target_df.select(*INDICATOR_KEY, "value"), allowMissingColumns=True
        )
        .filter(col("country").isNotNull())
        .groupBy(key_hash(INDICATOR_KEY).alias("_hash"), *INDICATOR_KEY)
        .agg(
            action.alias("action"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
            target_count.alias("stored_rows"),
        )
        .filter(col("new_value").isNotNull())
        .drop("_hash")
    )
