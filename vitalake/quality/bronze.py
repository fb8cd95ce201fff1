"""Data quality checks for bronze rows that cleaning and parsing would silently drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    map_keys,
    map_values,
    posexplode_outer,
)

from vitalake.feeds import overdoses
from vitalake.feeds.rules import KEPT, KEPT_AS_ZERO
from vitalake.functions.csv_text import is_hxl_tag
from vitalake.operators.partitioning import rebalance_for_write
from vitalake.schemas import INGESTION_DATE
from vitalake.session import run_in_parallel
from vitalake.sources.folders import (
    query_csv_folder,
    query_table_folder,
    write_csv_folder,
)


def audit_row_outcomes(
    bronze_df: DataFrame, outcome: Column, group_col: str, quarantine_path: str
) -> DataFrame:
    """Count rows by ``group_col`` and the feed's cleaning ``outcome``, and quarantine the rejected rows."""
    classified_df = bronze_df.withColumn("outcome", outcome)
    classified_df.filter(~col("outcome").isin(KEPT, KEPT_AS_ZERO)).write.parquet(
        quarantine_path
    )
    return classified_df.groupBy(group_col, "outcome").agg(
        count("*").alias("row_count")
    )


def count_document_errors(documents_df: DataFrame) -> DataFrame:
    """Count malformed overdose documents and undated, ragged or orphaned variables per ingestion date.

    A variable is ragged if its arrays are missing or differ in length, and orphaned if it references an entity
    missing from its document's entity map.
    """
    parsed_df = documents_df.select(
        INGESTION_DATE,
        map_keys(overdoses.parse_entity_map()).alias("listed"),
        map_values(overdoses.parse_variable_map()).alias("members"),
    )
    variables_df = parsed_df.select(
        INGESTION_DATE,
        "listed",
        col("members").isNull().alias("unreadable"),
        posexplode_outer("members").alias("position", "variable"),
    )
    is_first_document_row = coalesce("position", lit(0)) == 0
    is_variable = col("position").isNotNull()
    entity_count, year_count, value_count = (
        array_size(col("variable")[name]) for name in overdoses.POINT_ARRAY_FIELDS
    )
    lengths_match = coalesce(
        (entity_count == year_count) & (year_count == value_count), lit(False)
    )
    unknown_entities = array_compact(
        array_except("variable.entities", coalesce("listed", array()))
    )
    return variables_df.groupBy(INGESTION_DATE).agg(
        count_if(is_first_document_row).alias("document_count"),
        count_if(is_first_document_row & col("listed").isNull()).alias(
            "bad_entity_maps"
        ),
        count_if("unreadable").alias("bad_variable_maps"),
        count_if(is_variable).alias("variable_count"),
        count_if(is_variable & col("variable.updatedAt").isNull()).alias(
            "undated_variables"
        ),
        count_if(is_variable & ~lengths_match).alias("ragged_variables"),
        count_if(array_size(unknown_entities) > 0).alias("orphan_variables"),
    )


def export_and_compare(
    economy_df: DataFrame, csv_path: str, table_path: str
) -> DataFrame:
    """Export bronze economy rows as CSV and as Parquet, and return daily totals from each for reconciliation."""
    spark = economy_df.sparkSession
    writer = rebalance_for_write(economy_df, INGESTION_DATE).write.partitionBy(
        INGESTION_DATE
    )
    run_in_parallel(
        spark,
        lambda: write_csv_folder(economy_df, csv_path),
        lambda: writer.parquet(table_path),
    )

    def compute_daily_totals(storage: str, df: DataFrame) -> DataFrame:
        day = col(INGESTION_DATE).cast("date").alias(INGESTION_DATE)
        return df.groupBy(lit(storage).alias("storage"), day).agg(
            count("*").alias("row_count"),
            count_if(is_hxl_tag(col("indicator_code"))).alias("tag_rows"),
            F.sum(length(concat_ws("", "country_name", "indicator_name"))).alias(
                "name_chars"
            ),
        )

    if economy_df.isEmpty():
        # An empty partitioned write produces no data files to infer the schema from.
        return compute_daily_totals("table", economy_df)
    csv_df = query_csv_folder(spark, csv_path)
    table_df = query_table_folder(spark, table_path)
    return compute_daily_totals("csv", csv_df).union(
        compute_daily_totals("table", table_df)
    )
