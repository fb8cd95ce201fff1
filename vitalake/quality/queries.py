"""Data quality checks on an exported dataset. Quarantined records are written to the shared scratch directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitalake.feeds import economy, health
from vitalake.feeds.gold import all_indicators, pivot_gold_indicators
from vitalake.operators.partitioning import spread
from vitalake.operators.profile import profile_columns
from vitalake.quality import bronze, files, gold, lineage, merges
from vitalake.schemas import INGESTION_DATE
from vitalake.scratch import scratch_path
from vitalake.sources.datasets import (
    read_landed_files,
    read_silver,
    read_table,
    table_path,
)
from vitalake.sources.inference import infer_csv_column_types, infer_json_field_types


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of both CSV feeds from all their files."""
    return infer_csv_column_types(
        spread(read_landed_files(spark, data_dir, "who", "wb"))
    )


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each top-level field in the overdose documents."""
    return infer_json_field_types(
        spread(read_landed_files(spark, data_dir, "overdose"))
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which CSV columns are missing from some files or change position between files."""
    return files.detect_header_drift(read_landed_files(spark, data_dir, "who", "wb"))


def landing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag CSV files that are empty or have records whose field count differs from the header."""
    files_df = spread(read_landed_files(spark, data_dir, "who", "wb"))
    return files.check_records(files_df, scratch_path(spark, "quarantined-lines"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under a new name."""
    return files.find_duplicate_files(
        read_landed_files(spark, data_dir, "who", "wb", "overdose")
    )


def who_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze health rows by ingestion date and validation outcome."""
    bronze_df = read_table(spark, data_dir, "who_bronze")
    return bronze.audit_row_outcomes(
        bronze_df,
        health.outcome(),
        INGESTION_DATE,
        scratch_path(spark, "quarantined-who"),
    )


def wb_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze economy rows by indicator and validation outcome."""
    bronze_df = read_table(spark, data_dir, "wb_bronze")
    return bronze.audit_row_outcomes(
        bronze_df,
        economy.outcome(),
        "indicator_code",
        scratch_path(spark, "quarantined-wb"),
    )


def overdose_document_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors in the overdose documents by ingestion date."""
    return bronze.count_document_errors(
        spread(read_table(spark, data_dir, "overdose_bronze"))
    )


def query_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the economy rows as CSV and as a table, then query both by path to reconcile them."""
    export_dir = scratch_path(spark, "economy-export")
    return bronze.export_and_compare(
        read_table(spark, data_dir, "wb_bronze"),
        f"{export_dir}/csv",
        f"{export_dir}/table",
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts per column of the bronze CSV tables and the silver fact tables."""
    profiles = (
        profile_columns(spark.read.parquet(table_path(data_dir, name))).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("who_bronze", "wb_bronze", "stored_indicators", "stored_overdoses")
    )
    return reduce(DataFrame.union, profiles)


def merge_ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge keys where multiple pending health rows would update the same silver row."""
    source_df = health.normalise(read_table(spark, data_dir, "who_bronze"))
    return merges.find_ambiguous_keys(
        source_df, read_table(spark, data_dir, "stored_indicators")
    )


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes from merging the pending economy rows into silver."""
    source_df = economy.normalise(
        read_table(spark, data_dir, "wb_bronze"), INGESTION_DATE
    )
    return merges.build_change_log(
        source_df, read_table(spark, data_dir, "stored_indicators")
    )


def gold_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the country-year keys dropped by the gold join."""
    return gold.find_unmatched_keys(*read_silver(spark, data_dir))


def gold_filled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed values and zero-filled missing values in gold."""
    return gold.filled_cells(read_table(spark, data_dir, "stored_indicators"))


def gold_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each gold indicator value to its source files and their contributions."""
    files_by_feed = {
        feed: spread(read_landed_files(spark, data_dir, feed)) for feed in ("who", "wb")
    }
    return lineage.compute_file_contributions(files_by_feed)


def gold_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (country name, year) keys shared by multiple countries, which overwrite each other in gold."""
    return gold.find_name_collisions(*read_silver(spark, data_dir))


def gold_refresh_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the existing gold values that the next refresh would fill, zero out or revise."""
    indicators_df, overdoses_df = read_silver(spark, data_dir)
    features_df = all_indicators(pivot_gold_indicators(indicators_df), overdoses_df)
    return gold.preview_gold_refresh(
        features_df, read_table(spark, data_dir, "stored_gold")
    )
