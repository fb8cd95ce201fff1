"""Pre-ingestion checks for landed files. Each takes a DataFrame with one row per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    reverse,
    sha2,
    size,
    struct,
    when,
)

from vitalake.functions.csv_text import is_hxl_tag, split_raw_fields, unquote
from vitalake.functions.names import clean_header
from vitalake.operators.lookup import lookup
from vitalake.scratch import materialise
from vitalake.sources.csv_files import split_csv_lines, with_header

_FILE_KEY = ["feed", "file_name"]


def detect_header_drift(files_df: DataFrame) -> DataFrame:
    """Report each header field's cleaned name, position range and counts of files with and without it, per feed."""
    headers_df = (
        with_header(files_df)
        .groupBy("feed", "header")
        .agg(count("header").alias("files"))
    )
    header = col("header")
    fields_df = headers_df.select(
        "feed", "header", "files", explode(array_distinct(header)).alias("raw_name")
    )
    last_position = size(header) + 1 - array_position(reverse(header), col("raw_name"))
    field_stats_df = (
        fields_df.filter(col("raw_name") != "")
        .groupBy("feed", "raw_name")
        .agg(
            F.sum("files").alias("files_with"),
            F.min(array_position(header, col("raw_name")))
            .cast("int")
            .alias("first_position"),
            F.max(last_position).cast("int").alias("last_position"),
        )
    )
    return lookup(
        field_stats_df,
        headers_df.groupBy("feed").agg(F.sum("files").alias("files")),
        ["feed"],
    ).select(
        "feed",
        "raw_name",
        clean_header(col("raw_name")).alias("clean_name"),
        "files_with",
        (col("files") - col("files_with")).alias("files_without"),
        "first_position",
        "last_position",
    )


def check_records(files_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each CSV file's status and record counts. Quarantine lines whose field count differs from the header's."""
    results_df = materialise(_validate_lines(files_df))
    fault = col("fault")
    results_df.filter(fault.isNotNull()).select(
        *_FILE_KEY, "line_number", "fault", "line"
    ).write.parquet(quarantine_path)

    def sum_or_zero(col_name: str) -> Column:
        return coalesce(F.sum(col_name), lit(0))

    status = (
        when(count("records") == 0, "empty")
        .when(sum_or_zero("records") == 0, "header_only")
        .when(count(fault) > 0, "ragged")
        .otherwise("ok")
    )
    # Add a placeholder row per file so that empty files are also reported.
    all_results_df = results_df.unionByName(
        files_df.select(*_FILE_KEY), allowMissingColumns=True
    )
    return all_results_df.groupBy(*_FILE_KEY).agg(
        status.alias("status"),
        sum_or_zero("records").alias("record_count"),
        count_if(fault == "short").alias("short_records"),
        count_if(fault == "long").alias("long_records"),
        sum_or_zero("tag_rows").alias("tag_rows"),
    )


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file in the same feed, with the original's name and the landing delay.

    Each file is read once, and only its SHA-256 digest is shuffled.
    """
    digests_df = materialise(
        files_df.filter(col("content") != "").select(
            *_FILE_KEY, "landed_at", sha2("content", 256).alias("digest")
        )
    )
    originals_df = digests_df.groupBy("feed", "digest").agg(
        F.min(struct("landed_at", "file_name")).alias("original"),
        count("*").alias("files"),
    )
    return (
        lookup(
            digests_df,
            originals_df.filter(col("files") > 1),
            ["feed", "digest"],
            "inner",
        )
        .filter(col("file_name") != col("original.file_name"))
        .select(
            *_FILE_KEY,
            col("original.file_name").alias("original_file"),
            (col("landed_at") - col("original.landed_at"))
            .cast("long")
            .alias("delay_seconds"),
        )
    )


def _validate_lines(files_df: DataFrame) -> DataFrame:
    """Validate field counts in one pass. Return a row per line with a ``fault`` and a row per file for valid lines."""
    with_header_df = with_header(files_df).withColumn(
        "header_cells", array_size("header")
    )
    lines_df = split_csv_lines(with_header_df, *_FILE_KEY, "header_cells").withColumn(
        "cells", split_raw_fields(col("line"))
    )
    field_count_diff = size("cells") - col("header_cells")
    fault = (
        when(field_count_diff < 0, "short")
        .when(field_count_diff > 0, "long")
        .alias("fault")
    )
    fault_details = (
        when(field_count_diff != 0, col(name)).alias(name)
        for name in ("line_number", "line")
    )
    is_tag_row = (
        col("is_record")
        & col("line").contains("#")
        & exists("cells", lambda cell: is_hxl_tag(unquote(cell)))
    )
    return lines_df.groupBy(*_FILE_KEY, fault, *fault_details).agg(
        count_if("is_record").alias("records"), count_if(is_tag_row).alias("tag_rows")
    )
