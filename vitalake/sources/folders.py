"""Helpers for CSV and Parquet directories that are written and queried by path, without a catalog entry."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.functions.names import quote, text_literal

# Preserve commas, quotes, line breaks and leading or trailing whitespace on a write/read round trip.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files with headers."""
    df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(path, quoteAll=True)


def query_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Query a directory written by ``write_csv_folder``, reading all columns as strings."""
    options = ", ".join(
        f"{name} = {text_literal(value)}"
        for name, value in _LOSSLESS_CSV_OPTIONS.items()
    )
    return spark.sql(f"SELECT * FROM csv.{quote(path)} WITH ({options})")


def query_table_folder(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a Parquet folder such as a bronze table, with its partition columns."""
    return spark.sql(f"SELECT * FROM parquet.{quote(path)}")
