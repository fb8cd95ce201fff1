"""Readers for an exported dataset: a directory with one Parquet file or subdirectory per table.

A dataset holds up to three pipeline stages: landed files (``*_files``), bronze rows pending a merge
(``*_bronze``), and tables written by previous loads (``stored_*``).
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitalake import schemas

TABLE_SCHEMAS = {
    **{f"{feed}_files": schemas.LANDED_FILES_SCHEMA for feed in schemas.FEEDS},
    **{
        f"{feed}_bronze": schemas.dated(schema)
        for feed, schema in schemas.FEED_SCHEMAS.items()
    },
    "stored_indicators": schemas.INDICATORS_SCHEMA,
    "stored_descriptions": schemas.DESCRIPTIONS_SCHEMA,
    "stored_overdoses": schemas.OVERDOSES_SCHEMA,
    "stored_gold": schemas.GOLD_ALL_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_silver(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the two silver tables that gold is built from: indicators and overdoses."""
    return read_table(spark, data_dir, "stored_indicators"), read_table(
        spark, data_dir, "stored_overdoses"
    )


def read_landed_files(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Read the landed files of the given feeds, one row per file: file_name, landed_at, content and feed."""
    feed_dfs = (
        read_table(spark, data_dir, f"{feed}_files").withColumn("feed", lit(feed))
        for feed in feeds
    )
    return reduce(DataFrame.union, feed_dfs)
