"""Manage databases and table registrations in the Spark catalog.

Tables are registered as views over their files, so dropping a catalog entry never deletes data.
"""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from vitalake import filesystem
from vitalake.functions.names import quote, text_literal


class ForeignDataError(RuntimeError):
    """Raised when dropping a database would delete files that the jobs didn't write."""


@dataclass(frozen=True)
class TableName:
    database: str
    table: str

    def __str__(self) -> str:
        return f"{quote(self.database)}.{quote(self.table)}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it doesn't exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION {text_literal(location)}"
    )


def list_tables(spark: SparkSession, database: str) -> list[TableName]:
    """List the tables registered in a database, excluding temporary views."""
    rows = spark.sql(f"SHOW TABLES IN {quote(database)}").collect()
    return [TableName(database, row.tableName) for row in rows if not row.isTemporary]


def table_sizes(spark: SparkSession, database: str) -> DataFrame:
    """Return table_name, column_count and row_count for each registered table, read through the catalog."""
    sizes_df = spark.sql(
        "SELECT '' AS table_name, 0 AS column_count, 0L AS row_count WHERE false"
    )
    for name in list_tables(spark, database):
        table_df = spark.table(str(name))
        sizes_df = sizes_df.union(
            table_df.select(lit(name.table), lit(len(table_df.columns)), count("*"))
        )
    return sizes_df


def is_registered(spark: SparkSession, name: TableName) -> bool:
    return spark.catalog.tableExists(str(name))


def register(spark: SparkSession, name: TableName, query: str) -> None:
    """Register a query as a view. An existing view is altered in place so it stays available to readers."""
    statement = "ALTER VIEW" if is_registered(spark, name) else "CREATE OR REPLACE VIEW"
    spark.sql(f"{statement} {name} AS {query}")


def unregister(spark: SparkSession, name: TableName) -> None:
    """Drop the view without deleting the underlying data."""
    spark.sql(f"DROP VIEW IF EXISTS {name}")


def drop_database(spark: SparkSession, database: str) -> None:
    """Drop all tables and views, then the database. Do nothing if the database doesn't exist.

    Dropping also deletes managed table data and the database directory. The jobs store nothing in either, so any
    data there belongs to someone else. In that case, raise ``ForeignDataError`` without dropping anything.
    """
    if not spark.catalog.databaseExists(quote(database)):
        return
    tables = [
        table
        for table in spark.catalog.listTables(quote(database))
        if not table.isTemporary
    ]
    location_uri = spark.catalog.getDatabase(quote(database)).locationUri
    if any(table.tableType == "MANAGED" for table in tables) or filesystem.list_names(
        spark, unquote(location_uri)
    ):
        raise ForeignDataError(
            f"database {database} holds data that dropping it would delete"
        )
    for table in tables:
        object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {object_type} {TableName(database, table.name)}")
    spark.sql(f"DROP DATABASE {quote(database)}")
