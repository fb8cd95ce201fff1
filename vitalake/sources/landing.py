"""Landing zones that hold raw feed files before ingestion."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    replace,
    substring_index,
    url_decode,
)

from vitalake import filesystem
from vitalake.schemas import LANDED_FILES_SCHEMA
from vitalake.shipping import ship_library


@dataclass(frozen=True)
class Landing:
    """A directory of one feed's files, read recursively.

    Attributes:
        packed: Whether the files arrive packed into Parquet, one row (file_name, content) per file, which avoids
            the small files problem in storage and Spark. Otherwise they are stored as raw files of any size.
    """

    path: str
    packed: bool = False

    def read(self, spark: SparkSession, feed: str = "") -> DataFrame:
        """Read one row per file (file_name, landed_at, content, feed) for schema inference and file checks.

        Spark doesn't list zero-byte raw files, so they are omitted from the result.
        """
        reader = spark.read.option("recursiveFileLookup", True)
        if self.packed:
            return (
                reader.schema(LANDED_FILES_SCHEMA)
                .parquet(self.path)
                .withColumn("feed", lit(feed))
            )
        return reader.load(self.path, format="binaryFile").select(
            file_name_from_uri(col("_metadata.file_path")).alias("file_name"),
            convert_timezone(None, lit("UTC"), "modificationTime").alias("landed_at"),
            col("content").cast("string").alias("content"),
            lit(feed).alias("feed"),
        )


def deliver_packed(files: DataFrame, path: str) -> Landing:
    """Publish a DataFrame of files to a packed landing zone. A running stream sees the delivery atomically."""
    with filesystem.writing(files.sparkSession, path, "_delivery") as staging_path:
        files.write.parquet(staging_path)
    filesystem.publish(
        files.sparkSession, staging_path, filesystem.make_unique_path(path, "delivery")
    )
    return Landing(path, packed=True)


def deliver_unpacked(files: DataFrame, path: str) -> Landing:
    """Publish each row to a landing zone as a UTF-8 file. A running stream sees the delivery atomically.

    Slashes, colons and a leading dot or underscore in a file name are percent-encoded, so every file stays inside the
    directory and Spark lists it. The executors write the files, and task retries are idempotent.
    """
    spark = files.sparkSession
    ship_library(spark)
    with filesystem.writing(spark, path, "_delivery") as staging_path:
        filesystem.make_directory(spark, staging_path)
        files.select("file_name", "content").foreachPartition(
            partial(_unpack, filesystem.qualify_path(spark, staging_path))
        )
    filesystem.publish(
        spark, staging_path, filesystem.make_unique_path(path, "delivery")
    )
    return Landing(path)


def _unpack(path: str, files: Iterable[Row]) -> None:
    fs, output_dir = filesystem.open_in_task(path)
    for name, content in files:
        encoded_name = re.sub(
            r"^[._]|[/\\:%]", lambda match: f"%{ord(match[0]):02X}", name
        )
        with fs.open_output_stream(
            f"{output_dir}/{encoded_name}", compression=None
        ) as file:
            file.write(content.encode())


def file_name_from_uri(file_uri: Column) -> Column:
    """Extract the percent-decoded file name from a URI."""
    return url_decode(replace(substring_index(file_uri, "/", -1), lit("+"), lit("%2B")))
