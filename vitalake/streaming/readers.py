"""Streaming readers for tables and landing zone files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, lit
from pyspark.sql.types import StructType

from vitalake import filesystem
from vitalake.schemas import text_schema
from vitalake.sources.csv_files import parse_csv_files
from vitalake.sources.inference import infer_csv_schema
from vitalake.sources.landing import Landing, file_name_from_uri
from vitalake.sources.lines import with_file_metadata
from vitalake.streaming.runner import ONE_LOAD, Pace


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, pace: Pace = ONE_LOAD
) -> DataFrame:
    """Stream rows from an append-only Parquet table."""
    return pace.reader(spark).schema(schema).parquet(_to_stream_path(spark, path))


def read_file_stream(
    spark: SparkSession, landing: Landing, pace: Pace = ONE_LOAD
) -> DataFrame:
    """Stream one (file_name, content) row per landed file. Each file must fit in a task's memory."""
    reader = pace.reader(spark).option("recursiveFileLookup", True)
    path = _to_stream_path(spark, landing.path)
    if landing.packed:
        return reader.schema(text_schema(["file_name", "content"])).parquet(path)
    file_name = file_name_from_uri(col("_metadata.file_path"))
    return reader.text(path, wholetext=True).select(
        file_name.alias("file_name"), col("value").alias("content")
    )


def read_line_stream(
    spark: SparkSession, path: str, pace: Pace = ONE_LOAD
) -> DataFrame:
    """Stream lines with file metadata from text files of any size. The stream fails if it finds a Parquet file."""
    lines_df = with_file_metadata(
        pace.reader(spark).text(
            _to_stream_path(spark, path), lineSep="\n", recursiveFileLookup=True
        )
    )
    file_uri = col("file_uri")
    format_check = assert_true(
        ~file_uri.endswith(".parquet"),
        concat(file_uri, lit(" belongs in a packed landing")),
    )
    return lines_df.filter(format_check.isNull())


def read_csv_stream(
    spark: SparkSession,
    landing: Landing,
    schema: StructType | None = None,
    pace: Pace = ONE_LOAD,
) -> DataFrame:
    """Parse ``read_file_stream`` as CSV, mapping columns by each file's header. The schema is inferred if omitted."""
    return parse_csv_files(
        read_file_stream(spark, landing, pace),
        schema or infer_csv_schema(landing.read(spark)),
    )


def read_json_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    pace: Pace = ONE_LOAD,
) -> DataFrame:
    """Stream JSON Lines files, parsing nested fields at any depth. The schema is inferred if omitted."""
    schema = (
        schema
        or spark.read.json(path, mode="DROPMALFORMED", recursiveFileLookup=True).schema
    )
    return pace.reader(spark).json(
        _to_stream_path(spark, path), schema, recursiveFileLookup=True
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since the file stream source accepts only directories and globs."""
    return f"{path[:-1]}[{path[-1]}]" if filesystem.is_file(spark, path) else path
