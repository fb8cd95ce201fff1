"""Landing to bronze: append each landed file to a raw table exactly once."""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_date, lit
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from vitalake import filesystem
from vitalake.functions.json_text import extract_raw_members
from vitalake.operators.partitioning import spread
from vitalake.schemas import INGESTION_DATE, dated, text_schema
from vitalake.sources.csv_files import parse_csv_files, rows_of_lines
from vitalake.sources.inference import infer_csv_schema, infer_json_schema
from vitalake.sources.landing import Landing
from vitalake.sources.lines import explode_non_blank_lines
from vitalake.streaming.readers import read_file_stream, read_line_stream
from vitalake.streaming.runner import Pace, run_stream
from vitalake.tables.appended import AppendedTable
from vitalake.tables.loads import Load

# Large enough to saturate a cluster, while a batch's headers still fit Spark's default broadcast threshold.
INGEST_PACE = Pace.by_files(20_000)

_LINEAGE_FIELDS = [
    StructField("file_name", StringType()),
    StructField("run_number", IntegerType()),
]


def ingest_csv(
    spark: SparkSession,
    landing: Landing,
    table_path: str,
    checkpoint_path: str,
    schema: StructType | None = None,
    *,
    keep_case: bool = False,
    run_number: int | None = None,
    pace: Pace = INGEST_PACE,
) -> AppendedTable:
    """Append records from new CSV files to a bronze table, mapping columns by each file's header.

    Args:
        schema: The columns to keep. If omitted, the first run infers them from the landed files.
        keep_case: Whether inferred column names preserve the header's case instead of being lowercased.
        run_number: If set, add ``file_name`` and ``run_number`` lineage columns to each row.
    """
    schema = schema or _load_or_infer_schema(
        spark, landing, checkpoint_path, partial(infer_csv_schema, keep_case=keep_case)
    )
    lineage_fields = [] if run_number is None else _LINEAGE_FIELDS
    passthrough_columns = (
        [INGESTION_DATE, "file_name"] if lineage_fields else [INGESTION_DATE]
    )
    table = AppendedTable(
        spark, table_path, dated(StructType([*schema.fields, *lineage_fields]))
    ).create()

    def append_records(records_df: DataFrame, load: Load) -> None:
        table.append(
            (
                records_df.withColumn("run_number", lit(run_number))
                if lineage_fields
                else records_df
            ),
            load,
        )

    def append_files(files_df: DataFrame, load: Load) -> None:
        append_records(
            parse_csv_files(spread(files_df), schema, *passthrough_columns), load
        )

    def append_lines(lines_df: DataFrame, load: Load) -> None:
        with rows_of_lines(lines_df, schema, *passthrough_columns) as records_df:
            append_records(records_df, load)

    run_stream(
        _arrivals(spark, landing, pace),
        append_files if landing.packed else append_lines,
        checkpoint_path,
        pace,
    )
    return table


def ingest_json(
    spark: SparkSession,
    landing: Landing,
    table_path: str,
    checkpoint_path: str,
    members: Sequence[str] | None = None,
    *,
    pace: Pace = INGEST_PACE,
) -> AppendedTable:
    """Append new JSON Lines documents to a bronze table. A malformed line becomes a row of nulls.

    Args:
        members: The top-level members to keep, each stored as raw JSON under its lowercased name. If
            omitted, the first run uses all members found in the landed files.
    """
    members = (
        members
        or _load_or_infer_schema(
            spark, landing, checkpoint_path, infer_json_schema
        ).names
    )
    table = AppendedTable(spark, table_path, dated(text_schema(members))).create()

    def append_batch(batch_df: DataFrame, load: Load) -> None:
        lines_df = (
            explode_non_blank_lines(spread(batch_df), INGESTION_DATE)
            if landing.packed
            else batch_df
        )
        documents_df = lines_df.select(
            extract_raw_members(col("line"), members).alias("document"), INGESTION_DATE
        )
        table.append(
            documents_df.select("document.*", INGESTION_DATE).toDF(*table.schema.names),
            load,
        )

    run_stream(_arrivals(spark, landing, pace), append_batch, checkpoint_path, pace)
    return table


def _arrivals(spark: SparkSession, landing: Landing, pace: Pace) -> DataFrame:
    """Stream one row per file from a packed landing zone, or one row per line from an unpacked one.

    The ingestion date comes from the batch timestamp, so it is stable across replays.
    """
    if landing.packed:
        source_df = read_file_stream(spark, landing, pace)
    else:
        source_df = read_line_stream(spark, landing.path, pace)
    return source_df.withColumn(INGESTION_DATE, current_date())


def _load_or_infer_schema(
    spark: SparkSession,
    landing: Landing,
    checkpoint_path: str,
    infer_schema: Callable[[DataFrame], StructType],
) -> StructType:
    """Infer the schema once and persist it with the checkpoint, so later files can't change the column types."""
    schema_path = f"{checkpoint_path}/inferred/schema.json"
    if not filesystem.exists(spark, schema_path):
        filesystem.claim(spark, schema_path, infer_schema(landing.read(spark)).json())
    return StructType.fromJson(json.loads(filesystem.read_text(spark, schema_path)))
