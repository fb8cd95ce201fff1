"""Parse CSV files whose headers differ.

Spark's CSV source maps fields by position, so an extra column in one file shifts its values. This module parses each
record against its own file's header instead. The header is the first non-blank line, and every later non-blank line
is a record. Fields are matched to schema columns by cleaned header name, case-insensitively. Unmatched fields are
dropped, and missing or empty fields become null.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from vitalake.functions.csv_text import cells
from vitalake.functions.names import clean_header, string_array_literal
from vitalake.operators.lookup import lookup
from vitalake.session import cached
from vitalake.sources.landing import file_name_from_uri
from vitalake.sources.lines import (
    BYTE_ORDER_MARK,
    chomp,
    explode_non_blank_lines,
    is_non_blank,
)

_LEADING_BLANK_LINES_PATTERN = rf"\A{BYTE_ORDER_MARK}?+(?:[^\S\n]*+\n)*+"

# Broadcast threshold for headers. Estimated size per file: _FILE_BYTES for the path and name, plus 4 bytes per column.
_BROADCAST_BYTES = 16 * 1024 * 1024
_FILE_BYTES = 400


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` array parsed from each file's content, or null if the file has only blank lines."""
    header_line = chomp(
        regexp_extract("content", _LEADING_BLANK_LINES_PATTERN + r"([^\n]*+)", 1)
    )
    return files.withColumn(
        "header", when(is_non_blank(header_line), cells(header_line))
    )


def split_csv_lines(files: DataFrame, *carried: str) -> DataFrame:
    """Split files with ``explode_non_blank_lines`` and add an ``is_record`` flag that is false for the header."""
    leading_blank_count = regexp_count(
        regexp_extract("content", _LEADING_BLANK_LINES_PATTERN, 0), lit("\n")
    )
    lines = explode_non_blank_lines(
        files.withColumn("_header_line", leading_blank_count + 1),
        *carried,
        "_header_line",
    )
    return lines.withColumn("is_record", col("line_number") > col("_header_line")).drop(
        "_header_line"
    )


def parse_csv_files(files: DataFrame, schema: StructType, *carried: str) -> DataFrame:
    """Parse file contents into the ``schema`` columns plus the ``carried`` passthrough columns, without a shuffle."""
    with_names_df = with_header(files).withColumn("_names", _names(col("header")))
    lines = split_csv_lines(
        with_names_df.withColumn("_positions", _positions(schema)),
        "_positions",
        *carried,
    )
    return _align_to_schema(lines.filter("is_record"), schema, carried)


@contextmanager
def rows_of_lines(
    lines: DataFrame, schema: StructType, *carried: str
) -> Iterator[DataFrame]:
    """Parse lines from ``with_file_metadata`` into the ``schema`` columns plus the ``carried`` passthrough columns.

    Files of any size are read in splits: the first pass finds the headers, and the second joins them to the lines.
    Headers stay cached inside the context, so each is parsed once. The lines are shuffled only if there are too many
    headers to broadcast. Both passes must see the same splits, as they do within a streaming micro-batch.
    """
    lines = lines.withColumn(
        "_place", struct("split_start", monotonically_increasing_id())
    )
    headers_df = (
        lines.groupBy("file_uri")
        .agg(F.min(struct("_place", "line")).alias("first"))
        .select(
            "file_uri",
            file_name_from_uri(col("file_uri")).alias("file_name"),
            col("first._place").alias("_header_place"),
            _names(cells(col("first.line"))).alias("_names"),
        )
    )
    with cached(headers_df):
        positions_df = headers_df.withColumn("_positions", _positions(schema)).drop(
            "_names"
        )
        if headers_df.count() * (_FILE_BYTES + 4 * len(schema)) <= _BROADCAST_BYTES:
            positions_df = broadcast(positions_df)
        records_df = lookup(lines, positions_df, ["file_uri"], "inner").filter(
            col("_place") != col("_header_place")
        )
        yield _align_to_schema(records_df, schema, carried)


def _names(header: Column) -> Column:
    return transform(header, lambda name: lower(clean_header(name)))


def _positions(schema: StructType) -> Column:
    """Return the 0-based index of each schema column in a file's ``_names``, or -1 if it is missing."""
    expected_names = string_array_literal(name.lower() for name in schema.names)
    return transform(
        expected_names, lambda name: array_position("_names", name).cast("int") - 1
    )


def _align_to_schema(
    records_df: DataFrame, schema: StructType, carried: Sequence[str]
) -> DataFrame:
    select_exprs = (
        f"try_cast(nullif(get(_cells, _positions[{index}]), '') AS {field.dataType.simpleString()})"
        for index, field in enumerate(schema)
    )
    aligned_df = records_df.withColumn("_cells", cells(col("line"))).selectExpr(
        *select_exprs, *carried
    )
    return aligned_df.toDF(*schema.names, *carried)
