"""Extract non-blank lines from text files. Line endings may be LF or CRLF, and the trailing newline is optional."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    posexplode,
    split,
    substr,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def chomp(line: Column) -> Column:
    """Strip the trailing CR left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def is_non_blank(line: Column) -> Column:
    """Check whether the line contains a non-whitespace character."""
    return line.rlike(r"\S")


def explode_non_blank_lines(files: DataFrame, *carried: str) -> DataFrame:
    """Explode ``content`` into one row per non-blank line: the ``carried`` columns, line_number (1-based) and line."""
    content = col("content")
    text = when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )
    return (
        files.select(*carried, posexplode(split(text, "\n")).alias("_index", "line"))
        .filter(is_non_blank(col("line")))
        .select(
            *carried,
            (col("_index") + 1).alias("line_number"),
            chomp(col("line")).alias("line")
        )
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the non-blank lines of a batch or streaming text source with their file URI and split offset."""
    return text_df.filter(is_non_blank(col("value"))).select(
        col("_metadata.file_path").alias("file_uri"),
        col("_metadata.file_block_start").alias("split_start"),
        chomp(col("value")).alias("line"),
    )
