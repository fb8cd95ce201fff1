"""Helpers for sanitising column names and quoting SQL identifiers and literals."""

import re
from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, translate


def clean_name(header: str) -> str:
    """Replace spaces with underscores and remove parentheses, e.g. 'GHO (CODE)' becomes 'GHO_CODE'."""
    return header.translate(str.maketrans(" ", "_", "()"))


def clean_header(header: Column) -> Column:
    """Apply the ``clean_name`` rules to a column of header strings."""
    return translate(header, " ()", "_")


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column using ``clean_name``."""
    return df.withColumnsRenamed({name: clean_name(name) for name in df.columns})


def code_to_column_name(code: str, taken: Collection[str] = ()) -> str:
    """Encode an indicator code as a column name. Typical upper-case codes are unchanged.

    Column names are case-insensitive but codes are not, so lower-case letters are percent-encoded along with special
    characters. A name that is empty or collides with one in ``taken`` gets a trailing percent sign.
    """
    name = re.sub(
        r"[^A-Z0-9_.]", lambda match: "%" + match[0].encode().hex("%").upper(), code
    )
    return name if name and name.lower() not in taken else f"{name}%"


def column_to_code(name: str) -> str:
    """Decode a column name produced by ``code_to_column_name`` back to its indicator code."""
    return unquote(name.removesuffix("%"))


def quote(identifier: str) -> str:
    """Quote a name or path as a single SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Quote text as a SQL string literal. Dollar signs are escaped to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + text.translate(str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"}))
        + "'"
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal in a single JVM call, regardless of its length."""
    return expr(f"CAST(array({', '.join(map(text_literal, values))}) AS ARRAY<STRING>)")
