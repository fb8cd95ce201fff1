"""Column expressions for splitting CSV lines and unquoting fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# A field may start with a quoted section, in which commas are literal and quotes are escaped by doubling.
_CSV_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'


def split_raw_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def cells(line: Column) -> Column:
    """Parse a CSV line into an array of unquoted fields."""
    return transform(split_raw_fields(line), unquote)


def is_hxl_tag(cell: Column) -> Column:
    """Check whether a field is an HXL tag such as '#country+code'. Both CSV feeds have a tag row below the header."""
    return cell.startswith("#")
