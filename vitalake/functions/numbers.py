"""Strict numeric parsers for string columns.

A plain cast is too permissive ('1f', 'Infinity', '2003.0' as a year) and raises on invalid input in ANSI mode.
These parsers return null for malformed numbers in either mode. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_integer(text: Column) -> Column:
    """Check whether the text consists of digits with an optional sign."""
    return text.rlike(_INTEGER_PATTERN)


def is_decimal(text: Column) -> Column:
    """Check whether the text is a number in decimal or scientific notation."""
    return text.rlike(_DECIMAL_PATTERN)


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse text as an integer of the given type, returning null on invalid input or overflow."""
    return when(is_integer(text), text.try_cast(data_type))


def to_float(text: Column, *, finite: bool = True) -> Column:
    """Parse text as a 32-bit float, or null if invalid. Overflow returns null, or infinity if ``finite`` is false."""
    number = text.try_cast("float")
    return when(
        (
            is_decimal(text) & (F.abs(number) < float("inf"))
            if finite
            else is_decimal(text)
        ),
        number,
    )
