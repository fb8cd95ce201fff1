"""Column expressions for strict JSON parsing. Truncated documents never produce partial results."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    json_object_keys,
    lit,
    schema_of_variant,
    struct,
    to_json,
    transform_values,
    when,
)

from vitalake.functions.names import quote

# By default Spark accepts single quotes, NaN and Infinity, which aren't valid JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete, strictly valid JSON object. Never returns null.

    Spark's parsers ignore anything after the first value, so the text is wrapped in an array with a trailing sentinel.
    The sentinel is the second element only if the object has no trailing content.
    """
    wrapped = concat(lit("["), text, lit(', {"_end_mark": "here"}]'))
    sentinels = from_json(
        wrapped, "array<struct<_end_mark: string>>", _STRICT_JSON_OPTIONS
    )["_end_mark"]
    return coalesce(
        text.rlike(r"\A\s*+\{") & (F.slice(sentinels, 2, 2) == lit(["here"])),
        lit(False),
    )


def parse_json_map(text: Column, value_type: str) -> Column:
    """Parse a JSON object into a map from member name to ``value_type``. Returns null for any other input.

    A single type mismatch makes Spark return null for the whole map. In that case, fall back to parsing each member
    separately, so that only the mismatched member is null.
    """
    parsed_map = from_json(text, f"map<string, {value_type}>")
    fallback_map = transform_values(
        from_json(text, "map<string, string>"),
        lambda _, member: from_json(member, value_type),
    )
    return when(is_json_object(text), coalesce(parsed_map, fallback_map))


def extract_raw_members(text: Column, names: Sequence[str]) -> Column:
    """Extract the named members of a JSON object as a struct of raw JSON strings. Returns null for any other input."""
    members = from_json(text, ", ".join(f"{quote(name)} string" for name in names))

    def get_raw_json(name: str) -> Column:
        """Return a member's raw JSON. Only string members are parsed twice, as ``from_json`` strips their quotes."""
        may_be_string = text.rlike(f'"{re.escape(name)}"\\s*+:\\s*+"')
        value = from_json(text, f"{quote(name)} variant")[name]
        is_string = may_be_string & (schema_of_variant(value) == "STRING")
        return when(is_string, to_json(value)).otherwise(members[name]).alias(name)

    return when(is_json_object(text), struct(*map(get_raw_json, names)))


def count_members(text: Column) -> Column:
    """Count the members of a JSON object. Returns null for any other input."""
    return array_size(json_object_keys(text))
