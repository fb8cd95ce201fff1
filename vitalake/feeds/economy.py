"""Transformations for the economy feed, which has one value per dot-separated indicator code, country and year."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vitalake.feeds.rules import (
    Rules,
    classify_row,
    in_covered_years,
    coalesce_to_zero,
    passes_rules,
)
from vitalake.functions.csv_text import is_hxl_tag
from vitalake.functions.numbers import is_decimal, is_integer, to_float, to_integer
from vitalake.schemas import INGESTION_DATE


def normalise(bronze: DataFrame, *carried: str) -> DataFrame:
    """Drop rejected bronze rows and map the rest to indicator, description, country, year and value.

    Unparseable values become 0, and values that overflow a 32-bit float become infinite. The bronze columns named
    in ``carried`` are passed through.
    """
    return bronze.filter(passes_rules(_rejection_rules())).select(
        col("indicator_code").alias("indicator"),
        col("indicator_name").alias("description"),
        col("country_iso3").alias("country"),
        to_integer(col("year")).alias("year"),
        coalesce_to_zero(to_float(col("value"), finite=False)).alias("value"),
        *carried,
    )


def parse_valid_rows(bronze: DataFrame) -> DataFrame:
    """Return all rows with a complete key and a parseable value, without applying silver's code and year filters."""
    parsed_df = bronze.select(
        col("indicator_code").alias("indicator"),
        col("country_iso3").alias("country"),
        to_integer(col("year")).alias("year"),
        to_float(col("value")).alias("value"),
        INGESTION_DATE,
    )
    return parsed_df.dropna()


def outcome() -> Column:
    """Classify how ``normalise`` handles a bronze row: its first rejection reason, or else its accepted status."""
    return classify_row(_rejection_rules(), has_value=is_decimal(col("value")))


def _rejection_rules() -> Rules:
    code = col("indicator_code")
    year = col("year")
    return {
        "no_code": code.isNull(),
        "tag_row": is_hxl_tag(code),
        "bad_year": year.isNull() | ~is_integer(year),
        "year_out_of_range": ~in_covered_years(to_integer(year)),
        # Excluded code families: target leakage (life expectancy, mortality, survival); sex-specific; local currency.
        "leaks_target": _matches_code_patterns(
            code, prefixes=["SP.DYN.LE", "SP.DYN.AMRT", "SP.DYN.TO"]
        ),
        "one_sex": _matches_code_patterns(
            code, suffixes=[".FE", ".MA"], infixes=[".FE.", ".MA."]
        ),
        "local_currency": _matches_code_patterns(
            code, prefixes=["PA.", "PX."], suffixes=[".CN", ".KN"]
        ),
    }


def _matches_code_patterns(
    code: Column,
    prefixes: Sequence[str] = (),
    suffixes: Sequence[str] = (),
    infixes: Sequence[str] = (),
) -> Column:
    conditions = [
        *map(code.startswith, prefixes),
        *map(code.endswith, suffixes),
        *map(code.contains, infixes),
    ]
    return reduce(or_, conditions)
