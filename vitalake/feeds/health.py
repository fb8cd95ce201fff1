"""Transforms for the health feed: indicator values by country, period, sex, age and cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    greatest,
    least,
    lit,
    replace,
    sequence,
    split,
    substring_index,
    when,
)

from vitalake.feeds.rules import (
    Rules,
    classify_row,
    in_covered_years,
    coalesce_to_zero,
    passes_rules,
)
from vitalake.functions.csv_text import is_hxl_tag
from vitalake.functions.numbers import is_decimal, is_integer, to_float, to_integer
from vitalake.operators.groups import max_per_key
from vitalake.schemas import FIRST_YEAR, INGESTION_DATE, LAST_YEAR

# Source codes for life expectancy at 60 (excluded to prevent target leakage), publish state and sex.
LIFE_EXPECTANCY_AT_60 = "WHOSIS_000015"
PUBLISHED = "PUBLISHED"
WITHDRAWN = "VOID"
BOTH_SEXES = "BTSX"
FEMALE = "F"
MALE = "M"

# Bronze columns required by ``normalise``.
SILVER_INPUT_COLUMNS = [
    "gho_code",
    "gho_display",
    "publishstate_code",
    "year_code",
    "country_code",
    "sex_code",
    "numeric",
]

# Composite key that identifies a reported value.
BREAKDOWN_KEY = [
    "gho_code",
    "country_code",
    "year_code",
    "sex_code",
    "agegroup_code",
    "ghecauses_code",
    "childcause_code",
    "gbdchildcauses_code",
]


def normalise(bronze: DataFrame, *carried: str) -> DataFrame:
    """Normalise published rows for both sexes combined to indicator, description, country, year and value.

    A period such as '2003-2005' produces one row per endpoint. Unparseable values become 0, and values that overflow
    a 32-bit float become infinite. The ``carried`` bronze columns are passed through.
    """
    return _explode_period_endpoints(bronze).select(
        col("gho_code").alias("indicator"),
        col("gho_display").alias("description"),
        col("country_code").alias("country"),
        "year",
        coalesce_to_zero(to_float(col("numeric"), finite=False)).alias("value"),
        *carried,
    )


def spread_over_years(bronze: DataFrame) -> DataFrame:
    """Like ``normalise``, but explode each period into one row per year. Endpoints may be in either order."""
    period = col("year_code")
    endpoints = [
        substring_index(period, "-", side).try_cast("double") for side in (1, -1)
    ]
    start_year = greatest(least(*endpoints), lit(FIRST_YEAR))
    end_year = least(greatest(*endpoints), lit(LAST_YEAR))
    years = when(
        start_year <= end_year,
        sequence(start_year.try_cast("int"), end_year.try_cast("int")),
    )
    return bronze.filter(
        passes_rules(_rejection_rules())
        & period.rlike(r"\A *+\d++ *+(?:- *+\d++ *+)?\z")
    ).select(
        col("gho_code").alias("indicator"),
        col("country_code").alias("country"),
        explode(years).alias("year"),
        coalesce_to_zero(to_float(col("numeric"))).alias("value"),
    )


def normalise_with_display_fallback(bronze: DataFrame) -> DataFrame:
    """Like ``normalise``, but fall back to ``display_value`` (e.g. '12,480'). ``value_from`` records the source."""
    numeric = to_float(col("numeric"))
    display = to_float(replace(col("display_value"), lit(",")))
    value_source = (
        when(numeric.isNotNull(), "numeric")
        .when(display.isNotNull(), "display")
        .otherwise("none")
    )
    return _explode_period_endpoints(bronze).select(
        col("gho_code").alias("indicator"),
        col("country_code").alias("country"),
        "year",
        coalesce_to_zero(numeric, display).alias("value"),
        value_source.alias("value_from"),
    )


def get_current_breakdowns(bronze: DataFrame) -> DataFrame:
    """Return the latest value per breakdown, excluding breakdowns withdrawn in their latest ingestion.

    Within an ingestion date, withdrawals sort above all values, so a single max resolves both status and value.
    """
    state = col("publishstate_code")
    reports = bronze.filter(
        state.isin(PUBLISHED, WITHDRAWN) & ~is_hxl_tag(col("gho_code"))
    ).withColumns({"withdrawn": state == WITHDRAWN, "value": to_float(col("numeric"))})
    latest = max_per_key(reports, BREAKDOWN_KEY, [INGESTION_DATE, "withdrawn", "value"])
    return latest.filter(~col("withdrawn")).select(
        *BREAKDOWN_KEY, "value", INGESTION_DATE
    )


def compute_sex_gaps(bronze: DataFrame) -> DataFrame:
    """Return the current ``female`` and ``male`` values and their ``gap`` for each breakdown that has both.

    Reads from bronze because sex-specific rows are filtered out of silver.
    """
    sex = col("sex_code")
    female, male = (F.max(when(sex == code, col("value"))) for code in (FEMALE, MALE))
    return (
        get_current_breakdowns(bronze.filter(sex.isin(FEMALE, MALE)))
        .groupBy(*(name for name in BREAKDOWN_KEY if name != "sex_code"))
        .agg(
            female.alias("female"),
            male.alias("male"),
            (female.cast("double") - male).alias("gap"),
        )
        .dropna(subset=["gap"])
    )


def outcome() -> Column:
    """Classify a bronze row by its ``normalise`` outcome: the first rejection reason, otherwise its kept status."""
    year_parts = _split_year_range()
    year_rules = {
        "bad_year": col("year_code").isNull() | ~exists(year_parts, is_integer),
        "year_out_of_range": ~exists(
            year_parts, lambda part: in_covered_years(to_integer(part))
        ),
    }
    return classify_row(
        _rejection_rules() | year_rules, has_value=is_decimal(col("numeric"))
    )


def _rejection_rules() -> Rules:
    code = col("gho_code")
    state = col("publishstate_code")
    sex = col("sex_code")
    return {
        "no_code": code.isNull(),
        "tag_row": is_hxl_tag(code),
        "excluded_code": code == LIFE_EXPECTANCY_AT_60,
        "not_published": state.isNull() | (state != PUBLISHED),
        "one_sex": sex.isNotNull() & (sex != BOTH_SEXES),
    }


def _split_year_range() -> Column:
    return split("year_code", "-")


def _explode_period_endpoints(bronze: DataFrame) -> DataFrame:
    return (
        bronze.filter(passes_rules(_rejection_rules()))
        .withColumn("year", explode(_split_year_range()))
        .withColumn("year", to_integer(col("year")))
        .filter(in_covered_years(col("year")))
    )
