"""Named rejection rules, shared by each feed's cleaning step and reject report to keep them consistent."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from vitalake.schemas import FIRST_YEAR, LAST_YEAR

# Maps each rejection reason to its condition, in reporting priority order.
Rules = dict[str, Column]

KEPT = "kept"
KEPT_AS_ZERO = "kept_as_zero"


def passes_rules(rules: Rules) -> Column:
    """Check that no rejection rule matches the row. Uses a plain conjunction to allow predicate pushdown."""
    return reduce(and_, (~condition for condition in rules.values()))


def classify_row(rules: Rules, has_value: Column) -> Column:
    """Return the first matching rejection reason, otherwise ``KEPT`` or ``KEPT_AS_ZERO`` based on ``has_value``."""
    outcome = when(has_value, KEPT).otherwise(KEPT_AS_ZERO)
    for reason, condition in reversed(rules.items()):
        outcome = when(condition, reason).otherwise(outcome)
    return outcome


def in_covered_years(year: Column) -> Column:
    """Check whether the year is within the silver layer's range. Returns false for null."""
    return coalesce(year.isin(*range(FIRST_YEAR, LAST_YEAR + 1)), lit(False))


def coalesce_to_zero(*values: Column) -> Column:
    """Return the first non-null value, defaulting to 0, the silver layer's sentinel for missing data."""
    return coalesce(*values, lit(0).cast("float"))
