"""Aggregate functions for data that uses 0 as the sentinel for missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, exp, stddev_pop, try_divide, when


def nonzero_mean(value: Column) -> Column:
    """Return the mean of the non-zero values, or null if there are none."""
    return avg(when(value != 0, value))


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has at least two distinct values. Avoids the floating-point error of a variance check."""
    return F.min(value) < F.max(value)


def safe_corr(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant (``corr`` would fail)."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), clip(correlation, 1.0))


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def safe_exp(log_value: Column) -> Column:
    """Compute ``exp`` with its input clipped to prevent overflow. Used to invert the log transform of predictions."""
    return exp(clip(log_value, 700.0))
