"""Many-to-one joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vitalake.functions.names import quote


def lookup(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, keeping the join eligible for skew optimisation.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle.
    A lookup table just grouped by the join keys does not: the join reuses its partitioning, so all rows of a
    hot key end up in one task. Null-safe equality hashes differently from the grouping, which forces a separate
    shuffle of the lookup table, the smaller side. Spark still broadcasts it instead if it is below the
    session's broadcast threshold.
    """
    if not nulls_match:
        for key in keys:
            per_key = per_key.filter(col(quote(key)).isNotNull())
    key_aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    join_conditions = [
        col(quote(key)).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        per_key.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
