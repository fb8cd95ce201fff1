"""Transforms for the overdose feed: nested JSON documents with overlapping, versioned data.

``entitykey`` maps entity ids to a name and a code. ``variables`` maps ids to one version of one dataset, stored as
the parallel arrays ``entities``, ``years`` and ``values``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    inline,
    map_values,
    struct,
    when,
)

from vitalake.feeds.rules import in_covered_years, coalesce_to_zero
from vitalake.functions.json_text import parse_json_map
from vitalake.functions.numbers import to_float, to_integer
from vitalake.operators.groups import max_per_key
from vitalake.operators.partitioning import spread
from vitalake.schemas import DEATH_COLUMNS, DEATH_DATASETS

POINT_ARRAY_FIELDS = ["entities", "years", "values"]

# Parse array elements as strings, because a single type mismatch makes Spark's parser discard the whole array.
_VARIABLE_SCHEMA = (
    "struct<datasetName: string, updatedAt: string,"
    " entities: array<string>, years: array<string>, values: array<string>>"
)

# Deduplication order: keep the latest update, breaking ties by highest value. Nulls sort lowest in both columns.
_VERSION_ORDER = ["updated_at", "value"]


def parse_entity_map() -> Column:
    """Parse ``entitykey`` into a map of entities by id, or null if it is not a JSON object."""
    return parse_json_map(col("entitykey"), "struct<name: string, code: string>")


def parse_variable_map() -> Column:
    """Parse ``variables`` into a map of variables by id, or null if it is not a JSON object."""
    return parse_json_map(col("variables"), _VARIABLE_SCHEMA)


def entities(documents: DataFrame) -> DataFrame:
    """Extract distinct (entity_id, name, code) rows from the documents. Non-integer ids become null."""
    exploded = documents.select(explode(parse_entity_map()))
    return exploded.select(
        to_integer(col("key"), "bigint").alias("entity_id"), "value.*"
    ).distinct()


def points(documents: DataFrame) -> DataFrame:
    """Flatten all versions to (dataset_name, entity_id, year, updated_at, value), dropping null entities or years."""
    variables = documents.select(inline(map_values(parse_variable_map()))).withColumns(
        {
            "dataset_name": col("datasetName"),
            "updated_at": col("updatedAt").try_cast("timestamp"),
        }
    )
    return (
        variables.select(
            "dataset_name", "updated_at", inline(arrays_zip(*POINT_ARRAY_FIELDS))
        )
        .select(
            "dataset_name",
            col("entities").try_cast("bigint").alias("entity_id"),
            col("years").try_cast("int").alias("year"),
            "updated_at",
            to_float(col("values")).alias("value"),
        )
        .dropna(subset=["entity_id", "year"])
    )


def get_latest_points(documents: DataFrame) -> DataFrame:
    """Return the latest data point for each dataset, entity and year."""
    versions = points(_prepare_variables(documents))
    return max_per_key(versions, ["dataset_name", "entity_id", "year"], _VERSION_ORDER)


def pivot_latest_deaths(documents: DataFrame) -> DataFrame:
    """Pivot to one row per entity and covered year, with the latest (updated_at, value) for each cause of death.

    Deduplication and pivoting share one aggregation, so points are partially aggregated before their only shuffle.
    """
    version = struct(*_VERSION_ORDER)
    agg_exprs = (
        F.max(when(col("dataset_name") == dataset, version)).alias(column)
        for column, dataset in DEATH_DATASETS.items()
    )
    points_in_range = points(_prepare_variables(documents)).filter(
        in_covered_years(col("year"))
    )
    return points_in_range.groupBy("entity_id", "year").agg(*agg_exprs)


def merge_latest_deaths(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two ``pivot_latest_deaths`` results, keeping the latest version of each value."""
    agg_exprs = (F.max(column).alias(column) for column in DEATH_COLUMNS)
    return existing.unionByName(updates).groupBy("entity_id", "year").agg(*agg_exprs)


def to_silver_rows(deaths_with_entities: DataFrame) -> DataFrame:
    """Convert ``pivot_latest_deaths`` joined with ``entities`` to silver, keeping rows with a country code and year."""
    return deaths_with_entities.filter(
        col("code").isNotNull() & col("year").isNotNull()
    ).select(
        col("name").alias("country_name"),
        col("code").alias("country_code"),
        "year",
        *(
            coalesce_to_zero(col(column)["value"]).alias(column)
            for column in DEATH_COLUMNS
        ),
    )


def reshape(documents: DataFrame) -> DataFrame:
    """Return the latest values for six causes of death per country name and year, filling missing values with 0."""
    return to_silver_rows(
        pivot_latest_deaths(documents).join(entities(documents), "entity_id")
    )


def _prepare_variables(documents: DataFrame) -> DataFrame:
    """Select ``variables`` for parsing. If repartitioning is needed for parallelism, also drop duplicates."""
    return spread(documents.select("variables"), drop_repeats=True)
