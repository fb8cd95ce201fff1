"""Builders for small test inputs. All countries, labels and values are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from vitalake import schemas
from vitalake.sources.datasets import TABLE_SCHEMAS

HEALTH_BRONZE, ECONOMY_BRONZE, OVERDOSE_BRONZE = map(
    schemas.dated, schemas.FEED_SCHEMAS.values()
)


def day(day_of_month: int) -> date:
    return date(2024, 3, day_of_month)


def health_row(**overrides: object) -> tuple:
    """Build a bronze health row by overriding defaults that pass the silver filters."""
    defaults = {
        "gho_code": "H1",
        "gho_display": "Beds",
        "publishstate_code": "PUBLISHED",
        "country_code": "AA",
        "year_code": "2010",
        "numeric": "1.5",
        "ingestion_date": day(1),
    }
    return tuple((defaults | overrides).get(name) for name in HEALTH_BRONZE.names)


def economy_row(**overrides: object) -> tuple:
    """Build a bronze economy row by overriding defaults that pass the silver filters."""
    defaults = {
        "country_name": "Aland",
        "country_iso3": "AA",
        "year": "2010",
        "indicator_name": "Tractors",
        "indicator_code": "E.1",
        "value": "1.5",
        "ingestion_date": day(1),
    }
    return tuple((defaults | overrides)[name] for name in ECONOMY_BRONZE.names)


def variable(drug: str, updated_at: str | None, *points: tuple) -> dict:
    """Build one version of an overdose dataset from (entity, year, value) points."""
    entities, years, values = map(list, zip(*points, strict=True))
    name = f"{drug} use disorders"
    return {
        "datasetName": name,
        "updatedAt": updated_at,
        "entities": entities,
        "years": years,
        "values": values,
    }


def document(entities: Mapping[object, tuple], *variables: dict) -> dict:
    """Build an overdose document from a mapping of entity ID to (name, code) and the given variables."""
    entities_by_id = {
        str(key): {"name": name, "code": code} for key, (name, code) in entities.items()
    }
    return {
        "entityKey": entities_by_id,
        "variables": {str(index): member for index, member in enumerate(variables)},
    }


def overdose_row(
    entities: Mapping[object, tuple], *variables: dict, ingested: int = 1
) -> tuple:
    return *map(json.dumps, document(entities, *variables).values()), day(ingested)


def deaths_row(name: str | None, code: str, year: int, **deaths: float) -> tuple:
    """Build a silver overdose row. Unspecified death counts default to 0."""
    return (
        name,
        code,
        year,
        *(
            deaths.get(column.removesuffix("_deaths"), 0.0)
            for column in schemas.DEATH_COLUMNS
        ),
    )


def gold_row(country: str | None, year: int, **metrics: float) -> tuple:
    return (
        country,
        year,
        *(metrics.get(name, 0.0) for name in schemas.GOLD_ALL_SCHEMA.names[2:]),
    )


def write_export(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a dataset export as Parquet and return its path. Unspecified tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_files(output_dir: Path, files: Mapping[str, str]) -> None:
    """Write UTF-8 text files without newline translation."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).write_bytes(content.encode())
