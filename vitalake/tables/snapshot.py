"""Metadata for one table version: its schema, Parquet data folders and applied loads."""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalake.functions.names import quote, text_literal
from vitalake.tables.loads import Load

# Sentinel partition name for all rows of an unpartitioned table.
UNPARTITIONED = ""


@dataclass(frozen=True)
class Part:
    """The output folder of one Spark write and the partitions in it that are still active."""

    folder: str
    columns: list[str]
    partitions: list[str]


@dataclass(frozen=True)
class Snapshot:
    version: int
    schema: StructType
    partition_by: str | None
    parts: list[Part] = field(default_factory=list)
    last_loads: dict[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({**asdict(self), "schema": self.schema.jsonValue()}, indent=1)

    @classmethod
    def from_json(cls, text: str) -> "Snapshot":
        metadata = json.loads(text)
        parts = [Part(**part) for part in metadata["parts"]]
        return cls(
            **{
                **metadata,
                "schema": StructType.fromJson(metadata["schema"]),
                "parts": parts,
            }
        )

    @property
    def folders(self) -> set[str]:
        return {part.folder for part in self.parts}

    @property
    def partitions(self) -> set[str]:
        return {partition for part in self.parts for partition in part.partitions}

    @property
    def partition_name_sql(self) -> str:
        """The SQL expression for a row's partition folder name."""
        if not self.partition_by:
            return text_literal(UNPARTITIONED)
        value = f"coalesce(CAST({quote(self.partition_by)} AS STRING), '__HIVE_DEFAULT_PARTITION__')"
        return f"concat({text_literal(self.partition_by)}, '=', {value})"

    def partition_number_sql(self, partitions: Collection[str]) -> str:
        """Return a SQL expression that maps rows in the given partitions to a zero-based partition index."""
        if not self.partition_by:
            return "0"
        data_type = self.schema[self.partition_by].dataType.simpleString()
        # The null partition's name sorts last, so its index never collides with another partition's.
        values = (
            f"try_cast({text_literal(name.rpartition('=')[2])} AS {data_type})"
            for name in sorted(partitions)
        )
        position = (
            f"array_position(array({', '.join(values)}), {quote(self.partition_by)})"
        )
        return f"coalesce({position}, 0) % {len(partitions)}"

    def contains(self, load: Load | None) -> bool:
        return load is not None and self.last_loads.get(load.writer, -1) >= load.number

    def only(self, partitions: Collection[str]) -> "Snapshot":
        """Return a copy of this snapshot pruned to the given partitions."""
        parts = [
            replace(part, partitions=sorted(set(part.partitions) & set(partitions)))
            for part in self.parts
        ]
        return replace(self, parts=[part for part in parts if part.partitions])

    def read(self, spark: SparkSession, table_path: str) -> DataFrame:
        """Read the snapshot as a DataFrame. Columns added after a part was written are null for its rows."""

        def read_part(part: Part) -> DataFrame:
            folder = f"{table_path}/{part.folder}"
            reader = spark.read.schema(self.schema).option("basePath", folder)
            return reader.parquet(
                *(f"{folder}/{partition}" for partition in part.partitions)
            )

        if not self.parts:
            return spark.sql(self.to_sql(table_path))
        return reduce(DataFrame.union, map(read_part, self.parts)).select(
            *map(quote, self.schema.names)
        )

    def to_sql(self, table_path: str) -> str:
        """Return a SQL query that reads the snapshot, suitable for a view definition."""

        def build_select(available_columns: Collection[str]) -> str:
            return "SELECT " + ", ".join(
                f"CAST({quote(column.name) if column.name in available_columns else 'NULL'}"
                f" AS {column.dataType.simpleString()}) AS {quote(column.name)}"
                for column in self.schema
            )

        part_queries = [
            f"{build_select(part.columns)} FROM parquet.{quote(f'{table_path}/{part.folder}')}"
            f" WHERE {self.partition_name_sql} IN ({', '.join(map(text_literal, part.partitions))})"
            for part in self.parts
        ]
        return " UNION ALL ".join(part_queries) or f"{build_select(())} WHERE false"
