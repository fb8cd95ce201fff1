"""Directory layout of the data lake under a base path.

::

    <base>/landing/<feed>/            files waiting to be ingested
    <base>/edition-0001/bronze/       raw rows, one table per feed
                        silver/       cleaned, keyed tables
                        gold/         feature tables
                        checkpoints/  one per stream

All data derived from the landed files belongs to a numbered edition. Jobs use the latest edition, and a clean-up
creates the next one.
"""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalake import filesystem, schemas
from vitalake.feeds import economy, health
from vitalake.sources.landing import Landing
from vitalake.streaming.readers import read_table_stream
from vitalake.streaming.runner import Pace
from vitalake.tables import catalog
from vitalake.tables.appended import AppendedTable
from vitalake.tables.newest import get_batch_backlog
from vitalake.tables.versioned import VersionedTable

log = logging.getLogger(__name__)

# The CSV feeds that share the indicator tables, mapped to their normalisation functions.
INDICATOR_FEEDS = {schemas.HEALTH: health.normalise, schemas.ECONOMY: economy.normalise}

_LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    """The folders and tables of one edition. Without a database, tables have paths but no catalog names."""

    spark: SparkSession
    base_path: str
    database: str | None
    edition: int
    outside_bronze: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, base_path: str, database: str | None = None
    ) -> "Lake":
        """Open the latest edition under a base path, creating its folder and the database if needed."""
        base_path = filesystem.qualify_path(spark, base_path)
        matches = (
            re.fullmatch(r"edition-(\d+)", name)
            for name in filesystem.list_names(spark, base_path)
        )
        return cls(
            spark,
            base_path,
            database,
            max((int(match[1]) for match in matches if match), default=1),
        )._start()

    def with_bronze(self, paths: Mapping[str, str] | None) -> "Lake":
        """Return a copy of this lake that reads the given feeds from external bronze tables."""
        return replace(self, outside_bronze=paths or {})

    @property
    def root(self) -> str:
        return f"{self.base_path}/edition-{self.edition:04d}"

    def landing(self, feed: str, *, packed: bool = False) -> Landing:
        return Landing(f"{self.base_path}/landing/{feed}", packed)

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def bronze(self, feed: str) -> AppendedTable:
        return AppendedTable(
            self.spark,
            f"{self.root}/bronze/{feed}",
            schemas.dated(schemas.FEED_SCHEMAS[feed]),
        )

    def bronze_rows(self, feed: str) -> DataFrame:
        table = self.bronze(feed)
        return replace(table, path=self.outside_bronze.get(feed, table.path)).read()

    def bronze_stream(self, feed: str, pace: Pace) -> DataFrame:
        table = self.bronze(feed)
        return read_table_stream(
            self.spark,
            self.outside_bronze.get(feed) or table.create().path,
            table.schema,
            pace,
        )

    @property
    def indicators(self) -> VersionedTable:
        return self.table(
            "silver",
            "silver_health_indicators",
            schemas.INDICATORS_SCHEMA,
            partition_by="year",
        )

    @property
    def descriptions(self) -> VersionedTable:
        return self.table(
            "silver",
            "silver_health_indicators_descriptions",
            schemas.DESCRIPTIONS_SCHEMA,
        )

    @property
    def overdoses(self) -> VersionedTable:
        return self.table("silver", "overdoses_silver", schemas.OVERDOSES_SCHEMA)

    @property
    def gold_health(self) -> VersionedTable:
        return self.table("gold", "gold_health_indicators", schemas.GOLD_HEALTH_SCHEMA)

    @property
    def gold_all(self) -> VersionedTable:
        return self.table("gold", "gold_all_indicators", schemas.GOLD_ALL_SCHEMA)

    def table(
        self, layer: str, name: str, schema: StructType, partition_by: str | None = None
    ) -> VersionedTable:
        qualified_name = (
            catalog.TableName(self.database, name) if self.database else None
        )
        return VersionedTable(
            self.spark,
            f"{self.root}/{layer}/{name}",
            schema,
            partition_by,
            qualified_name,
        )

    def make_folders(self) -> None:
        """Create the landing, bronze, silver and gold folders."""
        for feed in schemas.FEEDS:
            filesystem.make_directory(self.spark, self.landing(feed).path)
        for layer in _LAYERS:
            filesystem.make_directory(self.spark, f"{self.root}/{layer}")

    def unused_folders(self) -> dict[str, int]:
        """Return the size in bytes of each unused folder: older editions, expired versions and compacted batches.

        These were created by earlier runs, so the library leaves their deletion to the lake's owner.
        """
        old_edition_roots = (
            replace(self, edition=edition).root for edition in range(1, self.edition)
        )
        folders = [
            folder
            for folder in old_edition_roots
            if filesystem.exists(self.spark, folder)
        ]
        for layer in _LAYERS:
            for name in filesystem.list_names(self.spark, f"{self.root}/{layer}"):
                if (
                    table := VersionedTable(self.spark, f"{self.root}/{layer}/{name}")
                ).exists():
                    folders += table.expired_folders() + get_batch_backlog(
                        table
                    ).spent_folders(table.snapshot())
        return {folder: filesystem.size(self.spark, folder) for folder in folders}

    def clean_up(self) -> "Lake":
        """Drop the database and start a new edition with no tables or checkpoints. Landed files are retained.

        The old edition is deleted only if this run created it. Otherwise it is never read again and is
        reported by ``unused_folders``, so that a mistyped base path cannot cause data loss.
        """
        if self.database:
            catalog.drop_database(self.spark, self.database)
        new_lake = replace(self, edition=self.edition + 1)._start()
        if not filesystem.discard(self.spark, self.root):
            log.warning("%s is no longer used and can be removed", self.root)
        return new_lake

    def _start(self) -> "Lake":
        filesystem.make_directory(self.spark, self.root)
        if self.database:
            catalog.create_database(
                self.spark, self.database, f"{self.base_path}/catalog/{self.database}"
            )
        return self
