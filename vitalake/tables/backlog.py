"""Staging area for batches that are later merged into a table together."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalake import filesystem
from vitalake.tables.loads import Load
from vitalake.tables.snapshot import Snapshot


@dataclass(frozen=True)
class Backlog:
    """Parquet batches staged under ``<path>/load-<writer>-<number>/``. Table snapshots determine which are pending."""

    spark: SparkSession
    path: str

    def add(self, batch_df: DataFrame, load: Load) -> None:
        """Stage a batch. The write is atomic and idempotent on replay."""
        with filesystem.writing(self.spark, self.path, "_incoming") as staging_path:
            batch_df.write.parquet(staging_path)
        filesystem.publish(self.spark, staging_path, self._folder(load))

    def loads(self) -> list[Load]:
        """List all staged batches in ascending order of load number."""
        matches = (
            re.fullmatch(r"load-(.+)-(\d+)", name)
            for name in filesystem.list_names(self.spark, self.path)
        )
        return sorted(
            (Load(match[1], int(match[2])) for match in matches if match),
            key=lambda load: load.number,
        )

    def waiting(self, *snapshots: Snapshot) -> list[Load]:
        """List the batches missing from at least one of the snapshots."""
        return [
            load
            for load in self.loads()
            if not all(snapshot.contains(load) for snapshot in snapshots)
        ]

    def read(self, loads: Sequence[Load], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._folder, loads))

    def size(self, loads: Sequence[Load]) -> int:
        return sum(filesystem.size(self.spark, self._folder(load)) for load in loads)

    def spent_folders(self, *snapshots: Snapshot) -> list[str]:
        """List the directories of batches already committed in every snapshot."""
        return [
            self._folder(load)
            for load in self.loads()
            if all(snapshot.contains(load) for snapshot in snapshots)
        ]

    def release(self, *snapshots: Snapshot) -> None:
        """Delete the ``spent_folders`` that were written by the current run."""
        for batch_dir in self.spent_folders(*snapshots):
            filesystem.discard(self.spark, batch_dir)

    def _folder(self, load: Load) -> str:
        return f"{self.path}/load-{load.writer}-{load.number}"
