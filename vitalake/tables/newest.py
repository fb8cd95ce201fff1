"""A merge-on-read table of the latest row per key, for streams whose batches are much smaller than the table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from vitalake.operators.groups import max_per_key
from vitalake.tables.backlog import Backlog
from vitalake.tables.loads import Load
from vitalake.tables.snapshot import Snapshot
from vitalake.tables.versioned import VersionedTable

_BATCH_COLUMN = "_batch"


def get_batch_backlog(base: VersionedTable) -> Backlog:
    """Return the backlog of appended batches for a ``MergeOnReadTable`` on this base table."""
    return Backlog(base.spark, f"{base.path}/appended")


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends batches on write and merges them with ``base`` on read, keeping the latest row per key.

    Pending batches are compacted into the base table once they reach its size. This amortizes the compaction cost, so
    total rows written scale with the input, regardless of the batch count. Only one writer at a time is supported.

    Attributes:
        order: Ordering columns; the row with the highest values is the latest for its key. Defaults to the batch ID.
    """

    base: VersionedTable
    keys: Sequence[str]
    order: Sequence[str] = (_BATCH_COLUMN,)

    def add(self, batch_df: DataFrame, load: Load) -> None:
        """Append a batch, immediately visible to readers. A replayed batch is evaluated but has no effect."""
        if any(
            pending_load.writer != load.writer
            for pending_load in self._backlog.waiting(self.base.snapshot())
        ):
            self.fold()
        self._backlog.add(
            batch_df.withColumn(_BATCH_COLUMN, lit(load.number).cast("long")), load
        )
        snapshot = self.base.snapshot()
        if self._backlog.size(self._backlog.waiting(snapshot)) >= self.base.size(
            snapshot
        ):
            self.fold()

    def read(self) -> DataFrame:
        snapshot = self.base.snapshot()
        return self._newest(snapshot, self._backlog.waiting(snapshot))

    def fold(self) -> None:
        """Compact pending batches into the base table.

        Their files are retained until the next compaction so that in-flight reads can finish.
        """
        snapshot = self.base.snapshot()
        if pending_loads := self._backlog.waiting(snapshot):
            self.base.replace(self._newest(snapshot, pending_loads), pending_loads[-1])
            self._backlog.release(snapshot)

    @property
    def _backlog(self) -> Backlog:
        return get_batch_backlog(self.base)

    def _newest(self, snapshot: Snapshot, pending_loads: list[Load]) -> DataFrame:
        base_df = self.base.read(snapshot.version)
        if not pending_loads:
            return base_df
        pending_df = self._backlog.read(
            pending_loads,
            StructType([*base_df.schema, StructField(_BATCH_COLUMN, LongType())]),
        )
        value_columns = [
            name for name in base_df.columns if name not in (*self.keys, *self.order)
        ]
        combined_df = base_df.unionByName(pending_df, allowMissingColumns=True)
        return max_per_key(
            combined_df, self.keys, [*self.order, *value_columns]
        ).select(base_df.columns)
