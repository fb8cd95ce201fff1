"""Buffered merges that apply two loads in a single table rewrite."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from vitalake.functions.names import quote
from vitalake.operators.upsert import MergeRule
from vitalake.session import cached
from vitalake.tables.loads import Load
from vitalake.tables.newest import get_batch_backlog
from vitalake.tables.snapshot import Snapshot
from vitalake.tables.versioned import VersionedTable


@dataclass(frozen=True)
class MergeBuffer:
    """A table wrapper that buffers one load and merges it together with the next.

    A merge scans and rewrites every affected partition, so pairing loads halves the work on existing rows. The
    pending load is persisted to disk and survives a restart. Readers see it after the next ``merge`` or ``flush``.

    Attributes:
        load_schema: The columns used by the merge rule. All loads must use the same rule.
    """

    table: VersionedTable
    load_schema: StructType

    def snapshot(self) -> Snapshot:
        """Return the table's current snapshot, with the pending load marked as applied."""
        return self._writer.snapshot()

    def merge(self, source_df: DataFrame, rule: MergeRule, load: Load) -> None:
        """Buffer the load, or merge it along with the pending one. The result matches two sequential merges."""
        if self.snapshot().contains(load):
            return
        source_df = source_df.select(*map(quote, self.load_schema.names))
        if (pending_df := self._waiting()) is not None:
            self._merge_both(pending_df, source_df, rule, load)
        elif not source_df.isEmpty():
            get_batch_backlog(self.table).add(source_df, load)

    def flush(self, rule: MergeRule) -> None:
        """Merge any pending load on its own, then release the backlog files of applied loads."""
        if (pending_df := self._waiting()) is not None:
            self._writer.merge(pending_df, rule)
        get_batch_backlog(self.table).release(self.table.snapshot())

    @property
    def _writer(self) -> VersionedTable:
        return _PendingLoadWriter(**vars(self.table))

    def _waiting(self) -> DataFrame | None:
        backlog = get_batch_backlog(self.table)
        pending_loads = backlog.waiting(self.table.snapshot())
        return backlog.read(pending_loads, self.load_schema) if pending_loads else None

    def _merge_both(
        self, pending_df: DataFrame, source_df: DataFrame, rule: MergeRule, load: Load
    ) -> None:
        """Merge both loads at once if their first-key values are disjoint. Otherwise order matters, so merge twice."""
        tagged_df = pending_df.withColumn("_waited", lit(True)).unionByName(
            source_df.withColumn("_waited", lit(False))
        )
        with cached(tagged_df) as combined_df:
            in_both_loads = (F.min("_waited") != F.max("_waited")).alias("_in_both")
            if (
                combined_df.groupBy(quote(rule.keys[0]))
                .agg(in_both_loads)
                .filter("_in_both")
                .isEmpty()
            ):
                self._writer.merge(
                    combined_df, replace(rule, columns=rule.written(source_df)), load
                )
                return
        self._writer.merge(pending_df, rule)
        self.table.merge(source_df, rule, load)


class _PendingLoadWriter(VersionedTable):
    """A table handle that marks the pending load as applied in the same commit that writes its rows."""

    def snapshot(self, version: int | None = None) -> Snapshot:
        committed = super().snapshot(version)
        pending = get_batch_backlog(self).waiting(committed) if version is None else []
        return replace(
            committed,
            last_loads=committed.last_loads
            | {load.writer: load.number for load in pending},
        )
