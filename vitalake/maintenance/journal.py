"""Journaled merges into silver that allow any load to be rolled back, even after later loads have been merged."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from vitalake import filesystem
from vitalake.operators.groups import with_group_totals
from vitalake.operators.lookup import lookup
from vitalake.operators.upsert import MergeRule, upsert
from vitalake.schemas import INDICATOR_KEY, INDICATORS_SCHEMA, INGESTION_DATE, dated
from vitalake.session import cached
from vitalake.streaming.refine import Cleaner, refine_indicators
from vitalake.tables.backlog import Backlog
from vitalake.tables.loads import Load
from vitalake.tables.versioned import VersionedTable

_ENTRY_SCHEMA = (
    dated(INDICATORS_SCHEMA).add("load", "integer").add("was_stored", "boolean")
)
_REPLAY_MERGE = MergeRule(
    INDICATOR_KEY, precedence=["load", INGESTION_DATE], columns=["value"]
)


@dataclass(frozen=True)
class Journal:
    """A change log at ``path`` that stores each load's rows and the pre-merge table rows for the same keys.

    Its size depends on the loads rather than the table, and it needs no old table versions. Loads are numbered from 1.
    A rollback discards any other writes to the same keys, so a feed must only be merged through its journal.
    """

    table: VersionedTable
    path: str

    def follow(
        self,
        bronze: DataFrame,
        cleaner: Cleaner,
        descriptions: VersionedTable,
        checkpoint_path: str,
    ) -> None:
        """Record the pending rows of a bronze stream as the next load, and merge them."""
        refine_indicators(
            bronze,
            cleaner,
            self.table,
            descriptions,
            checkpoint_path,
            before_merge=self._record,
        )

    def withdraw(self, load_number: int) -> None:
        """Roll back a load in one atomic table update. Safe to retry if interrupted.

        Only the keys in that load are recomputed. Its rows remain in bronze, but the checkpoint is already past them.
        """
        merged_loads = self._merged_loads()
        if load_number - 1 not in (load.number for load in merged_loads):
            raise ValueError(
                f"no load {load_number} was merged through the journal at {self.path}"
            )
        spark = self.table.spark
        marker_dir = f"{self.path}/withdrawn"
        filesystem.make_directory(spark, f"{marker_dir}/{load_number}")
        withdrawn = [int(name) for name in filesystem.list_names(spark, marker_dir)]

        entries = self._entries.read(merged_loads, _ENTRY_SCHEMA)
        load = col("load")
        was_stored = col("was_stored")
        # This load's rows only identify the affected keys, and no later pre-merge rows hold those keys' original state.
        relevant_entries = entries.filter(
            (was_stored & (load <= load_number)) | (~was_stored & (load != load_number))
        )
        with (
            cached(
                entries.filter(load == load_number).select(*INDICATOR_KEY).distinct()
            ) as affected_keys,
            cached(
                lookup(
                    relevant_entries,
                    affected_keys,
                    INDICATOR_KEY,
                    "semi",
                    nulls_match=True,
                )
            ) as history,
            cached(_get_remaining_entries(history, withdrawn)) as remaining_entries,
        ):
            self.table.update_keys(
                affected_keys, lambda _: _replay_entries(remaining_entries)
            )

    @property
    def _entries(self) -> Backlog:
        return Backlog(self.table.spark, f"{self.path}/loads")

    def _merged_loads(self) -> list[Load]:
        """Return the recorded loads that were merged, including empty loads, which the table does not track."""
        snapshot = self.table.snapshot()
        loads = self._entries.loads()
        return [
            load
            for load in loads
            if snapshot.contains(load)
            or self._entries.read([load], _ENTRY_SCHEMA).isEmpty()
        ]

    def _record(self, batch: DataFrame, load: Load) -> None:
        if any(
            recorded_load.writer != load.writer
            for recorded_load in self._entries.loads()
        ):
            raise ValueError(
                f"the journal at {self.path} belongs to another checkpoint"
            )
        existing_rows = self.table.read_keys(batch.select(*INDICATOR_KEY)).withColumn(
            "was_stored", lit(True)
        )
        entries = batch.withColumn("was_stored", lit(False)).unionByName(
            existing_rows, allowMissingColumns=True
        )
        self._entries.add(
            entries.withColumn("load", lit(load.number + 1)).select(
                _ENTRY_SCHEMA.names
            ),
            load,
        )


def _get_remaining_entries(history: DataFrame, withdrawn: list[int]) -> DataFrame:
    """Return the entries to replay without the ``withdrawn`` loads, flagging each key's base rows as ``is_earliest``.

    A key's base rows are those that predate its first load or, if there are none, those of its first remaining load.
    """
    load = col("load")
    was_stored = col("was_stored")
    is_remaining = ~was_stored & ~load.isin(withdrawn)
    first_load_aggs = {
        "first": F.min(load),
        "first_stored": F.min(when(was_stored, load)),
        "first_remaining": F.min(when(is_remaining, load)),
    }
    is_original = was_stored & (load == col("first"))
    has_originals = col("first_stored") == col("first")
    is_earliest = when(has_originals, is_original).otherwise(
        load == col("first_remaining")
    )
    return (
        with_group_totals(history, INDICATOR_KEY, first_load_aggs)
        .filter(is_original | is_remaining)
        .select(
            *INDICATORS_SCHEMA.names,
            *_REPLAY_MERGE.precedence,
            is_earliest.alias("is_earliest"),
        )
    )


def _replay_entries(entries: DataFrame) -> DataFrame:
    """Replay the remaining loads in a single upsert, with the same result as merging them in order.

    Later loads only update a key's base rows, so the latest load determines the value.
    """
    is_earliest = col("is_earliest")
    return upsert(
        entries.filter(is_earliest).select(INDICATORS_SCHEMA.names),
        entries.filter(~is_earliest),
        _REPLAY_MERGE,
    )
