"""Bronze to silver: clean pending rows and upsert them into the keyed tables.

All rows pending at the start of a run are merged as one load, regardless of batch boundaries. Splitting a load
would change the result: duplicates of a new key are all inserted within a single merge, but overwrite each other
across separate merges.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import groupby

from pyspark.sql import DataFrame

from vitalake.feeds import overdoses
from vitalake.operators.upsert import MergeRule
from vitalake.schemas import DEATH_COLUMNS, INDICATOR_KEY, INGESTION_DATE, OVERDOSE_KEY
from vitalake.session import cached, run_in_parallel
from vitalake.streaming.runner import ONE_LOAD, Pace, run_stream
from vitalake.tables.backlog import Backlog
from vitalake.tables.loads import Load
from vitalake.tables.paired import MergeBuffer
from vitalake.tables.snapshot import Snapshot
from vitalake.tables.versioned import VersionedTable

# Transforms bronze rows into indicator, description, country, year and value, plus any named passthrough columns.
Cleaner = Callable[..., DataFrame]

INDICATOR_MERGE = MergeRule(
    INDICATOR_KEY, precedence=[INGESTION_DATE], columns=["value"]
)
DESCRIPTION_MERGE = MergeRule(["indicator"])
OVERDOSE_MERGE = MergeRule(OVERDOSE_KEY, columns=["country_name", *DEATH_COLUMNS])


def refine_indicators(
    bronze: DataFrame,
    clean: Cleaner,
    figures: VersionedTable | MergeBuffer,
    descriptions: VersionedTable,
    checkpoint_path: str,
    pace: Pace = ONE_LOAD,
    *,
    before_merge: Callable[[DataFrame, Load], None] | None = None,
) -> None:
    """Merge any indicator feed's bronze stream into the shared indicator and description tables.

    Cleaning is applied in the streaming plan, since filter pushdown and column pruning only reach the scan there.
    ``before_merge`` is called with each load's cleaned rows, including on replay.
    """

    def merge_load(cleaned_df: DataFrame, load: Load) -> None:
        with cached(cleaned_df):
            if before_merge:
                before_merge(cleaned_df, load)
            run_in_parallel(
                cleaned_df.sparkSession,
                lambda: figures.merge(cleaned_df, INDICATOR_MERGE, load),
                lambda: merge_descriptions(descriptions, cleaned_df, load),
            )

    _merge_as_one_load(
        clean(bronze, INGESTION_DATE),
        merge_load,
        [figures, descriptions],
        checkpoint_path,
        pace,
    )


def merge_descriptions(
    table: VersionedTable, cleaned_df: DataFrame, load: Load | None = None
) -> None:
    """Merge the distinct (indicator, description) pairs from cleaned rows into the table."""
    table.merge(
        cleaned_df.select("indicator", "description").distinct(),
        DESCRIPTION_MERGE,
        load,
    )


def refine_overdoses(
    bronze: DataFrame,
    table: VersionedTable,
    checkpoint_path: str,
    pace: Pace = ONE_LOAD,
) -> None:
    """Merge a stream of overdose documents. Each load overwrites matching country-years, even with zero values."""

    def merge_load(documents_df: DataFrame, load: Load) -> None:
        table.merge(overdoses.reshape(documents_df), OVERDOSE_MERGE, load)

    _merge_as_one_load(bronze, merge_load, [table], checkpoint_path, pace)


def _merge_as_one_load(
    stream_df: DataFrame,
    merge_load: Callable[[DataFrame, Load], None],
    tables: Sequence[VersionedTable],
    checkpoint_path: str,
    pace: Pace,
) -> None:
    """Pass all pending rows of a stream to ``merge_load`` in a single call.

    Without a batch size limit, they form one batch. With a limit, batches are staged in a backlog and merged when the
    stream ends, using the last batch's ID. If an earlier run left batches pending, this run's are added to them.
    """
    if pace.limited and pace.interval:
        raise ValueError(
            "a repeating silver job takes no batch limit: it would never know that a load is whole"
        )
    backlog = Backlog(stream_df.sparkSession, f"{checkpoint_path}/backlog")

    def get_snapshots() -> list[Snapshot]:
        return [table.snapshot() for table in tables]

    if pace.limited or backlog.waiting(*get_snapshots()):
        run_stream(
            stream_df, backlog.add, checkpoint_path, replace(pace, interval=None)
        )
        snapshots = get_snapshots()
        # Batches already committed to one of the tables belong to an interrupted load, which is completed separately.
        for _, batches in groupby(
            backlog.waiting(*snapshots),
            lambda load: any(s.contains(load) for s in snapshots),
        ):
            loads = list(batches)
            merge_load(backlog.read(loads, stream_df.schema), loads[-1])
        backlog.release(*get_snapshots())
        if not pace.interval:
            return
    run_stream(stream_df, merge_load, checkpoint_path, pace)
