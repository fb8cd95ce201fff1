"""A keyed Parquet table with atomic commits.

Parquet folders can't be merged into or replaced while they are being read, so changes are copy-on-write: each
writes the affected partitions to a new folder, then commits a small numbered snapshot file listing the active
folders. Readers use the highest version. Concurrency is optimistic: if two writers race for a version, the one
that fails retries on top of the other's commit. Like Spark checkpoints, this requires atomic file system renames.
"""

import logging
import math
import random
import time
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
)
from pyspark.sql.types import DateType, IntegralType, NumericType, StructType

from vitalake import filesystem
from vitalake.functions.names import quote
from vitalake.operators.groups import key_hash
from vitalake.operators.lookup import lookup
from vitalake.operators.partitioning import rebalance_for_write, write_partitioned
from vitalake.operators.upsert import MergeRule, insert_all, upsert_large, upsert_small
from vitalake.session import cached
from vitalake.tables import catalog
from vitalake.tables.loads import Load
from vitalake.tables.snapshot import UNPARTITIONED, Part, Snapshot

log = logging.getLogger(__name__)

# A load whose in-memory size is this multiple of the target files' size has about a fifth of their rows. Above that,
# shuffling both sides is faster than a broadcast.
_SMALL_LOAD_RATIO = 3

# Per-task sizing for large merges: the maximum load bytes to hash and the approximate file bytes to rewrite. Within
# those limits, each core gets a few tasks as long as they are large enough to justify the scheduling overhead.
_TASK_LOAD_BYTES = 64 * 1024 * 1024
_TASK_FILE_BYTES = 64 * 1024 * 1024
_MIN_TASK_BYTES = 4 * 1024 * 1024
_TASKS_PER_CORE = 3


class WriteConflictError(RuntimeError):
    """Raised when every commit attempt conflicts with a concurrent writer."""


@dataclass(frozen=True)
class VersionedTable:
    """A handle to the versioned table at ``path``.

    Attributes:
        schema: The initial schema used by ``create``. Merges may add columns.
        partition_by: The integer or date column by which ``create`` partitions a new table.
        name: The catalog name used by ``register``. Once registered, the entry is refreshed after every commit.
        attempts: The maximum number of commit attempts before ``WriteConflictError`` is raised.
        kept_versions: The number of versions retained for queries that are still running.
        broadcast_bytes: The maximum size of a load that is broadcast instead of shuffled with the target rows.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: str | None = None
    name: catalog.TableName | None = None
    attempts: int = 5
    kept_versions: int = 3
    broadcast_bytes: int = 32 * 1024 * 1024

    def exists(self) -> bool:
        return self._has_version(0)

    def create(self) -> "VersionedTable":
        """Create an empty table if it doesn't exist."""
        filesystem.require_atomic_renames(self.spark, self.path)
        if not self.exists():
            if self.schema is None:
                raise ValueError(
                    f"a schema is needed to create the table at {self.path}"
                )
            if self.partition_by and not isinstance(
                self.schema[self.partition_by].dataType, IntegralType | DateType
            ):
                raise ValueError(
                    f"partition column {self.partition_by} must be an integer or a date"
                )
            self._commit(Snapshot(0, self.schema, self.partition_by))
        return self

    def register(self) -> "VersionedTable":
        """Register the current version in the catalog, retrying if another writer commits in the meantime."""
        path = filesystem.qualify_path(self.spark, self.path)
        while True:
            current = self.snapshot()
            catalog.register(self.spark, self.name, current.to_sql(path))
            if not self._has_version(current.version + 1):
                return self

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for ``version``, defaulting to the latest."""
        version = self._current_version() if version is None else version
        return Snapshot.from_json(
            filesystem.read_text(self.spark, self._version_file(version))
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest. Later commits don't affect the result."""
        return self.snapshot(version).read(self.spark, self.path)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Null-safe semi-join the table on all columns of ``keys_df``, which must include any partition column."""
        affected, keys_df = self._reached_by(keys_df, self.snapshot())
        return lookup(
            affected.read(self.spark, self.path),
            keys_df,
            keys_df.columns,
            "semi",
            nulls_match=True,
        )

    def size(self, snapshot: Snapshot) -> int:
        """Return the total size in bytes of the folders referenced by the snapshot."""
        return sum(
            filesystem.size(self.spark, f"{self.path}/{folder}")
            for folder in snapshot.folders
        )

    def replace(self, df: DataFrame, load: Load | None = None) -> None:
        """Overwrite the table with ``df``."""
        self.update(lambda _: df, load)

    def update(
        self, transform: Callable[[DataFrame], DataFrame], load: Load | None = None
    ) -> None:
        """Overwrite the table with the result of applying ``transform`` to its rows."""

        def plan_update(base: Snapshot) -> tuple[Snapshot, DataFrame]:
            return base, rebalance_for_write(
                transform(base.read(self.spark, self.path)), base.partition_by
            )

        self._rewrite(plan_update, load)

    def update_keys(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
    ) -> None:
        """Rewrite the rows matched by ``read_keys`` using ``transform``. A small key set shuffles no other rows."""

        def plan_update(base: Snapshot) -> tuple[Snapshot, DataFrame]:
            affected, lookup_df = self._reached_by(keys_df, base)
            target_df = affected.read(self.spark, self.path)
            matched_df, unmatched_df = (
                lookup(target_df, lookup_df, keys_df.columns, how, nulls_match=True)
                for how in ("semi", "anti")
            )
            return affected, unmatched_df.unionByName(
                rebalance_for_write(transform(matched_df), base.partition_by)
            )

        self._rewrite(plan_update, load)

    def merge(
        self, source_df: DataFrame, rule: MergeRule, load: Load | None = None
    ) -> None:
        """Upsert ``source_df``. Unaffected partitions are neither read nor written, and empty input creates no version.

        Affected partitions are scanned once in full and once for their keys. A small load doesn't shuffle them.
        """
        partition_by = self.snapshot().partition_by
        if partition_by and partition_by not in rule.keys:
            raise ValueError(
                f"merge keys must include the partition column {partition_by}"
            )
        merge_columns = [*rule.keys, *rule.precedence, *rule.written(source_df)]

        def plan_merge(base: Snapshot) -> tuple[Snapshot, DataFrame] | None:
            if not base.parts:
                return base, rebalance_for_write(
                    insert_all(base.read(self.spark, self.path), source_df, rule),
                    partition_by,
                )
            load_bytes = _estimate_partition_bytes(
                cache_stack.enter_context(cached(source_df)), merge_columns, base
            )
            if not load_bytes and set(rule.written(source_df)) <= set(
                base.schema.names
            ):
                return None
            affected = base.only(load_bytes)
            target_df = affected.read(self.spark, self.path)
            file_bytes = self.size(affected)
            if sum(load_bytes.values()) <= min(
                self.broadcast_bytes, _SMALL_LOAD_RATIO * file_bytes
            ):
                return affected, upsert_small(
                    target_df, source_df, rule, cluster_by=partition_by
                )
            num_buckets = _tasks_per_partition(
                load_bytes, file_bytes, self.spark.sparkContext.defaultParallelism
            )
            task_id = expr(base.partition_number_sql(load_bytes)) * num_buckets + pmod(
                key_hash(rule.keys), lit(num_buckets)
            )
            return affected, upsert_large(
                target_df,
                source_df,
                rule,
                task=task_id,
                tasks=num_buckets * len(load_bytes),
            )

        with ExitStack() as cache_stack:
            self._rewrite(plan_merge, load)

    def expired_folders(self) -> list[str]:
        """List folders that no retained version uses. Earlier runs wrote them, so deletion is left to the owner."""
        oldest_retained = self._current_version() - self.kept_versions + 1
        folders = [
            folder
            for version in range(oldest_retained)
            for folder in sorted(self._last_used_by(version))
        ]
        existing_folders = set(filesystem.list_names(self.spark, self.path))
        return [
            f"{self.path}/{folder}" for folder in folders if folder in existing_folders
        ]

    def _reached_by(
        self, keys_df: DataFrame, base: Snapshot
    ) -> tuple[Snapshot, DataFrame]:
        """Return ``base`` pruned to the keys' partitions, and ``keys_df`` with a broadcast hint if small enough."""
        sizes = _estimate_partition_bytes(keys_df, keys_df.columns, base)
        return base.only(sizes), (
            broadcast(keys_df)
            if sum(sizes.values()) <= self.broadcast_bytes
            else keys_df
        )

    def _rewrite(
        self,
        build_plan: Callable[[Snapshot], tuple[Snapshot, DataFrame] | None],
        load: Load | None,
    ) -> None:
        """Commit the next version, retrying on conflict, unless ``load`` has already been applied.

        ``build_plan`` takes the current snapshot and returns the partitions to overwrite and their replacement rows,
        or None if there is nothing to change.
        """
        for attempt in range(self.attempts):
            time.sleep(random.uniform(0, 0.1 * attempt**2))
            base = self.snapshot()
            if base.contains(load) or not (plan := build_plan(base)):
                return
            affected, replacement_df = plan
            new_part = self._write(replacement_df, base.partition_by)
            retained_parts = base.only(base.partitions - affected.partitions).parts
            parts = (
                [*retained_parts, new_part] if new_part.partitions else retained_parts
            )
            last_loads = base.last_loads | ({load.writer: load.number} if load else {})
            if self._commit(
                Snapshot(
                    base.version + 1,
                    replacement_df.schema,
                    base.partition_by,
                    parts,
                    last_loads,
                )
            ):
                self._after_commit(base.version + 1)
                return
            log.info(
                "another writer took version %d of %s", base.version + 1, self.path
            )
            self._discard(new_part.folder)
        raise WriteConflictError(
            f"gave up on {self.path} after {self.attempts} attempts"
        )

    def _write(self, df: DataFrame, partition_by: str | None) -> Part:
        with filesystem.writing(self.spark, self.path, "data") as path:
            write_partitioned(df, path, partition_by)
        partitions = (
            (name for name in filesystem.list_names(self.spark, path) if "=" in name)
            if partition_by
            else [UNPARTITIONED]
        )
        return Part(path.rpartition("/")[2], df.columns, list(partitions))

    def _commit(self, snapshot: Snapshot) -> bool:
        return filesystem.claim(
            self.spark, self._version_file(snapshot.version), snapshot.to_json()
        )

    def _after_commit(self, version: int) -> None:
        if self.name and catalog.is_registered(self.spark, self.name):
            self.register()
        if version >= self.kept_versions:
            for folder in self._last_used_by(version - self.kept_versions):
                self._discard(folder)

    def _discard(self, folder: str) -> None:
        filesystem.discard(self.spark, f"{self.path.rstrip('/')}/{folder}")

    def _last_used_by(self, version: int) -> set[str]:
        return self.snapshot(version).folders - self.snapshot(version + 1).folders

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}/snapshot.json"

    def _has_version(self, version: int) -> bool:
        return filesystem.exists(self.spark, self._version_file(version))

    def _current_version(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""
        version, step = -1, 1
        while step:
            if self._has_version(version + step):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version < 0:
            raise FileNotFoundError(f"no table at {self.path}")
        return version


def _tasks_per_partition(
    load_bytes: dict[str, int], file_bytes: int, num_cores: int
) -> int:
    """Return the number of tasks to use for each affected partition in a large merge."""
    parallelism = min(
        _TASKS_PER_CORE * num_cores,
        (sum(load_bytes.values()) + file_bytes) / _MIN_TASK_BYTES,
    )
    total_tasks = max(parallelism, file_bytes / _TASK_FILE_BYTES)
    return math.ceil(
        max(total_tasks / len(load_bytes), max(load_bytes.values()) / _TASK_LOAD_BYTES)
    )


def _estimate_partition_bytes(
    df: DataFrame, columns: list[str], table: Snapshot
) -> dict[str, int]:
    """Estimate the in-memory size in bytes of the given columns of ``df``, grouped by table partition."""
    var_width_cols = (
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, NumericType | DateType)
    )
    lengths = (
        coalesce(octet_length(col(quote(name)).cast("string")), lit(0))
        for name in var_width_cols
    )
    partition_cols = [quote(table.partition_by)] if table.partition_by else []
    sizes_df = df.groupBy(*partition_cols).agg(
        F.sum(sum(lengths, lit(16 * len(columns)))).alias("_bytes")
    )
    return dict(
        sizes_df.filter("_bytes > 0")
        .selectExpr(table.partition_name_sql, "_bytes")
        .collect()
    )
