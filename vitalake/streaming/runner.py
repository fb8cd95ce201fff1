"""Start, rate-limit and await streaming queries."""

import json
import zlib
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from vitalake import filesystem
from vitalake.session import default_settings
from vitalake.tables.loads import Load

DEFAULT_MAX_FILES = 10
DEFAULT_MAX_BYTES = 10 * 1024 * 1024
DEFAULT_INTERVAL = "2 minutes"

# By default the file source skips files over a week older than the newest one, which would drop backfilled data.
_UNLIMITED_FILE_AGE = "36500d"

# Use RocksDB to keep unbounded state on disk instead of on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings. By default, a stream processes all pending input in one batch and stops.

    Attributes:
        max_files: Maximum number of files per batch.
        max_bytes: Maximum number of bytes per batch. Spark accepts only one of the two limits.
        interval: Processing-time trigger interval. If set, the stream keeps running and polls for new input.
        after_batch: Called after a batch is written and before the checkpoint commit. If it raises, the
            stream stops, and the next run replays the batch.
    """

    max_files: int | None = None
    max_bytes: int | None = None
    interval: str | None = None
    after_batch: Callable[[Load], None] | None = None

    def __post_init__(self) -> None:
        if self.max_files and self.max_bytes:
            raise ValueError("a batch is limited by files or by bytes, not by both")

    @classmethod
    def by_files(cls, max_files: int = DEFAULT_MAX_FILES) -> "Pace":
        return cls(max_files=max_files)

    @classmethod
    def by_bytes(cls, max_bytes: int = DEFAULT_MAX_BYTES) -> "Pace":
        return cls(max_bytes=max_bytes)

    @property
    def limited(self) -> bool:
        return bool(self.max_files or self.max_bytes)

    def repeating(self, interval: str = DEFAULT_INTERVAL) -> "Pace":
        return replace(self, interval=interval)

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader configured with these limits."""
        limits = {
            "maxFilesPerTrigger": self.max_files,
            "maxBytesPerTrigger": self.max_bytes,
        }
        limit_options = {option: limit for option, limit in limits.items() if limit}
        return spark.readStream.options(maxFileAge=_UNLIMITED_FILE_AGE, **limit_options)


ONE_LOAD = Pace()


def stream_name(checkpoint_path: str) -> str:
    """Build a unique query name from the checkpoint directory's name and a hash of its path."""
    path = checkpoint_path.rstrip("/")
    return f"{path.rpartition('/')[2]}_{zlib.crc32(path.encode()):08x}"


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Load], None],
    checkpoint_path: str,
    pace: Pace = ONE_LOAD,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` for each micro-batch and block until the query terminates, raising if it fails.

    On restart, Spark replays the last uncommitted batch with the same ``Load``, so tables can skip duplicate writes.
    The load's writer is the checkpoint's query ID, so a new checkpoint's batches never collide with an old one's.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load = Load(
            json.loads(filesystem.read_text(spark, f"{checkpoint_path}/metadata"))[
                "id"
            ],
            batch_id,
        )
        write_batch(batch_df, load)
        if pace.after_batch:
            pace.after_batch(load)

    writer = (
        stream_df.writeStream.queryName(stream_name(checkpoint_path))
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=pace.interval)
        if pace.interval
        else writer.trigger(availableNow=True)
    )
    # Cap file listing parallelism; by default Spark launches one listing task per file in the batch.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            _task_count(spark)
        )
    }
    with default_settings(spark, listing_settings):
        with default_settings(spark, _state_settings(spark, output_mode)):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def stop_stream(spark: SparkSession, checkpoint_path: str) -> None:
    """Stop the long-running query that uses this checkpoint. Call from another thread."""
    for query in spark.streams.active:
        if query.name == stream_name(checkpoint_path):
            query.stop()


def _state_settings(spark: SparkSession, output_mode: str) -> dict[str, str]:
    """Return the state store settings for a new query.

    In this project, append-mode queries are stateless and complete-mode queries keep little state.
    """
    if output_mode == "append":
        return {}
    partition_settings = {"spark.sql.shuffle.partitions": str(_task_count(spark))}
    return (
        partition_settings | _ROCKSDB_STATE_SETTINGS
        if output_mode == "update"
        else partition_settings
    )


def _task_count(spark: SparkSession) -> int:
    """Return one task per core, but at least Spark's default of 200 on a cluster, which may still be scaling up."""
    sc = spark.sparkContext
    return max(sc.defaultParallelism, 1 if sc.master.startswith("local") else 200)
