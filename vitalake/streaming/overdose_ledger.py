"""Latest overdose death counts across all ingested documents, independent of load boundaries.

The standard silver merge lets a late or partial document overwrite newer values. The ledger instead stores the
state needed to reconcile later loads: the version of each current value, entities that have no death counts
yet, and death counts not yet matched to a country.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from vitalake.feeds import overdoses
from vitalake.session import cached
from vitalake.streaming.runner import ONE_LOAD, Pace, run_stream
from vitalake.tables.loads import Load
from vitalake.tables.versioned import VersionedTable


class OverdoseLedger:
    """The overdose ledger table at ``path``, created if it doesn't exist.

    The table is hash-partitioned by entity ID, so a load rewrites only the affected buckets. The bucket count
    is fixed at table creation and doesn't limit the number of tasks or files.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16) -> None:
        self._buckets = buckets
        self._bucket_column = f"bucket_of_{buckets}"
        empty_df = spark.sql("SELECT '' AS entitykey, '' AS variables WHERE false")
        schema = self._entries(
            overdoses.pivot_latest_deaths(empty_df), overdoses.entities(empty_df)
        ).schema
        self.table = VersionedTable(spark, path, schema, self._bucket_column).create()
        if self.table.snapshot().partition_by != self._bucket_column:
            raise ValueError(f"the table at {path} doesn't have {buckets} buckets")

    def read(self) -> DataFrame:
        """Return the current death counts in the silver overdoses schema."""
        return overdoses.to_silver_rows(self.table.read())

    def follow(
        self, bronze: DataFrame, checkpoint_path: str, pace: Pace = ONE_LOAD
    ) -> None:
        """Merge a stream of documents into the ledger."""
        run_stream(bronze, self.take, checkpoint_path, pace)

    def take(self, documents_df: DataFrame, load: Load | None = None) -> None:
        """Merge one load atomically. Only affected entities are recomputed; other rows are copied unchanged."""
        with (
            cached(
                overdoses.entities(documents_df).dropna(subset=["entity_id", "code"])
            ) as entities_df,
            cached(overdoses.pivot_latest_deaths(documents_df)) as deaths_df,
        ):

            def merge_entries(entries_df: DataFrame) -> DataFrame:
                existing_deaths_df = entries_df.filter(col("year").isNotNull()).select(
                    *deaths_df.columns
                )
                existing_entities_df = entries_df.filter(
                    col("code").isNotNull()
                ).select(*entities_df.columns)
                merged_deaths_df = overdoses.merge_latest_deaths(
                    existing_deaths_df, deaths_df
                )
                return self._entries(
                    merged_deaths_df, existing_entities_df.union(entities_df).distinct()
                )

            affected_keys_df = self._bucketed(
                entities_df.select("entity_id")
                .union(deaths_df.select("entity_id"))
                .distinct()
            )
            self.table.update_keys(affected_keys_df, merge_entries, load)

    def _entries(self, deaths_df: DataFrame, entities_df: DataFrame) -> DataFrame:
        return self._bucketed(deaths_df.join(entities_df, "entity_id", "full"))

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self._bucket_column, pmod(xxhash64("entity_id"), lit(self._buckets))
        )
