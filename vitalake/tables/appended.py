"""An append-only, date-partitioned Parquet table with idempotent writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalake import filesystem
from vitalake.functions.names import quote
from vitalake.schemas import INGESTION_DATE
from vitalake.tables.loads import Load


@dataclass(frozen=True)
class AppendedTable:
    """Plain Parquet under ``<path>/ingestion_date=<date>/<load>/``, which any Spark job can read or stream."""

    spark: SparkSession
    path: str
    schema: StructType

    def create(self) -> "AppendedTable":
        """Create the table's folder unless it exists, so that a stream can start on it before the first load."""
        filesystem.require_atomic_renames(self.spark, self.path)
        filesystem.make_directory(self.spark, self.path)
        return self

    def append(self, df: DataFrame, load: Load) -> None:
        """Append a load. The write is atomic per date partition and idempotent on replay."""
        with filesystem.writing(self.spark, self.path, "_incoming") as staging_path:
            df.write.partitionBy(INGESTION_DATE).parquet(staging_path)
        for partition in filesystem.list_names(self.spark, staging_path):
            if partition.startswith(f"{INGESTION_DATE}="):
                target_path = (
                    f"{self.path}/{partition}/load-{load.writer}-{load.number}"
                )
                filesystem.publish(
                    self.spark, f"{staging_path}/{partition}", target_path
                )
        filesystem.discard(self.spark, staging_path)

    def read(self) -> DataFrame:
        """Read all rows. Before the first load, return an empty DataFrame with the table's schema."""
        paths = [self.path] if filesystem.exists(self.spark, self.path) else []
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*map(quote, self.schema.names))
        )
