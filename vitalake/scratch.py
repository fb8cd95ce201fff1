"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from vitalake import filesystem


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitalake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return filesystem.make_unique_path(checkpoint_dir, prefix)


def materialise(df: DataFrame) -> DataFrame:
    """Write an intermediate DataFrame to the scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and lets the planner choose join strategies
    from the actual data size. The files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    filesystem.discard(spark, path, at_exit=True)
    return spark.read.schema(df.schema).parquet(path)
