"""Revision history of indicator values, rebuilt from the append-only bronze table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    when,
)

from vitalake.schemas import INDICATOR_KEY, INGESTION_DATE


def build_version_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per value change. ``valid_from`` is inclusive, ``valid_to`` exclusive.

    Rows are first deduplicated by key and ingestion date, which bounds each window partition by the number of days.
    """
    window = Window.partitionBy(*INDICATOR_KEY).orderBy(INGESTION_DATE)
    daily_df = _deduplicate_daily(df).withColumn("previous", lag("value").over(window))
    return daily_df.filter(~col("value").eqNullSafe(col("previous"))).select(
        *INDICATOR_KEY,
        row_number().over(window).alias("version"),
        "value",
        col(INGESTION_DATE).alias("valid_from"),
        lead(INGESTION_DATE).over(window).alias("valid_to"),
    )


def summarise_revisions(df: DataFrame) -> DataFrame:
    """Summarise, per indicator, how many values were revised up or down after their first release.

    A revision is the change from the first to the latest value, divided by the larger magnitude so that a unit
    correction can't dominate the mean. ``mean_revision`` measures bias and ``mean_revision_size`` is the mean
    absolute revision. Both cover revised values only and are null if there are none.
    """
    first, latest = (
        agg_func("value", INGESTION_DATE).cast("double")
        for agg_func in (min_by, max_by)
    )
    relative_change = when(
        first != latest, (latest - first) / greatest(F.abs(first), F.abs(latest))
    )
    revision = col("revision")
    return (
        _deduplicate_daily(df)
        .groupBy(*INDICATOR_KEY)
        .agg(relative_change.alias("revision"))
        .groupBy("indicator")
        .agg(
            count("*").alias("figures"),
            count_if(revision > 0).alias("raised"),
            count_if(revision < 0).alias("lowered"),
            avg(revision).alias("mean_revision"),
            avg(F.abs(revision)).alias("mean_revision_size"),
        )
    )


def _deduplicate_daily(df: DataFrame) -> DataFrame:
    """Deduplicate by key and ingestion date, keeping the maximum value."""
    return df.groupBy(*INDICATOR_KEY, INGESTION_DATE).agg(F.max("value").alias("value"))
