"""File-level lineage from landed files to gold indicator values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from vitalake.feeds import gold
from vitalake.operators.lookup import lookup
from vitalake.plans.lake import INDICATOR_FEEDS
from vitalake.schemas import FEED_SCHEMAS, INDICATOR_KEY
from vitalake.scratch import materialise
from vitalake.sources.csv_files import parse_csv_files


def compute_file_contributions(files_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each file's contribution to each gold indicator mean, assuming an initial load of these files.

    ``figure_count`` and ``zero_count`` count the file's values and zeros per indicator, country and year. For each
    key, ``contribution`` sums to ``gold_value`` across files. The files are parsed only once.
    """
    indicator_dfs = (
        INDICATOR_FEEDS[feed](
            parse_csv_files(files, FEED_SCHEMAS[feed], "file_name"), "file_name"
        ).withColumn("feed", lit(feed))
        for feed, files in files_by_feed.items()
    )
    file_totals_df = materialise(
        gold.filter_gold_indicators(reduce(DataFrame.union, indicator_dfs))
        .groupBy(*INDICATOR_KEY, "feed", "file_name")
        .agg(
            count("*").alias("figure_count"),
            count_if(col("value") == 0).alias("zero_count"),
            F.sum("value").alias("own_sum"),
        )
    )
    key_totals_df = file_totals_df.groupBy(*INDICATOR_KEY).agg(
        F.sum("figure_count").alias("count"), F.sum("own_sum").alias("sum")
    )
    return (
        lookup(file_totals_df, key_totals_df, INDICATOR_KEY, nulls_match=True)
        .withColumns(
            {
                "gold_value": col("sum") / col("count"),
                "contribution": col("own_sum") / col("count"),
            }
        )
        .drop("own_sum", "sum", "count")
    )
