"""What table maintenance leaves behind, stated independently in DuckDB SQL. The tests compare the two."""

from vitalake.feeds.sql import cleaned_economy, cleaned_health
from vitalake.plans.sql import march_load_sql, upsert_sql, upsert_indicators_sql


def _merge_descriptions_sql(stored: str, cleaned: str) -> str:
    return upsert_sql(
        stored,
        f"(SELECT DISTINCT indicator, description FROM {cleaned})",
        ["indicator"],
        ["description"],
    )


MERGED_DESCRIPTIONS = f"""
SELECT * FROM {_merge_descriptions_sql(_merge_descriptions_sql("stored_descriptions", cleaned_health()), cleaned_economy())}
"""

SILVER_WITH_ADDED_DATE = f"""
WITH cleaned AS {cleaned_economy()},
widened AS (SELECT *, NULL::DATE AS ingestion_date FROM stored_indicators),
earlier AS (SELECT * FROM cleaned WHERE ingestion_date < DATE '2024-03-15'),
later AS (SELECT * FROM cleaned WHERE ingestion_date >= DATE '2024-03-15'),
dated AS {upsert_sql("widened", "earlier", ["indicator", "country", "year"], ["ingestion_date", "value"])}
SELECT * FROM {upsert_indicators_sql("dated", "later")}
"""

SILVER_AFTER_BACKFILL = f"""
WITH corrections AS (SELECT * FROM {cleaned_economy()} WHERE year >= 2016)
SELECT * FROM {upsert_indicators_sql("stored_indicators", "corrections")}
"""

_FIRST, _SECOND, _THIRD = (
    march_load_sql("cleaned", *days) for days in [(None, 7), (8, 14), (15, None)]
)

SILVER_WITH_AND_WITHOUT_SECOND_LOAD = f"""
WITH cleaned AS MATERIALIZED {cleaned_economy()}
SELECT indicator, country, year,
       count(*) FILTER (NOT repaired) AS rows_before, count(*) FILTER (repaired) AS rows_after,
       avg(value) FILTER (NOT repaired) AS mean_before, avg(value) FILTER (repaired) AS mean_after
FROM (
    SELECT *, false AS repaired FROM {upsert_indicators_sql("stored_indicators", _FIRST, _SECOND, _THIRD)}
    UNION ALL SELECT *, true FROM {upsert_indicators_sql("stored_indicators", _FIRST, _THIRD)}
) GROUP BY ALL
"""

SILVER_DEDUPLICATED = """
SELECT indicator, country, year, avg(value)::FLOAT AS value, count(*) AS merged_rows
FROM stored_indicators GROUP BY ALL
"""

TABLE_SIZES_AFTER_SET_UP = """
SELECT table_name, column_count, 0::BIGINT AS rows_when_created, row_count FROM (
    SELECT 'silver_health_indicators' AS table_name, 4 AS column_count, count(*) AS row_count FROM stored_indicators
    UNION ALL SELECT 'silver_health_indicators_descriptions', 2, count(*) FROM stored_descriptions
    UNION ALL SELECT 'overdoses_silver', 9, count(*) FROM stored_overdoses
    UNION ALL SELECT 'gold_all_indicators', 17, count(*) FROM stored_gold
)
"""
