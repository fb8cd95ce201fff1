"""Independent DuckDB reference queries that the tests compare against the streaming output tables."""

from vitalake.analytics.sql import CELLS, INDICATOR_DESCRIPTIONS
from vitalake.feeds.sql import (
    VALID_ECONOMY_ROWS,
    cleaned_economy,
    cleaned_health,
    reshaped_overdoses,
)
from vitalake.plans.sql import (
    non_blank_lines_sql,
    upsert_indicators_sql,
    upsert_overdoses_sql,
)


def _two_loads_sql(bronze_table: str) -> str:
    return f"""
    earlier AS (SELECT * FROM {bronze_table} WHERE ingestion_date < DATE '2024-03-15'),
    later AS (SELECT * FROM {bronze_table} WHERE ingestion_date >= DATE '2024-03-15')
    """


RECORDS_PER_FILE_AND_RUN = f"""
SELECT file_name, CASE WHEN landed_at < TIMESTAMP '2024-04-08' THEN 1 ELSE 2 END AS run_number, count(*) AS row_count
FROM {non_blank_lines_sql("wb_files")} JOIN wb_files USING (file_name)
WHERE number > 1 GROUP BY ALL
"""

SILVER_AFTER_TWO_HEALTH_LOADS = f"""
WITH {_two_loads_sql("who_bronze")}
SELECT * FROM {upsert_indicators_sql("stored_indicators", cleaned_health("earlier"), cleaned_health("later"))}
"""

OVERDOSES_AFTER_TWO_LOADS = f"""
WITH {_two_loads_sql("overdose_bronze")}
SELECT * FROM {upsert_overdoses_sql("stored_overdoses", reshaped_overdoses("earlier"), reshaped_overdoses("later"))}
"""

LATEST_ECONOMY_VALUES = f"""
SELECT indicator, country, year, value, ingestion_date FROM {cleaned_economy()} WHERE country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY indicator, country, year ORDER BY ingestion_date DESC, value DESC) = 1
"""

LOAD_COUNTS = """
SELECT feed, ingestion_date, count(*) AS row_count, count(*) FILTER (code LIKE '#%') AS tag_rows,
       count(*) - count(country) AS no_country, count(*) - count(figure) AS no_value
FROM (
    SELECT 'who' AS feed, ingestion_date, gho_code AS code, country_code AS country, numeric AS figure FROM who_bronze
    UNION ALL SELECT 'wb', ingestion_date, indicator_code, country_iso3, value FROM wb_bronze
) GROUP BY ALL
"""

DISTINCT_ECONOMY_RECORDS = "SELECT DISTINCT * EXCLUDE (ingestion_date) FROM wb_bronze"

REVISION_ALERTS = f"""
SELECT indicator, description, country, year, ingestion_date, f.value AS new_value, c.value AS stored_value
FROM ({VALID_ECONOMY_ROWS}) f
JOIN ({CELLS}) c USING (indicator, country, year)
LEFT JOIN ({INDICATOR_DESCRIPTIONS}) USING (indicator)
WHERE abs(f.value::DOUBLE - c.value) > 0.1::DOUBLE * abs(c.value)
"""
