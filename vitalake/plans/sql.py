"""Independent DuckDB SQL reference queries for the scheduled jobs. Tests compare job output against these."""

from collections.abc import Sequence

from vitalake.feeds import sql as feeds
from vitalake.schemas import (
    DEATH_COLUMNS,
    ECONOMY_COLUMNS,
    GOLD_METRICS,
    HEALTH_COLUMNS,
)


def non_blank_lines_sql(files_table: str) -> str:
    """Return SQL that explodes a table of files into non-blank lines, numbered from 1 within each file."""
    return rf"""(
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (
        SELECT file_name, [l FOR l IN regexp_split_to_array(content, '\r?\n') IF regexp_matches(l, '\S')] AS lines
        FROM {files_table}
    ))"""


def split_lines_sql(files_table: str) -> str:
    """Return SQL that splits each line from ``non_blank_lines_sql`` into CSV fields and attaches its file's header."""
    return f"""(
    SELECT *, first(cells) OVER (PARTITION BY file_name ORDER BY number) AS header
    FROM (
        SELECT file_name, number, [
            CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END
            FOR c IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS cells
        FROM {non_blank_lines_sql(files_table)}
    ))"""


def clean_name(header: str) -> str:
    return f"regexp_replace(replace({header}, ' ', '_'), '[()]', '', 'g')"


def _csv_bronze_sql(files_table: str, columns: Sequence[str]) -> str:
    select_list = ", ".join(
        f"nullif(cells[list_position(names, '{name}')], '') AS \"{name}\""
        for name in columns
    )
    return f"""(
    SELECT {select_list}, file_name, DATE '2024-05-01' AS ingestion_date
    FROM (SELECT *, [lower({clean_name("h")}) FOR h IN header] AS names FROM {split_lines_sql(files_table)} WHERE number > 1)
    )"""


def upsert_sql(
    target: str,
    source: str,
    keys: Sequence[str],
    columns: Sequence[str],
    first: Sequence[str] = (),
) -> str:
    """Return SQL for ``target`` after upserting ``columns`` from ``source``.

    Matched keys are updated from the top source row, in descending order of ``first`` and then ``columns``.
    """
    key_list = ", ".join(keys)
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in [*first, *columns])
    update_exprs = ", ".join(
        f"CASE WHEN w.matched THEN w.{name} ELSE s.{name} END AS {name}"
        for name in columns
    )
    return f"""(
    WITH target AS MATERIALIZED (SELECT * FROM {target}), source AS MATERIALIZED (SELECT * FROM {source}),
    winners AS (
        SELECT *, true AS matched FROM source QUALIFY row_number() OVER (PARTITION BY {key_list} ORDER BY {order_by}) = 1
    )
    SELECT s.* REPLACE ({update_exprs}) FROM target s LEFT JOIN winners w USING ({key_list})
    UNION ALL BY NAME
    SELECT {key_list}, {", ".join(columns)} FROM source ANTI JOIN target USING ({key_list})
    )"""


def upsert_indicators_sql(target: str, *loads: str) -> str:
    for load in loads:
        target = upsert_sql(
            target,
            load,
            ["indicator", "country", "year"],
            ["value"],
            first=["ingestion_date"],
        )
    return target


def upsert_overdoses_sql(target: str, *loads: str) -> str:
    for load in loads:
        target = upsert_sql(
            target, load, ["country_code", "year"], ["country_name", *DEATH_COLUMNS]
        )
    return target


def march_load_sql(source: str, first_day: int | None, last_day: int | None) -> str:
    """Return SQL for rows ingested between two days of March 2024, inclusive. None leaves that end unbounded."""
    start_date = f"2024-03-{first_day:02}" if first_day else "-infinity"
    end_date = f"2024-03-{last_day:02}" if last_day else "infinity"
    return f"(SELECT * FROM {source} WHERE ingestion_date BETWEEN DATE '{start_date}' AND DATE '{end_date}')"


def _upsert_gold_sql(features: str) -> str:
    return upsert_sql(
        "stored_gold", features, ["country", "year"], GOLD_METRICS + DEATH_COLUMNS
    )


HEALTH_BRONZE = _csv_bronze_sql("who_files", HEALTH_COLUMNS)
ECONOMY_BRONZE = _csv_bronze_sql("wb_files", ECONOMY_COLUMNS)
_OVERDOSE_BRONZE = f"""(
SELECT nullif((document -> 'entityKey')::VARCHAR, 'null') AS entitykey,
       nullif((document -> 'variables')::VARCHAR, 'null') AS variables
FROM (SELECT {feeds.json_object("line")} AS document FROM {non_blank_lines_sql("overdose_files")})
)"""

INGESTED_HEALTH_ROWS = (
    f"SELECT * EXCLUDE (file_name, ingestion_date) FROM {HEALTH_BRONZE}"
)

INGESTED_ECONOMY_ROWS = (
    f"SELECT * EXCLUDE (file_name, ingestion_date) FROM {ECONOMY_BRONZE}"
)

SILVER_AFTER_HEALTH_LOAD = f"SELECT * FROM {upsert_indicators_sql('stored_indicators', feeds.cleaned_health())}"

SILVER_AFTER_ECONOMY_LOAD = f"SELECT * FROM {upsert_indicators_sql('stored_indicators', feeds.cleaned_economy())}"

SILVER_AFTER_BOTH_LOADS = f"""
SELECT * FROM {upsert_indicators_sql("stored_indicators", feeds.cleaned_health(), feeds.cleaned_economy())}
"""

SILVER_AFTER_LAST_DAY = f"""
WITH last_day AS (
    SELECT * FROM (FROM {feeds.cleaned_health()} UNION ALL FROM {feeds.cleaned_economy()})
    WHERE ingestion_date = (
        SELECT max(ingestion_date)
        FROM (SELECT ingestion_date FROM who_bronze UNION SELECT ingestion_date FROM wb_bronze)
    )
)
SELECT * FROM {upsert_indicators_sql("stored_indicators", "last_day")}
"""

OVERDOSES_AFTER_LOAD = f"SELECT * FROM {upsert_overdoses_sql('stored_overdoses', feeds.reshaped_overdoses())}"

SILVER_FROM_HEALTH_FILES = (
    f"SELECT indicator, country, year, value FROM {feeds.cleaned_health(HEALTH_BRONZE)}"
)

GOLD_HEALTH = f"SELECT * FROM {feeds.health_means()}"

_WEEKS = [(None, 7), (8, 14), (15, 21), (22, None)]
_WEEKLY_LOADS = [
    march_load_sql(feed, *week) for week in _WEEKS for feed in ("health", "economy")
]

GOLD_HEALTH_AFTER_FOUR_RUNS = f"""
WITH health AS MATERIALIZED {feeds.cleaned_health()}, economy AS MATERIALIZED {feeds.cleaned_economy()},
figures AS {upsert_indicators_sql("stored_indicators", *_WEEKLY_LOADS)},
touched AS (
    SELECT country, year, max(ingestion_date) AS day FROM (FROM health UNION ALL FROM economy)
    WHERE indicator IN ({feeds.GOLD_CODES}) GROUP BY ALL
)
SELECT g.*, CASE WHEN day IS NULL THEN 0 WHEN day < DATE '2024-03-08' THEN 1 WHEN day < DATE '2024-03-15' THEN 2
                 WHEN day < DATE '2024-03-22' THEN 3 ELSE 4 END AS last_run
FROM {feeds.health_means("figures")} g
LEFT JOIN touched t ON g.country IS NOT DISTINCT FROM t.country AND g.year = t.year
"""

GOLD_AFTER_MERGE = f"SELECT * FROM {_upsert_gold_sql(feeds.feature_view())}"

GOLD_AFTER_REFRESH = f"""
WITH figures AS ({SILVER_AFTER_BOTH_LOADS}), deaths AS ({OVERDOSES_AFTER_LOAD})
SELECT * FROM {_upsert_gold_sql(feeds.feature_view("figures", "deaths"))}
"""

GOLD_FROM_ALL_FILES = f"""
WITH health AS ({SILVER_FROM_HEALTH_FILES}),
figures AS {upsert_indicators_sql("health", feeds.cleaned_economy(ECONOMY_BRONZE))},
deaths AS {feeds.reshaped_overdoses(_OVERDOSE_BRONZE)}
SELECT * FROM {feeds.feature_view("figures", "deaths")}
"""

TABLE_SIZES_AFTER_CLEAN_UP = f"""
WITH figures AS {feeds.cleaned_economy(ECONOMY_BRONZE)}, deaths AS {feeds.reshaped_overdoses(_OVERDOSE_BRONZE)}
SELECT 'silver_health_indicators' AS table_name, count(*) AS row_count FROM figures
UNION ALL
SELECT 'silver_health_indicators_descriptions', count(*) FROM (SELECT DISTINCT indicator, description FROM figures)
UNION ALL SELECT 'overdoses_silver', count(*) FROM deaths
UNION ALL SELECT 'gold_health_indicators', count(*) FROM {feeds.health_means("figures")}
UNION ALL SELECT 'gold_all_indicators', count(*) FROM {feeds.feature_view("figures", "deaths")}
"""
