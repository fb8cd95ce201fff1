"""What the feed transforms return, stated independently in DuckDB SQL. The tests compare the two."""

from vitalake.schemas import (
    DEATH_COLUMNS,
    DEATH_DATASETS,
    GOLD_HEALTH_COLUMNS,
    GOLD_INDICATORS,
)


def is_integer(text: str) -> str:
    return f"regexp_full_match(trim({text}), '[+-]?[0-9]+')"


def is_decimal(text: str) -> str:
    return f"regexp_full_match(trim({text}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"


def to_integer(text: str, data_type: str = "INTEGER") -> str:
    return (
        f"CASE WHEN {is_integer(text)} THEN TRY_CAST(trim({text}) AS {data_type}) END"
    )


def to_float(text: str) -> str:
    number = f"TRY_CAST(trim({text}) AS FLOAT)"
    return f"CASE WHEN {is_decimal(text)} AND isfinite({number}) THEN {number} END"


def _to_silver_value(text: str) -> str:
    too_large = f"CASE WHEN trim({text}) LIKE '-%' THEN '-inf' ELSE 'inf' END::FLOAT"
    return f"CASE WHEN {is_decimal(text)} THEN coalesce(TRY_CAST(trim({text}) AS FLOAT), {too_large}) ELSE 0 END"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def json_members(text: str) -> str:
    return f"unnest(map_entries(CAST({json_object(text)} AS MAP(VARCHAR, JSON))))"


GOLD_CODES = ", ".join(f"'{code}'" for code in GOLD_INDICATORS)
DEATHS = ", ".join(DEATH_COLUMNS)

_PUBLISHED_FOR_BOTH_SEXES = """
    publishstate_code = 'PUBLISHED' AND coalesce(sex_code, 'BTSX') = 'BTSX'
    AND gho_code <> 'WHOSIS_000015' AND gho_code NOT LIKE '#%'
"""


def _explode_period_endpoints(bronze: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT *, {to_integer("piece")} AS year
        FROM (SELECT *, unnest(string_split(year_code, '-')) AS piece FROM {bronze} WHERE {_PUBLISHED_FOR_BOTH_SEXES})
    ) WHERE year BETWEEN 2000 AND 2018
    """


def cleaned_health(bronze: str = "who_bronze", carried: str = "ingestion_date") -> str:
    return f"""(
    SELECT gho_code AS indicator, gho_display AS description, country_code AS country, year,
           {_to_silver_value("numeric")} AS value, {carried}
    FROM ({_explode_period_endpoints(bronze)})
    )"""


def cleaned_economy(bronze: str = "wb_bronze", carried: str = "ingestion_date") -> str:
    return rf"""(
    SELECT indicator_code AS indicator, indicator_name AS description, country_iso3 AS country,
           {to_integer("b.year")} AS year, {_to_silver_value("b.value")} AS value, {carried}
    FROM {bronze} b
    WHERE {to_integer("b.year")} BETWEEN 2000 AND 2018
      AND NOT regexp_matches(indicator_code, '^(#|SP\.DYN\.(LE|AMRT|TO)|P[AX]\.)|\.(FE|MA|CN|KN)$|\.(FE|MA)\.')
    )"""


def _entities(bronze: str) -> str:
    return f"""
    SELECT DISTINCT {to_integer("e.key", "BIGINT")} AS entity_id, e.value ->> 'name' AS name, e.value ->> 'code' AS code
    FROM (SELECT {json_members("entitykey")} AS e FROM {bronze})
    """


def _latest_points(bronze: str) -> str:
    return f"""
    WITH listed AS (
        SELECT v.value ->> 'datasetName' AS dataset_name,
               TRY_CAST(v.value ->> 'updatedAt' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
               unnest(v.value ->> '$.entities[*]') AS entity_text,
               unnest(v.value ->> '$.years[*]') AS year_text,
               unnest(v.value ->> '$.values[*]') AS value_text
        FROM (SELECT {json_members("variables")} AS v FROM {bronze})
        WHERE json_type(v.value, '$.values') = 'ARRAY'
    ), points AS (
        SELECT dataset_name, {to_integer("entity_text", "BIGINT")} AS entity_id, {to_integer("year_text")} AS year,
               updated_at, {to_float("value_text")} AS value
        FROM listed
    )
    SELECT * FROM points WHERE entity_id IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dataset_name, entity_id, year ORDER BY updated_at DESC NULLS LAST, value DESC NULLS LAST
    ) = 1
    """


def reshaped_overdoses(bronze: str = "overdose_bronze") -> str:
    deaths = ", ".join(
        f"coalesce(max(value) FILTER (dataset_name = '{dataset}'), 0) AS {column}"
        for column, dataset in DEATH_DATASETS.items()
    )
    return f"""(
    SELECT name AS country_name, code AS country_code, year, {deaths}
    FROM ({_latest_points(bronze)}) JOIN ({_entities(bronze)}) USING (entity_id)
    WHERE code IS NOT NULL AND year BETWEEN 2000 AND 2018
    GROUP BY entity_id, name, code, year
    )"""


def health_means(indicators: str = "stored_indicators") -> str:
    means = ", ".join(
        f"coalesce(avg(value) FILTER (indicator = '{code}'), 0) AS {column}"
        for code, column in GOLD_HEALTH_COLUMNS.items()
    )
    return f"(SELECT country, year, {means} FROM {indicators} WHERE indicator IN ({GOLD_CODES}) GROUP BY ALL)"


def feature_view(
    indicators: str = "stored_indicators", overdoses: str = "stored_overdoses"
) -> str:
    figures = ", ".join(
        f"{GOLD_HEALTH_COLUMNS[code]} AS {name}"
        for code, name in GOLD_INDICATORS.items()
        if name
    )
    return f"""(
    SELECT country_name AS country, o.year, {figures}, {DEATHS}
    FROM {health_means(indicators)} h JOIN {overdoses} o ON h.country = o.country_code AND h.year = o.year
    )"""


NORMALISED_HEALTH = f"SELECT * EXCLUDE (ingestion_date) FROM {cleaned_health()}"

NORMALISED_ECONOMY = f"SELECT * EXCLUDE (ingestion_date) FROM {cleaned_economy()}"

HEALTH_EXPANDED_BY_YEAR = f"""
WITH periods AS (
    SELECT *, [TRY_CAST(piece AS DOUBLE) FOR piece IN string_split(year_code, '-')] AS ends
    FROM who_bronze
    WHERE {_PUBLISHED_FOR_BOTH_SEXES} AND regexp_full_match(year_code, ' *[0-9]+ *(- *[0-9]+ *)?')
)
SELECT gho_code AS indicator, country_code AS country,
       unnest([y::INTEGER FOR y IN range(2000, 2019) IF y BETWEEN list_min(ends) AND list_max(ends)]) AS year,
       coalesce({to_float("numeric")}, 0) AS value
FROM periods
"""

HEALTH_WITH_DISPLAY_FALLBACK = f"""
WITH numbers AS (
    SELECT *, {to_float("numeric")} AS given, {to_float("replace(display_value, ',', '')")} AS shown
    FROM ({_explode_period_endpoints("who_bronze")})
)
SELECT gho_code AS indicator, country_code AS country, year, coalesce(given, shown, 0) AS value,
       CASE WHEN given IS NOT NULL THEN 'numeric' WHEN shown IS NOT NULL THEN 'display' ELSE 'none' END AS value_from
FROM numbers
"""

_BREAKDOWN_KEY = """
    gho_code, country_code, year_code, sex_code, agegroup_code, ghecauses_code, childcause_code, gbdchildcauses_code
"""

CURRENT_BREAKDOWNS = f"""
WITH latest AS (
    SELECT * FROM who_bronze WHERE publishstate_code IN ('PUBLISHED', 'VOID') AND gho_code NOT LIKE '#%'
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY {_BREAKDOWN_KEY})
)
SELECT {_BREAKDOWN_KEY}, max({to_float("numeric")}) AS value, ingestion_date
FROM latest GROUP BY ALL HAVING bool_and(publishstate_code = 'PUBLISHED')
"""

SEX_GAPS = f"""
SELECT *, female::DOUBLE - male AS gap
FROM (SELECT * EXCLUDE (ingestion_date) FROM ({CURRENT_BREAKDOWNS}))
PIVOT (max(value) FOR sex_code IN ('F' AS female, 'M' AS male))
WHERE gap IS NOT NULL
"""

VALID_ECONOMY_ROWS = f"""
SELECT * FROM (
    SELECT indicator_code AS indicator, country_iso3 AS country, {to_integer("b.year")} AS year,
           {to_float("b.value")} AS value, ingestion_date
    FROM wb_bronze b
) WHERE indicator IS NOT NULL AND country IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
"""

OVERDOSE_ENTITIES = _entities("overdose_bronze")

LATEST_OVERDOSE_POINTS = _latest_points("overdose_bronze")

NORMALISED_OVERDOSES = f"SELECT * FROM {reshaped_overdoses()}"

FEATURE_VIEW = f"SELECT * FROM {feature_view()} ORDER BY country NULLS FIRST, year"

FEATURE_DESCRIPTIONS = f"""
SELECT indicator, description FROM stored_descriptions
WHERE indicator IN ({GOLD_CODES}) AND indicator <> 'WHOSIS_000001'
"""
