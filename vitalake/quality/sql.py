"""What the quality checks return, stated independently in DuckDB SQL. The tests compare the two."""

from vitalake.feeds.sql import (
    GOLD_CODES,
    cleaned_economy,
    cleaned_health,
    feature_view,
    is_decimal,
    is_integer,
    json_members,
    json_object,
    to_integer,
)
from vitalake.plans.sql import (
    ECONOMY_BRONZE,
    HEALTH_BRONZE,
    clean_name,
    non_blank_lines_sql,
    split_lines_sql,
)
from vitalake.schemas import DEATH_COLUMNS, GOLD_METRICS

_CSV_LINES = f"""
SELECT 'who' AS feed, * FROM {split_lines_sql("who_files")} UNION ALL SELECT 'wb', * FROM {split_lines_sql("wb_files")}
"""

_FILES = """
SELECT 'who' AS feed, * FROM who_files
UNION ALL SELECT 'wb', * FROM wb_files
UNION ALL SELECT 'overdose', * FROM overdose_files
"""

CSV_COLUMN_TYPES = f"""
WITH placed AS (
    SELECT feed, unnest(header) AS name, CASE WHEN number > 1 THEN cells END AS record,
           generate_subscripts(header, 1) AS place
    FROM ({_CSV_LINES})
), named AS (SELECT feed, {clean_name("name")} AS column_name, nullif(record[place], '') AS cell FROM placed)
SELECT feed, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count({to_integer("cell")}) = count(cell) THEN 'int'
            WHEN count({to_integer("cell", "BIGINT")}) = count(cell) THEN 'bigint'
            WHEN bool_and({is_decimal("cell")} OR trim(cell) = 'NaN') THEN 'double'
            ELSE 'string' END AS data_type,
       count(cell) AS filled_cells
FROM named GROUP BY feed, column_name
"""

CSV_VALUE_COUNTS = f"""
WITH records AS (SELECT feed, cells, [{clean_name("h")} FOR h IN header] AS names FROM ({_CSV_LINES}) WHERE number > 1),
placed AS (
    SELECT feed, column_name, data_type, nullif(cells[list_position(names, column_name)], '') AS cell
    FROM records JOIN ({CSV_COLUMN_TYPES}) USING (feed)
)
SELECT feed, column_name, data_type, CASE WHEN data_type = 'string' THEN cell END AS text_value,
       CASE WHEN data_type <> 'string' THEN TRY_CAST(trim(cell) AS DOUBLE) END AS number_value, count(*) AS row_count
FROM placed GROUP BY ALL
"""

FILE_CONTRIBUTIONS = f"""
WITH figures AS (
    SELECT 'who' AS feed, * FROM {cleaned_health(HEALTH_BRONZE, "file_name")}
    UNION ALL SELECT 'wb', * FROM {cleaned_economy(ECONOMY_BRONZE, "file_name")}
)
SELECT indicator, country, year, feed, file_name, count(*) AS figure_count, count(*) FILTER (value = 0) AS zero_count,
       sum(sum(value)) OVER cell / sum(count(*)) OVER cell AS gold_value,
       sum(value) / sum(count(*)) OVER cell AS contribution
FROM figures WHERE indicator IN ({GOLD_CODES}) GROUP BY indicator, country, year, feed, file_name
WINDOW cell AS (PARTITION BY indicator, country, year)
"""

JSON_MEMBER_TYPES = f"""
WITH members AS (
    SELECT m.key AS field_name, nullif(m.value::VARCHAR, 'null') AS text
    FROM (SELECT {json_members("line")} AS m FROM {non_blank_lines_sql("overdose_files")})
)
SELECT field_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN bool_and(text LIKE '{{%') THEN 'struct'
            WHEN bool_and(text LIKE '[%') THEN 'array'
            WHEN bool_and(text IN ('true', 'false')) THEN 'boolean'
            WHEN count({to_integer("text", "BIGINT")}) = count(text) THEN 'bigint'
            WHEN bool_and({is_decimal("text")}) THEN 'double'
            ELSE 'string' END AS data_type,
       count(text) AS filled_documents
FROM members GROUP BY field_name
"""

HEADER_DRIFT = f"""
WITH headers AS (SELECT *, count(*) OVER (PARTITION BY feed) AS files FROM ({_CSV_LINES}) WHERE number = 1),
placed AS (
    SELECT feed, file_name, files, unnest(cells) AS raw_name, generate_subscripts(cells, 1)::INTEGER AS place
    FROM headers
)
SELECT feed, raw_name, {clean_name("raw_name")} AS clean_name, count(DISTINCT file_name) AS files_with,
       files - files_with AS files_without, min(place) AS first_position, max(place) AS last_position
FROM placed WHERE raw_name <> '' GROUP BY feed, raw_name, files
"""

FILE_STATUS = f"""
WITH counts AS (
    SELECT feed, file_name, count(number) AS lines, count(*) FILTER (number > 1) AS record_count,
           count(*) FILTER (len(cells) < len(header)) AS short_records,
           count(*) FILTER (len(cells) > len(header)) AS long_records,
           count(*) FILTER (number > 1 AND len([c FOR c IN cells IF c LIKE '#%']) > 0) AS tag_rows
    FROM ({_FILES}) LEFT JOIN ({_CSV_LINES}) USING (feed, file_name)
    WHERE feed <> 'overdose' GROUP BY ALL
)
SELECT feed, file_name,
       CASE WHEN lines = 0 THEN 'empty' WHEN lines = 1 THEN 'header_only'
            WHEN short_records + long_records > 0 THEN 'ragged' ELSE 'ok' END AS status,
       record_count, short_records, long_records, tag_rows
FROM counts
"""

REDELIVERED_FILES = f"""
SELECT feed, file_name, first(file_name) OVER copies AS original_file,
       date_sub('second', first(landed_at) OVER copies, landed_at) AS delay_seconds
FROM ({_FILES}) WHERE content <> ''
WINDOW copies AS (PARTITION BY feed, content ORDER BY landed_at, file_name)
QUALIFY row_number() OVER copies > 1
"""

HEALTH_OUTCOMES = f"""
WITH years AS (
    SELECT *, [TRY_CAST(p AS DOUBLE) FOR p IN string_split(coalesce(year_code, ''), '-') IF {is_integer("p")}] AS years
    FROM who_bronze
)
SELECT ingestion_date,
       CASE WHEN gho_code IS NULL THEN 'no_code'
            WHEN gho_code LIKE '#%' THEN 'tag_row'
            WHEN gho_code = 'WHOSIS_000015' THEN 'excluded_code'
            WHEN publishstate_code IS DISTINCT FROM 'PUBLISHED' THEN 'not_published'
            WHEN sex_code <> 'BTSX' THEN 'one_sex'
            WHEN len(years) = 0 THEN 'bad_year'
            WHEN len([y FOR y IN years IF y BETWEEN 2000 AND 2018]) = 0 THEN 'year_out_of_range'
            WHEN {is_decimal("numeric")} THEN 'kept'
            ELSE 'kept_as_zero' END AS outcome,
       count(*) AS row_count
FROM years GROUP BY ALL
"""

ECONOMY_OUTCOMES = rf"""
SELECT indicator_code,
       CASE WHEN indicator_code IS NULL THEN 'no_code'
            WHEN indicator_code LIKE '#%' THEN 'tag_row'
            WHEN {is_integer("year")} IS NOT TRUE THEN 'bad_year'
            WHEN TRY_CAST(year AS DOUBLE) NOT BETWEEN 2000 AND 2018 THEN 'year_out_of_range'
            WHEN regexp_matches(indicator_code, '^SP\.DYN\.(LE|AMRT|TO)') THEN 'leaks_target'
            WHEN regexp_matches(indicator_code, '\.(FE|MA)(\.|$)') THEN 'one_sex'
            WHEN regexp_matches(indicator_code, '^P[AX]\.|\.[CK]N$') THEN 'local_currency'
            WHEN {is_decimal("value")} THEN 'kept'
            ELSE 'kept_as_zero' END AS outcome,
       count(*) AS row_count
FROM wb_bronze GROUP BY ALL
"""

DOCUMENT_ERRORS = f"""
WITH documents AS (
    SELECT ingestion_date, count(*) AS document_count,
           count(*) - count({json_object("entitykey")}) AS bad_entity_maps,
           count(*) - count({json_object("variables")}) AS bad_variable_maps
    FROM overdose_bronze GROUP BY ALL
), members AS (
    SELECT ingestion_date, coalesce(json_keys({json_object("entitykey")}), []) AS listed,
           {json_members("variables")} AS v
    FROM overdose_bronze
), faults AS (
    SELECT ingestion_date, (v.value ->> 'updatedAt') IS NULL AS undated,
           [json_array_length(l) FOR l IN json_extract(v.value, ['entities', 'years', 'values'])
            IF json_type(l) = 'ARRAY'] AS lengths,
           len(lengths) < 3 OR list_min(lengths) < list_max(lengths) AS ragged,
           NOT list_has_all(listed, v.value ->> '$.entities[*]') AS orphan
    FROM members
)
SELECT documents.*, count(undated) AS variable_count, count(*) FILTER (undated) AS undated_variables,
       count(*) FILTER (ragged) AS ragged_variables, count(*) FILTER (orphan) AS orphan_variables
FROM documents LEFT JOIN faults USING (ingestion_date) GROUP BY ALL
"""

EXPORT_TOTALS = """
SELECT unnest(['csv', 'table']) AS storage, * FROM (
    SELECT ingestion_date, count(*) AS row_count, count(*) FILTER (indicator_code LIKE '#%') AS tag_rows,
           sum(length(concat(country_name, indicator_name)))::BIGINT AS name_chars
    FROM wb_bronze GROUP BY ALL
)
"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
           counts[3] AS distinct_count
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {table})
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    """
    for table in ("who_bronze", "wb_bronze", "stored_indicators", "stored_overdoses")
)

_STORED_KEYS = """
SELECT indicator, country, year, count(*) AS stored_rows, max(value) AS old_value, list(DISTINCT value) AS old_values
FROM stored_indicators GROUP BY ALL
"""

AMBIGUOUS_KEYS = f"""
SELECT indicator, country, year, count(*) AS arriving_rows, count(DISTINCT value) AS distinct_values, stored_rows
FROM {cleaned_health()} JOIN ({_STORED_KEYS}) USING (indicator, country, year)
GROUP BY ALL HAVING count(*) > 1
"""

CHANGE_LOG = f"""
WITH winners AS (
    SELECT indicator, country, year, first(value ORDER BY ingestion_date DESC, value DESC) AS new_value
    FROM {cleaned_economy()} WHERE country IS NOT NULL GROUP BY ALL
)
SELECT indicator, country, year,
       CASE WHEN old_values IS NULL THEN 'insert' WHEN old_values = [new_value] THEN 'unchanged'
            ELSE 'update' END AS action,
       old_value, new_value, coalesce(stored_rows, 0) AS stored_rows
FROM winners LEFT JOIN ({_STORED_KEYS}) USING (indicator, country, year)
"""

UNMATCHED_KEYS = f"""
WITH figures AS (SELECT country AS country_code, year FROM stored_indicators WHERE indicator IN ({GOLD_CODES}))
SELECT country_code, year, 'overdoses' AS lacks, count(*) AS lost_rows
FROM figures ANTI JOIN stored_overdoses USING (country_code, year) GROUP BY ALL
UNION ALL
SELECT country_code, year, 'indicators', count(*)
FROM stored_overdoses ANTI JOIN figures USING (country_code, year) GROUP BY ALL
"""

FILLED_CELLS = f"""
WITH grid AS (
    SELECT *, unnest([{GOLD_CODES}]) AS indicator
    FROM (SELECT DISTINCT country, year FROM stored_indicators WHERE indicator IN ({GOLD_CODES}))
), cells AS (
    SELECT g.*, count(*) FILTER (value = 0) > 0 AS zeros, count(*) FILTER (value <> 0) > 0 AS figures
    FROM grid g LEFT JOIN stored_indicators s
      ON g.indicator = s.indicator AND g.year = s.year AND g.country IS NOT DISTINCT FROM s.country
    GROUP BY ALL
)
SELECT year, indicator, count(*) FILTER (NOT zeros AND NOT figures) AS absent_cells,
       count(*) FILTER (zeros AND NOT figures) AS zero_cells, count(*) FILTER (zeros AND figures) AS diluted_cells,
       count(*) FILTER (NOT zeros AND figures) AS real_cells
FROM cells GROUP BY ALL
"""

SHARED_GOLD_KEYS = f"""
SELECT country_name AS country, year, count(DISTINCT country_code) AS codes,
       min(country_code) AS first_code, max(country_code) AS last_code
FROM stored_overdoses o
WHERE country_name IS NOT NULL AND EXISTS (
    FROM stored_indicators i WHERE indicator IN ({GOLD_CODES}) AND i.country = o.country_code AND i.year = o.year
)
GROUP BY ALL HAVING codes > 1
"""

GOLD_REFRESH_EFFECTS = f"""
WITH fresh AS MATERIALIZED (
    SELECT * FROM {feature_view()}
    QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY ({", ".join(GOLD_METRICS + DEATH_COLUMNS)}) DESC) = 1
)""" + " UNION ALL ".join(
    f"""
    SELECT year, '{name}' AS figure, count(*) AS matched_cells,
           count(*) FILTER (s.{name} = 0 AND f.{name} <> 0) AS filled,
           count(*) FILTER (s.{name} <> 0 AND f.{name} = 0) AS erased,
           count(*) FILTER (abs(nullif(f.{name}, 0)::DOUBLE / nullif(s.{name}, 0) - 1) > 1e-9) AS revised
    FROM stored_gold s JOIN fresh f USING (country, year) GROUP BY year
    """ for name in GOLD_METRICS + DEATH_COLUMNS
)
