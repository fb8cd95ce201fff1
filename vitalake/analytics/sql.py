"""What the reports and explorations return, stated independently in DuckDB SQL. The tests compare the two."""

from vitalake.feeds.sql import DEATHS, VALID_ECONOMY_ROWS
from vitalake.schemas import GOLD_INDICATORS


def _safe_corr(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


CELLS = """
SELECT indicator, country, year, avg(value) AS value FROM stored_indicators
WHERE value <> 0 AND country IS NOT NULL GROUP BY ALL
"""

INDICATOR_DESCRIPTIONS = "SELECT indicator, max(description) AS description FROM stored_descriptions GROUP BY ALL"

_LIFE_EXPECTANCY_CELLS = f"SELECT country, year, value AS life FROM ({CELLS}) WHERE indicator = 'WHOSIS_000001'"

GOLD_UP_TO_2016 = "SELECT * FROM stored_gold WHERE year <= 2016 ORDER BY year"

DOCTORS_UP_TO_2016 = (
    "SELECT country, medical_doctors FROM stored_gold WHERE year <= 2016 ORDER BY year"
)

FIRST_GOLD_ROWS = "SELECT * FROM stored_gold ORDER BY ALL NULLS FIRST LIMIT 10"

COUNTRY_RANKS = f"""
WITH ranked AS (
    SELECT indicator, year, country, value,
           rank() OVER (PARTITION BY indicator, year ORDER BY value DESC) AS country_rank,
           count(*) OVER (PARTITION BY indicator, year) AS country_count
    FROM ({CELLS})
)
SELECT r.*, p.country_rank - r.country_rank AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.indicator = r.indicator AND p.country = r.country AND p.year = r.year - 1
"""

VERSION_HISTORY = f"""
WITH daily AS (
    SELECT indicator, country, year, ingestion_date, max(value) AS value
    FROM ({VALID_ECONOMY_ROWS}) GROUP BY ALL
), changes AS (
    SELECT * FROM daily
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY indicator, country, year ORDER BY ingestion_date)
)
SELECT indicator, country, year, (row_number() OVER dates)::INTEGER AS version, value,
       ingestion_date AS valid_from, lead(ingestion_date) OVER dates AS valid_to
FROM changes WINDOW dates AS (PARTITION BY indicator, country, year ORDER BY ingestion_date)
"""

REVISION_SUMMARY = f"""
WITH ends AS (
    SELECT indicator, first(value ORDER BY ingestion_date, value DESC)::DOUBLE AS released,
           first(value ORDER BY ingestion_date DESC, value DESC)::DOUBLE AS latest,
           nullif(latest - released, 0) / greatest(abs(released), abs(latest)) AS revision
    FROM ({VALID_ECONOMY_ROWS}) GROUP BY indicator, country, year
)
SELECT indicator, count(*) AS figures, count(*) FILTER (latest > released) AS raised,
       count(*) FILTER (latest < released) AS lowered, avg(revision) AS mean_revision,
       avg(abs(revision)) AS mean_revision_size
FROM ends GROUP BY ALL
"""

WIDE_COLUMN_TOTALS = """
WITH means AS (SELECT indicator, country, year, avg(value) AS cell FROM stored_indicators GROUP BY ALL),
sized AS (SELECT *, (SELECT count(DISTINCT (country, year)) FROM means) AS table_rows FROM means)
SELECT indicator, table_rows, count(*) FILTER (cell <> 0) AS nonzero_cells, sum(cell) AS column_sum,
       CASE WHEN count(*) < table_rows THEN greatest(max(cell), 0) ELSE max(cell) END AS column_max
FROM sized GROUP BY indicator, table_rows
"""

INDICATOR_COVERAGE = f"""
WITH cells AS ({CELLS}), counted AS (
    SELECT indicator, count(*) AS row_count, count(*) FILTER (value = 0) AS zero_rows
    FROM stored_indicators GROUP BY ALL
)
SELECT indicator, description, row_count, zero_rows, count(DISTINCT country) AS countries,
       count(year) AS country_years, min(year) AS first_year, max(year) AS last_year,
       count(year) / greatest((SELECT count(DISTINCT (country, year)) FROM cells), 1) AS coverage
FROM counted LEFT JOIN cells USING (indicator) LEFT JOIN ({INDICATOR_DESCRIPTIONS}) USING (indicator)
GROUP BY indicator, description, row_count, zero_rows
"""

SERIES_OUTLIERS = f"""
WITH centred AS (
    SELECT *, median(value) OVER series AS series_median FROM ({CELLS})
    WINDOW series AS (PARTITION BY indicator, country) QUALIFY count(*) OVER series >= 5
)
SELECT *, median(abs(value - series_median)) OVER (PARTITION BY indicator, country) AS series_mad FROM centred
QUALIFY abs(value - series_median) > greatest(10 * series_mad, 0.5 * abs(series_median))
"""


def _fill_gaps(cells: str) -> str:
    return f"""
WITH cells AS ({cells}), grid AS (
    SELECT *, unnest(range(2000, 2019))::INTEGER AS year FROM (SELECT DISTINCT indicator, country FROM cells)
)
SELECT g.*,
       CASE WHEN p.year < n.year THEN p.value + (n.value - p.value) * (g.year - p.year) / (n.year - p.year)
            ELSE coalesce(p.value, n.value) END AS value,
       CASE WHEN p.year = n.year THEN 'observed' WHEN p.year < n.year THEN 'interpolated' ELSE 'carried' END AS origin
FROM grid g
ASOF LEFT JOIN cells p ON g.indicator = p.indicator AND g.country = p.country AND g.year >= p.year
ASOF LEFT JOIN cells n ON g.indicator = n.indicator AND g.country = n.country AND g.year <= n.year
"""


FILLED_SERIES = _fill_gaps(CELLS)

_CELLS_WITHOUT_OUTLIERS = f"SELECT * FROM ({CELLS}) ANTI JOIN ({SERIES_OUTLIERS}) USING (indicator, country, year)"
_GOLD_COLUMNS_BY_CODE = {code: name for code, name in GOLD_INDICATORS.items() if name}

IMPUTED_GOLD_INDICATORS = f"""
SELECT country, year,
       {", ".join(f"max(value) FILTER (indicator = '{code}') AS {name}" for code, name in _GOLD_COLUMNS_BY_CODE.items())},
       count(*) FILTER (origin <> 'observed') AS estimated_figures
FROM ({_fill_gaps(_CELLS_WITHOUT_OUTLIERS)}) WHERE indicator IN {tuple(_GOLD_COLUMNS_BY_CODE)} GROUP BY ALL
"""

SERIES_TRENDS = f"""
SELECT indicator, country, count(*)::INTEGER AS year_count, min(year) AS first_year, max(year) AS last_year,
       arg_min(value, year) AS start_value, arg_max(value, year) AS end_value,
       CASE WHEN min(value) < max(value) AND abs(regr_slope(value, year)) >= 1e-9
            THEN regr_slope(value, year) ELSE 0 END AS slope
FROM ({CELLS}) GROUP BY indicator, country HAVING count(*) >= 3
"""

LIFE_EXPECTANCY_DECLINES = f"""
WITH life AS ({_LIFE_EXPECTANCY_CELLS}), falls AS (
    SELECT l.*, p.life AS life_before, l.year - row_number() OVER (PARTITION BY l.country ORDER BY l.year) AS run
    FROM life l JOIN life p ON p.country = l.country AND p.year = l.year - 1 AND p.life > l.life
)
SELECT country, min(year) - 1 AS peak_year, max(year) AS end_year, count(*)::INTEGER AS falls,
       max(life_before) - min(life) AS years_lost
FROM falls GROUP BY country, run HAVING count(*) >= 2
"""

CORRELATION_WITH_LIFE_EXPECTANCY = f"""
SELECT indicator, count(*) AS pair_count, {_safe_corr("value", "life")} AS correlation
FROM ({CELLS}) JOIN ({_LIFE_EXPECTANCY_CELLS}) USING (country, year)
WHERE indicator <> 'WHOSIS_000001' GROUP BY indicator HAVING count(*) >= 30
"""

DEATHS_CORRELATION_WITH_LIFE_EXPECTANCY = f"""
WITH means AS (
    SELECT country_code AS country, year, drug, avg(figure) AS deaths
    FROM stored_overdoses UNPIVOT (figure FOR drug IN ({DEATHS})) WHERE figure <> 0 GROUP BY ALL
)
SELECT country, drug, count(*)::INTEGER AS year_count, {_safe_corr("deaths", "life")} AS correlation
FROM means JOIN ({_LIFE_EXPECTANCY_CELLS}) USING (country, year) GROUP BY country, drug HAVING count(*) >= 5
"""

PAIR_CORRELATIONS = f"""
WITH cells AS ({CELLS})
SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, count(*) AS pair_count,
       {_safe_corr("a.value", "b.value")} AS correlation
FROM cells a JOIN cells b USING (country, year)
WHERE a.indicator < b.indicator GROUP BY a.indicator, b.indicator HAVING count(*) >= 30
"""

REDUNDANT_INDICATOR_GROUPS = f"""
WITH RECURSIVE sizes AS (SELECT indicator, count(*) AS cell_count FROM ({CELLS}) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT unnest([indicator_a, indicator_b]) AS a, unnest([indicator_b, indicator_a]) AS b
    FROM ({PAIR_CORRELATIONS}) WHERE pair_count >= 60 AND abs(correlation) >= 0.9
), reach AS (
    SELECT indicator, indicator AS member FROM sizes
    UNION SELECT indicator, b FROM reach JOIN links ON member = a
)
SELECT r.indicator, own.cell_count, first(member ORDER BY m.cell_count DESC, member) AS representative,
       count(*)::INTEGER AS group_size
FROM reach r JOIN sizes own ON own.indicator = r.indicator JOIN sizes m ON m.indicator = r.member GROUP BY ALL
"""

COUNTRY_ALIAS_GROUPS = """
WITH RECURSIVE namings AS MATERIALIZED (
    SELECT * FROM (
        SELECT country_code AS code, country_display AS name FROM who_bronze
        UNION SELECT country_iso3, country_name FROM wb_bronze
        UNION SELECT country_code, country_name FROM stored_overdoses
    ) WHERE code NOT LIKE '#%'
), links AS MATERIALIZED (
    SELECT DISTINCT x.code AS a, y.code AS b FROM namings x JOIN namings y USING (name) WHERE name <> ''
), reach AS (
    SELECT code, code AS member FROM namings UNION SELECT code, b FROM reach JOIN links ON member = a
)
SELECT code AS country_code, min(member) AS group_code, count(DISTINCT member) AS group_size FROM reach GROUP BY ALL
"""


def _mode_by_country(code: str, name: str) -> str:
    return f"""(
    SELECT country_code AS country, {code} AS {name} FROM who_bronze WHERE {code} IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, {code}) = 1
    )"""


REGION_AND_INCOME_SUMMARIES = f"""
SELECT indicator, year, level,
       CASE WHEN level LIKE 'region%' THEN region END AS region,
       CASE WHEN level LIKE '%income' THEN income_group END AS income_group,
       count(*) AS country_count, avg(value) AS mean_value, median(value) AS median_value
FROM ({CELLS})
LEFT JOIN {_mode_by_country("region_code", "region")} USING (country)
LEFT JOIN {_mode_by_country("worldbankincomegroup_code", "income_group")} USING (country),
unnest(['region_income', 'region', 'income', 'world']) AS levels(level)
GROUP BY ALL
"""
