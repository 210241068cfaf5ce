"""DuckDB SQL equivalents of the final tables produced by the ``streams`` queries."""

from yearwise.queries.changes_sql import APPLY_DOCUMENT_CHANGES, UPSERT_RATES
from yearwise.queries.common_sql import FLAT_DOCUMENTS, PANEL_CTE

STREAM_RATE_UPSERTS = UPSERT_RATES
STREAM_DOCUMENT_CHANGES = APPLY_DOCUMENT_CHANGES

STREAM_LATEST_DOCUMENTS = f"""
SELECT lower(country) AS country_key, count(*) OVER namesakes AS record_count, *
FROM ({FLAT_DOCUMENTS}) WHERE country IS NOT NULL
WINDOW namesakes AS (PARTITION BY lower(country))
QUALIFY row_number() OVER (namesakes ORDER BY year DESC NULLS LAST, id DESC) = 1"""

STREAM_TREND_FEATURES = f"""
WITH {PANEL_CTE},
carried AS (
    SELECT row_id, country_name, year,
           last_value(gdp IGNORE NULLS) OVER (PARTITION BY country_name ORDER BY year, row_id) AS gdp
    FROM panel)
SELECT *, lag(gdp) OVER five AS gdp_lag_1,
       CASE WHEN count(gdp) OVER five = 5 THEN avg(gdp) OVER five END AS gdp_ma_5
FROM carried WINDOW five AS (PARTITION BY country_name ORDER BY year, row_id ROWS 4 PRECEDING)"""
