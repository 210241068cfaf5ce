"""DuckDB SQL fragments shared by multiple queries."""

from collections.abc import Iterable

from yearwise.schema import MEASURES, MEASURE_PARENTS


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def interpolate_sql(
    source: str, id_column: str, measures: Iterable[str], fill_start: bool = True
) -> str:
    """Build SQL that adds a per-country ``position`` and linearly interpolates null measures."""
    measures = list(measures)
    observed_point = (
        "CASE WHEN {0} IS NOT NULL THEN [position::DOUBLE, {0}::DOUBLE] END"
    )
    neighbours = format_each(
        f"last_value({observed_point} IGNORE NULLS) OVER upto AS a_{{0}}, "
        f"first_value({observed_point} IGNORE NULLS) OVER onward AS b_{{0}}",
        measures,
    )
    interpolated = "a_{0}[2] + (b_{0}[2] - a_{0}[2]) * (position - a_{0}[1]) / (b_{0}[1] - a_{0}[1])"
    leading_fill = "b_{0}[2]" if fill_start else "NULL"
    return f"""
    SELECT {id_column}, country_name, year, position,
           {format_each(f"coalesce({{0}}::DOUBLE, {interpolated}, a_{{0}}[2], {leading_fill}) AS {{0}}", measures)}
    FROM (
        SELECT *, {neighbours}
        FROM (SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY year, {id_column}) - 1
                        AS position FROM {source})
        WINDOW upto AS (PARTITION BY country_name ORDER BY position),
               onward AS (PARTITION BY country_name ORDER BY position
                          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""


DOCUMENT_MEASURES = ", ".join(
    f"d.{MEASURE_PARENTS[name]}.{name} AS {name}" for name in MEASURES
)

# CTEs: `tidy` is the cleaned release; `panel` keeps its rows with a non-null country name and year.
PANEL_CTE = f"""
tidy AS (
    SELECT row_id, country_id, {trim_sql("country_name")} AS country_name, currency, year,
           {format_each("CASE WHEN isfinite({0}::DOUBLE) THEN {0} END AS {0}", MEASURES)}
    FROM wide_panel),
panel AS (SELECT * FROM tidy WHERE country_name IS NOT NULL AND year IS NOT NULL)"""

_MAIN_MEASURES = (
    "gdp",
    "population",
    "final_consumption_expenditure",
    "per_capita_gni",
)

TREND_CTE = f"""{PANEL_CTE},
trend AS (
    SELECT *, lag(gdp) OVER w AS gdp_lag_1,
           (lag(gdp, 4) OVER w + lag(gdp, 3) OVER w + lag(gdp, 2) OVER w + lag(gdp) OVER w + gdp)
               / 5 AS gdp_ma_5
    FROM ({interpolate_sql("panel", "row_id", _MAIN_MEASURES)})
    WINDOW w AS (PARTITION BY country_name ORDER BY position))"""

MODEL_TABLE_CTE = f"""{TREND_CTE},
complete AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY country_name ORDER BY position)
                        <= 4 * count(*) OVER (PARTITION BY country_name) // 5
                   THEN 'train' ELSE 'test' END AS split
    FROM trend
    WHERE population + gdp_lag_1 + gdp_ma_5 + final_consumption_expenditure IS NOT NULL),
model_table AS (
    SELECT row_id, country_name, year, population, gdp_lag_1, gdp_ma_5,
           final_consumption_expenditure, gdp, split,
           CASE WHEN split = 'train' THEN
               ntile(3) OVER (PARTITION BY country_name, split ORDER BY position) - 1
           END::INTEGER AS fold
    FROM complete)"""

FLAT_RECORDS = """
SELECT e.id AS record_id, c.country_name AS country, e.year, e.year || '-01-01' AS date,
       e.population, e.per_capita_gni, e.gdp, e.gni_usd, e.exports, e.imports,
       e.final_consumption_expenditure, r.ama_exchange_rate,
       r.imf_based_exchange_rate AS imf_exchange_rate
FROM economic_indicators e
JOIN countries c ON c.country_id = e.country_id
LEFT JOIN exchange_rates r ON r.country_id = e.country_id AND r.year = e.year"""

FLAT_DOCUMENTS = """
SELECT _id AS id, country_name AS country, year, nullif(year, 0) || '-01-01' AS date,
       d.demographics.population, d.demographics.per_capita_gni, d.economic_indicators.gdp,
       d.economic_indicators.gni_usd, d.economic_indicators.exports, d.economic_indicators.imports,
       d.economic_indicators.final_consumption_expenditure,
       CASE WHEN d.exchange_rates.ama_exchange_rate <> 0 THEN d.exchange_rates.ama_exchange_rate
            ELSE d.trade.ama_exchange_rate END AS ama_exchange_rate,
       CASE WHEN d.exchange_rates.imf_based_exchange_rate <> 0
            THEN d.exchange_rates.imf_based_exchange_rate
            ELSE d.trade.imf_exchange_rate END AS imf_exchange_rate
FROM economic_records d"""

DOCUMENT_SERIES_CTE = f"""
document_series AS (
    SELECT *, country AS country_name FROM ({FLAT_DOCUMENTS})
    WHERE country IS NOT NULL AND year IS NOT NULL)"""
