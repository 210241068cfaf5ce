"""DuckDB SQL equivalents of the ``reports`` queries."""

from yearwise.queries.common_sql import DOCUMENT_MEASURES

TOP_GDP_LATEST_YEAR = """
SELECT row_number() OVER (ORDER BY gdp DESC, country_id)::INTEGER AS rank,
       country_id, country_name, year, gdp
FROM economic_indicators JOIN countries USING (country_id)
WHERE gdp IS NOT NULL AND year >= ALL (SELECT year FROM economic_indicators)
QUALIFY rank <= 10"""

INDICATORS_IN_RANGE = """
SELECT country_id, year, country_name, gdp, exports, imports
FROM economic_indicators JOIN countries USING (country_id)
WHERE year BETWEEN 2015 AND 2021"""

AVG_GDP_BY_CURRENCY = """
SELECT row_number() OVER (ORDER BY avg_gdp DESC, currency NULLS FIRST)::INTEGER AS rank, *
FROM (SELECT currency, round_even(avg(gdp), 0) AS avg_gdp, count(gdp) AS num_countries
      FROM economic_indicators JOIN countries USING (country_id)
      WHERE year = 2021 GROUP BY currency HAVING count(gdp) > 0)
QUALIFY rank <= 10"""

LATEST_INDICATORS = """
SELECT country_id, country_name, year, gdp, population, per_capita_gni
FROM economic_indicators JOIN countries USING (country_id)
QUALIFY year = max(year) OVER (PARTITION BY country_id)"""

GDP_WITH_RATES = """
SELECT country_id, year, country_name, gdp, ama_exchange_rate
FROM economic_indicators JOIN exchange_rates USING (country_id, year)
JOIN countries USING (country_id)
WHERE year IN (1970, 1980, 1990, 2000, 2010, 2021)"""

FORMATTED_REPORT = f"""
SELECT country_id, year,
       country_name || repeat(' ', 30 - length(country_name)) AS name_text,
       format('{{:,.0f}}', gdp) AS gdp_text,
       format('{{:,}}', population) AS population_text,
       format('{{:,.0f}}', per_capita_gni) AS per_capita_gni_text,
       format('{{:,.2f}}', ama_exchange_rate) AS rate_text
FROM ({LATEST_INDICATORS}) LEFT JOIN exchange_rates USING (country_id, year)"""

DOC_TOP_GDP = """
SELECT row_number() OVER (ORDER BY gdp DESC, _id)::INTEGER AS rank, country_name,
       {'gdp': gdp} AS economic_indicators
FROM (SELECT _id, country_name, d.economic_indicators.gdp FROM economic_records d WHERE year = 2021)
WHERE gdp IS NOT NULL
QUALIFY rank <= 10"""

DOC_RANGE = """
SELECT country_name, year,
       CASE WHEN d.economic_indicators IS NOT NULL THEN
           {'gdp': d.economic_indicators.gdp, 'exports': d.economic_indicators.exports}
       END AS economic_indicators,
       CASE WHEN d.demographics IS NOT NULL THEN {'population': d.demographics.population}
       END AS demographics
FROM economic_records d WHERE year BETWEEN 2015 AND 2021"""

DOC_COUNTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, country_name NULLS FIRST)::INTEGER AS rank,
       country_name, count(*) AS record_count
FROM economic_records GROUP BY country_name
QUALIFY rank <= 10"""

DOC_LATEST = f"""
SELECT country_name, country_id, currency, year, {DOCUMENT_MEASURES},
       d.trade.ama_exchange_rate AS trade_ama_exchange_rate,
       d.trade.imf_exchange_rate AS trade_imf_exchange_rate
FROM economic_records d WHERE country_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY year DESC NULLS LAST, _id DESC) = 1"""

DOC_AVG_GNI_BY_CURRENCY = """
SELECT row_number() OVER (ORDER BY avg(gni) DESC, currency NULLS FIRST)::INTEGER AS rank,
       currency, avg(gni) AS avg_gni, count(*) AS num_countries
FROM (SELECT currency, demographics.per_capita_gni AS gni FROM economic_records WHERE year = 2021)
WHERE gni IS NOT NULL GROUP BY currency
QUALIFY rank <= 10"""
