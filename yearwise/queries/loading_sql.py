"""DuckDB SQL equivalents of the ``loading`` queries whose results do not depend on file I/O."""

from yearwise.queries.common_sql import (
    DOCUMENT_MEASURES,
    FLAT_DOCUMENTS,
    PANEL_CTE,
    format_each,
    trim_sql,
)
from yearwise.schema import INDICATORS, MEASURES, RATES


def _merge_facts_sql(table: str, measures: tuple[str, ...]) -> str:
    columns = ", ".join(("country_id", "year", *measures))
    return f"""
    SELECT id, {columns} FROM {table} UNION ALL
    SELECT NULL, {columns} FROM accepted ANTI JOIN {table} USING (country_id, year)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY country_id, year)"""


RELOAD_RELATIONAL_STORE = f"""
WITH {PANEL_CTE}, accepted AS (SELECT * FROM panel WHERE country_id IS NOT NULL),
merged_countries AS (
    SELECT * FROM countries UNION ALL
    SELECT country_id, left(country_name, 100), left({trim_sql("currency")}, 50)
    FROM accepted ANTI JOIN countries USING (country_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY country_id))
SELECT country_id, year, e.id AS stored_id, country_name, currency, {", ".join(MEASURES)}
FROM ({_merge_facts_sql("economic_indicators", INDICATORS)}) e
LEFT JOIN ({_merge_facts_sql("exchange_rates", RATES)}) r USING (country_id, year)
JOIN merged_countries USING (country_id)"""

CLUSTERED_WRITE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, year, count(*) AS row_count,
               count(DISTINCT {country_column}) AS country_count
        FROM {table} GROUP BY year"""
    for table, country_column in (
        ("exchange_rates", "country_id"),
        ("economic_indicators", "country_id"),
        ("economic_records", "country_name"),
    )
)

CHECK_CONSTRAINTS = f"""
SELECT row_id, violation, NULL::BIGINT AS first_row_id
FROM (SELECT row_id, unnest([
          CASE WHEN country_id IS NULL THEN 'missing_country_id' END,
          CASE WHEN country_name IS NULL THEN 'missing_country_name' END,
          CASE WHEN year IS NULL THEN 'missing_year' END,
          CASE WHEN length({trim_sql("country_name")}) > 100 THEN 'name_too_long' END,
          CASE WHEN length({trim_sql("currency")}) > 50 THEN 'currency_too_long' END]) AS violation
      FROM wide_panel)
WHERE violation IS NOT NULL
UNION ALL
SELECT row_id, 'duplicate_key', min(row_id) OVER (PARTITION BY country_id, year) AS first_row_id
FROM wide_panel WHERE country_id IS NOT NULL AND year IS NOT NULL
QUALIFY row_id > first_row_id"""

CHECK_FOREIGN_KEYS = format_each(
    """SELECT '{0}' AS table_name, country_id, count(*) AS row_count,
              min(year) AS first_year, max(year) AS last_year
       FROM {0} ANTI JOIN countries USING (country_id)
       WHERE country_id IS NOT NULL GROUP BY country_id""",
    ("wide_panel", "exchange_rates", "economic_indicators", "economic_records"),
    " UNION ALL ",
)

SYNC_STORES = f"""
WITH records AS (
    SELECT e.*, country_name, currency, lower(country_name) AS name_key, {format_each("r.{0}", RATES)}
    FROM economic_indicators e JOIN countries USING (country_id)
    LEFT JOIN exchange_rates r USING (country_id, year)),
flat_documents AS (
    SELECT d.* REPLACE (f.ama_exchange_rate AS ama_exchange_rate, f.imf_exchange_rate AS imf_based_exchange_rate)
    FROM (SELECT _id, country_name, lower(country_name) AS name_key, currency, year, {DOCUMENT_MEASURES}
          FROM economic_records d WHERE length(country_name) <= 100 AND year IS NOT NULL) d
    JOIN ({FLAT_DOCUMENTS}) f ON f.id = d._id),
copied AS (
    SELECT * FROM flat_documents ANTI JOIN records USING (name_key, year)
    QUALIFY _id = max(_id) OVER (PARTITION BY name_key, year)),
known AS (
    SELECT lower(country_name) AS name_key, country_id, country_name, currency FROM countries
    QUALIFY country_id = min(country_id) OVER (PARTITION BY name_key)),
directory AS (
    SELECT * FROM known UNION ALL
    SELECT name_key, (SELECT coalesce(max(country_id), 0) FROM countries) + row_number() OVER (ORDER BY _id),
           country_name, left(coalesce(currency, 'US Dollar'), 50)
    FROM (SELECT * FROM copied ANTI JOIN known USING (name_key)
          QUALIFY _id = min(_id) OVER (PARTITION BY name_key)))
SELECT 'relational' AS target, _id AS source_id, n.country_id, n.country_name, n.currency, c.year,
       {format_each("CASE WHEN r.id IS NULL THEN c.{0} ELSE r.{0} END AS {0}", RATES)}, {format_each("c.{0}", INDICATORS)}
FROM copied c JOIN directory n USING (name_key)
LEFT JOIN exchange_rates r ON r.country_id = n.country_id AND r.year = c.year
UNION ALL
SELECT 'document', id::VARCHAR, country_id, country_name, currency, year, {format_each("{0}", MEASURES)}
FROM records ANTI JOIN flat_documents USING (name_key, year)
QUALIFY id = max(id) OVER (PARTITION BY name_key, year)"""


def _value_pairs_sql(table: str, measures: tuple[str, ...]) -> str:
    template = f"""
    SELECT year, '{{0}}' AS measure, s.{{0}}::DOUBLE AS old, p.{{0}}::DOUBLE AS new, s.{{0}} <> p.{{0}} AS differs
    FROM first_rows p JOIN {table} s USING (country_id, year)"""
    return format_each(template, measures, " UNION ALL ")


RELEASE_REVISIONS = f"""
WITH {PANEL_CTE},
first_rows AS (
    SELECT * FROM panel WHERE country_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY country_id, year)),
pairs AS (
    SELECT *, CASE WHEN differs AND old <> 0 THEN abs(new - old) / abs(old) END AS size
    FROM ({_value_pairs_sql("exchange_rates", RATES)} UNION ALL {_value_pairs_sql("economic_indicators", INDICATORS)}))
SELECT year, measure, count(*) AS compared, count(new) FILTER (WHERE old IS NULL) AS added,
       count(old) FILTER (WHERE new IS NULL) AS withdrawn, count(*) FILTER (WHERE differs) AS revised,
       median(size) AS median_size, max(size) AS max_size
FROM pairs GROUP BY year, measure"""
