"""DuckDB SQL equivalents of the ``changes`` queries in which no change depends on another's success."""

from yearwise.queries.common_sql import DOCUMENT_MEASURES, format_each
from yearwise.schema import MEASURES, PATCHABLE_MEASURES, RATES


def _change_log_cte(table: str) -> str:
    return f"""
    log AS (SELECT DISTINCT * REPLACE (trunc(population)::BIGINT AS population),
                   imf_exchange_rate AS imf_based_exchange_rate
            FROM {table})"""


def _patches_cte(target_expr: str) -> str:
    latest_values = format_each(
        "arg_max({0}, seq) FILTER (WHERE {0} IS NOT NULL) AS {0}", PATCHABLE_MEASURES
    )
    return f"""
    patches AS (SELECT {target_expr} AS target, {latest_values} FROM log
                WHERE op = 'update' AND coalesce({", ".join(PATCHABLE_MEASURES)}) IS NOT NULL GROUP BY 1)"""


_PATCHED_COLUMNS = format_each("coalesce(p.{0}, s.{0}) AS {0}", PATCHABLE_MEASURES)
_IS_MODIFIED = format_each(
    "coalesce(p.{0}, s.{0}) IS DISTINCT FROM s.{0}", PATCHABLE_MEASURES, " OR "
)
_DOCUMENTS = f"""
SELECT _id, country_id, country_name, currency, year, {DOCUMENT_MEASURES} FROM economic_records d"""
_NOT_DELETED = """
NOT EXISTS (SELECT 1 FROM document_changes WHERE op = 'delete' AND lower(document_id) = _id)"""

LOOKUP_BY_ID = """
SELECT record_id, change_count, e.id IS NOT NULL AS found, e.country_id, e.year, c.country_name
FROM (SELECT record_id, count(DISTINCT seq) AS change_count FROM record_changes
      WHERE op IN ('update', 'delete') AND record_id IS NOT NULL GROUP BY record_id)
LEFT JOIN economic_indicators e ON e.id = record_id
LEFT JOIN countries c ON c.country_id = e.country_id"""

UPSERT_RATES = f"""
WITH {_change_log_cte("record_changes")},
sent AS (
    SELECT (SELECT min(country_id) FROM countries c
            WHERE lower(c.country_name) = lower(log.country_name)) AS country_id, *
    FROM log WHERE op = 'create' AND year IS NOT NULL AND coalesce({", ".join(RATES)}) IS NOT NULL),
last_sent AS (
    SELECT * FROM sent WHERE country_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY country_id, year))
SELECT country_id, year, r.id AS stored_id,
       {format_each("CASE WHEN seq IS NULL THEN r.{0} ELSE s.{0} END AS {0}", RATES)},
       CASE WHEN seq IS NULL THEN 'kept' WHEN r.id IS NULL THEN 'inserted' ELSE 'overwritten' END
           AS action
FROM exchange_rates r FULL JOIN last_sent s USING (country_id, year)"""

PATCH_RECORDS = f"""
WITH {_change_log_cte("record_changes")}, {_patches_cte("record_id")},
stored AS (
    SELECT e.*, r.id AS rates_id, {", ".join(RATES)}
    FROM economic_indicators e LEFT JOIN exchange_rates r USING (country_id, year)),
applicable AS (
    SELECT p.* REPLACE ({format_each("CASE WHEN rates_id IS NOT NULL THEN p.{0} END AS {0}", RATES)})
    FROM patches p JOIN stored ON id = target)
SELECT id AS record_id, country_id, year, {_PATCHED_COLUMNS}, {_IS_MODIFIED} AS modified
FROM stored s LEFT JOIN applicable p ON id = target"""

DELETE_CASCADE = """
WITH gone AS (
    SELECT country_id, year FROM economic_indicators
    WHERE id IN (SELECT record_id FROM record_changes WHERE op = 'delete'))
SELECT * FROM (SELECT country_id, year, e.id AS record_id, r.id AS rates_id
               FROM economic_indicators e FULL JOIN exchange_rates r USING (country_id, year))
ANTI JOIN gone USING (country_id, year)"""

PATCH_DOCUMENTS = f"""
WITH {_change_log_cte("document_changes")}, {_patches_cte("lower(document_id)")}
SELECT _id AS id, {_PATCHED_COLUMNS}, target IS NOT NULL AS matched, {_IS_MODIFIED} AS modified
FROM ({_DOCUMENTS}) s LEFT JOIN patches p ON _id = target"""

DELETE_DOCUMENTS = f"""
SELECT _id AS id, country_name, year FROM economic_records WHERE {_NOT_DELETED}"""

APPLY_DOCUMENT_CHANGES = f"""
WITH {_change_log_cte("document_changes")}, {_patches_cte("lower(document_id)")}
SELECT _id AS origin, country_id, country_name, currency, year, {_PATCHED_COLUMNS},
       {", ".join(MEASURES[len(PATCHABLE_MEASURES) :])}
FROM ({_DOCUMENTS}) s LEFT JOIN patches p ON _id = target WHERE {_NOT_DELETED}
UNION ALL
SELECT seq::VARCHAR, NULL, country_name, coalesce(currency, 'US Dollar'), year,
       {", ".join(MEASURES)}
FROM log WHERE op = 'create' AND country_name IS NOT NULL AND year IS NOT NULL"""
