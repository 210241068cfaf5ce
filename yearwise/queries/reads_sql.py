"""DuckDB SQL equivalents of the ``reads`` queries."""

from yearwise.queries import common_sql
from yearwise.queries.common_sql import format_each, trim_sql
from yearwise.schema import FLAT_MEASURES

FLAT_RECORDS = common_sql.FLAT_RECORDS
FLATTEN_DOCUMENTS = common_sql.FLAT_DOCUMENTS


def _parse_year_sql(date_column: str) -> str:
    return f"""CASE WHEN regexp_full_match({date_column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN nullif(year(try_cast({date_column} AS DATE)), 0) END"""


_REQUESTS = f"""
SELECT *, {_parse_year_sql("start_date")} AS from_year, {_parse_year_sql("end_date")} AS to_year FROM read_requests"""


def _matching_records_sql(store: str, endpoint: str) -> str:
    records_sql = FLAT_RECORDS if store == "relational" else FLATTEN_DOCUMENTS
    return f"""
    SELECT q.request_id, r.*
    FROM ({_REQUESTS}) q JOIN ({records_sql}) r ON lower(r.country) = lower({trim_sql("q.country")})
    WHERE store = '{store}' AND endpoint = '{endpoint}'
      AND (endpoint <> 'range' OR r.year BETWEEN from_year AND to_year)"""


def _numbered_records_sql(store: str, endpoint: str, id_column: str) -> str:
    return f"""
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY year NULLS FIRST, {id_column})
               AS position,
           * EXCLUDE (request_id)
    FROM ({_matching_records_sql(store, endpoint)})"""


def _latest_record_sql(store: str, id_column: str) -> str:
    return f"""
    SELECT * FROM ({_matching_records_sql(store, "latest")})
    QUALIFY row_number() OVER (PARTITION BY request_id
                               ORDER BY year DESC NULLS LAST, {id_column} DESC) = 1"""


RECORDS_ALL = _numbered_records_sql("relational", "all", "record_id")
RECORDS_RANGE = _numbered_records_sql("relational", "range", "record_id")
RECORDS_LATEST = _latest_record_sql("relational", "record_id")
DOC_RECORDS_ALL = _numbered_records_sql("document", "all", "id")
DOC_RECORDS_RANGE = _numbered_records_sql("document", "range", "id")
DOC_RECORDS_LATEST = _latest_record_sql("document", "id")

_RESPONSE_ROWS = format_each(
    "SELECT request_id, year FROM ({0})",
    (RECORDS_ALL, RECORDS_RANGE, RECORDS_LATEST)
    + (DOC_RECORDS_ALL, DOC_RECORDS_RANGE, DOC_RECORDS_LATEST),
    " UNION ALL ",
)

SERVE_READ_REQUESTS = f"""
SELECT request_id,
       CASE WHEN country IS NULL OR (endpoint = 'range' AND (from_year <= to_year) IS NOT TRUE)
                THEN 'bad_request'
            WHEN size IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       coalesce(size, 0) AS record_count, first_year, last_year
FROM ({_REQUESTS})
LEFT JOIN (SELECT request_id, count(*) AS size, min(year) AS first_year, max(year) AS last_year
           FROM ({_RESPONSE_ROWS}) GROUP BY request_id) USING (request_id)"""


def _deduplicate_sql(records_sql: str, id_column: str) -> str:
    return f"""
    SELECT *, lower(country) AS country_key, count(*) OVER pair AS size FROM ({records_sql})
    WHERE country IS NOT NULL AND year IS NOT NULL
    WINDOW pair AS (PARTITION BY lower(country), year)
    QUALIFY {id_column} = max({id_column}) OVER pair"""


RECONCILE_STORES = f"""
SELECT country_key, year,
       coalesce(r.size, 0) AS relational_count, coalesce(d.size, 0) AS document_count,
       CASE WHEN r.size + d.size > 0 THEN
           {format_each("(r.{0} IS DISTINCT FROM d.{0})::INTEGER", FLAT_MEASURES, " + ")}
       END AS differing_count,
       CASE WHEN d.size IS NULL THEN 'only_relational' WHEN r.size IS NULL THEN 'only_document'
            WHEN differing_count = 0 THEN 'same' ELSE 'differs' END AS status
FROM ({_deduplicate_sql(FLAT_RECORDS, "record_id")}) r
FULL JOIN ({_deduplicate_sql(FLATTEN_DOCUMENTS, "id")}) d USING (country_key, year)"""
