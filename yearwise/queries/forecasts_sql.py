"""DuckDB SQL equivalents of the ``forecasts`` queries on stored series, using the main model's features."""

from yearwise.queries.common_sql import DOCUMENT_SERIES_CTE, format_each
from yearwise.queries.reads_sql import RECORDS_RANGE, SERVE_READ_REQUESTS
from yearwise.schema import FLAT_MEASURES

_FILLED_MEASURES = [
    name for name in FLAT_MEASURES if name != "final_consumption_expenditure"
]
_FEATURES = {
    FLAT_MEASURES[name]: name for name in _FILLED_MEASURES if name != "gdp"
} | {
    "GDP_lag_1": "lag(gdp, 1) OVER w",
    "GDP_lag_3": "lag(gdp, 3) OVER w",
    "GDP_lag_7": "lag(gdp, 7) OVER w",
    "GDP_ma_3": "avg(gdp) OVER (w ROWS 2 PRECEDING)",
    "GDP_ma_7": "avg(gdp) OVER (w ROWS 6 PRECEDING)",
    "day_of_week": "(isodow(new_year) - 1)",
    "month": "month(new_year)",
}


def _linear_term_sql(feature: str, value: str) -> str:
    subscript = f"[list_position(feature_order, '{feature}')]"
    return f"weights{subscript} * ({value} - scaler.means{subscript}) / scaler.scales{subscript}"


def _score_sql(source: str, partition_key: str) -> str:
    """Build SQL that forward- and backward-fills each partition by year and id, then adds ``score``."""
    filled_columns = format_each(
        "coalesce(last_value({0} IGNORE NULLS) OVER up, last_value({0} IGNORE NULLS) OVER down)"
        " AS {0}",
        _FILLED_MEASURES,
    )
    return f"""
    SELECT s.*, intercept + {" + ".join(_linear_term_sql(*feature) for feature in _FEATURES.items())} AS score
    FROM (SELECT {partition_key}, id, year, final_consumption_expenditure, {filled_columns},
                 CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END AS new_year
          FROM {source}
          WINDOW up AS (PARTITION BY {partition_key} ORDER BY year, id),
                 down AS (PARTITION BY {partition_key} ORDER BY year DESC, id DESC)) s
    JOIN model_bundles ON bundle_name = 'gdp_scaled'
    WINDOW w AS (PARTITION BY {partition_key} ORDER BY year, id)"""


FORECAST_FROM_DOCUMENTS = f"""
WITH {DOCUMENT_SERIES_CTE},
scored AS (
    SELECT *, score + final_consumption_expenditure IS NOT NULL AS usable
    FROM ({_score_sql("document_series", "country_name")}))
SELECT country_name, count(*) AS records_fetched, count(*) FILTER (WHERE usable) AS records_used,
       last(id ORDER BY year, id) FILTER (WHERE usable) AS scored_id,
       max(year) FILTER (WHERE usable) AS scored_year,
       last(score ORDER BY year, id) FILTER (WHERE usable) AS prediction
FROM scored GROUP BY country_name"""

FORECAST_FROM_DATE_RANGE = f"""
WITH fetched AS (SELECT *, record_id AS id FROM ({RECORDS_RANGE})),
scored AS (
    SELECT *, score + final_consumption_expenditure IS NOT NULL AS usable
    FROM ({_score_sql("fetched", "request_id")})),
asked AS (
    SELECT request_id, status AS read_status FROM ({SERVE_READ_REQUESTS}) JOIN read_requests USING (request_id)
    WHERE store = 'relational' AND endpoint = 'range')
SELECT request_id, count(id) AS records_fetched, count(*) FILTER (WHERE usable) AS records_used,
       CASE WHEN read_status = 'ok' AND records_used = 0 THEN 'too_short' ELSE read_status END AS status,
       last(id ORDER BY year, id) FILTER (WHERE usable) AS scored_id,
       max(year) FILTER (WHERE usable) AS scored_year,
       last(score ORDER BY year, id) FILTER (WHERE usable) AS prediction
FROM asked LEFT JOIN scored USING (request_id) GROUP BY request_id, read_status"""

BACKTEST_STORED_MODEL = f"""
WITH records AS (
    SELECT e.*, ama_exchange_rate, imf_based_exchange_rate AS imf_exchange_rate
    FROM economic_indicators e LEFT JOIN exchange_rates USING (country_id, year))
SELECT country_id, count(*) AS scored_rows, sqrt(avg(pow(gdp - score, 2))) AS rmse,
       CASE WHEN count(*) = 1 THEN NULL WHEN count(DISTINCT gdp) = 1 THEN (rmse = 0)::DOUBLE
            ELSE 1 - rmse * rmse / var_pop(gdp) END AS r2
FROM ({_score_sql("records", "country_id")}) WHERE score IS NOT NULL GROUP BY country_id"""
