"""DuckDB SQL equivalents of the ``series`` queries."""

from yearwise.queries.common_sql import (
    DOCUMENT_SERIES_CTE,
    MODEL_TABLE_CTE,
    PANEL_CTE,
    TREND_CTE,
    format_each,
    interpolate_sql,
)
from yearwise.schema import MEASURES, RATES

CLEAN_SERIES = f"WITH {PANEL_CTE} {interpolate_sql('panel', 'row_id', MEASURES)}"

TREND_FEATURES = f"""
WITH {TREND_CTE} SELECT row_id, country_name, year, gdp, gdp_lag_1, gdp_ma_5 FROM trend"""

WEALTH_VS_POPULATION = f"""
WITH {TREND_CTE} SELECT row_id, country_name, year, per_capita_gni, population FROM trend"""

CHRONOLOGICAL_SPLIT = f"WITH {MODEL_TABLE_CTE} SELECT * FROM model_table"

_CROSS_SERIES_FILL_COLUMNS = format_each(
    "coalesce(last_value({0} IGNORE NULLS) OVER upto, first_value({0} IGNORE NULLS) OVER whole)"
    " AS {0}",
    ("population", *RATES, "per_capita_gni", "exports", "imports", "gni_usd", "gdp"),
)

FILL_ACROSS_SERIES = f"""
WITH {PANEL_CTE}
SELECT row_id, country_name, year, row_number() OVER upto - 1 AS position, {_CROSS_SERIES_FILL_COLUMNS}
FROM panel
WINDOW upto AS (ORDER BY country_name, year, row_id),
       whole AS (ORDER BY country_name, year, row_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

INTERPOLATE_LINEAR = (
    f"WITH {DOCUMENT_SERIES_CTE} SELECT * EXCLUDE (position) FROM ({{}})".format(
        interpolate_sql(
            "document_series",
            "id",
            ("gdp", "population", "final_consumption_expenditure", "per_capita_gni"),
            fill_start=False,
        )
    )
)

_FORWARD_BACKWARD_FILL_COLUMNS = format_each(
    """last_value({0} IGNORE NULLS) OVER up AS {0}_forward,
       last_value({0} IGNORE NULLS) OVER down AS {0}_backward,
       coalesce({0}_forward, {0}_backward) AS {0}_filled""",
    ("gdp", "exports"),
)

FORWARD_BACKWARD_FILL = f"""
WITH {DOCUMENT_SERIES_CTE}
SELECT id, country_name, year, {_FORWARD_BACKWARD_FILL_COLUMNS} FROM document_series
WINDOW up AS (PARTITION BY country_name ORDER BY year, id),
       down AS (PARTITION BY country_name ORDER BY year DESC, id DESC)"""

LAG_FEATURES = f"""
WITH {DOCUMENT_SERIES_CTE}
SELECT id, country_name, year, row_number() OVER w - 1 AS position, gdp,
       lag(gdp, 1) OVER w AS gdp_lag_1, lag(gdp, 3) OVER w AS gdp_lag_3,
       lag(gdp, 7) OVER w AS gdp_lag_7
FROM document_series WINDOW w AS (PARTITION BY country_name ORDER BY year, id)"""


def _moving_average_sql(column: str, window_size: int, skip: int = 0) -> str:
    frame = (
        f"OVER (w ROWS BETWEEN {window_size - 1 + skip} PRECEDING AND {skip} PRECEDING)"
    )
    return f"CASE WHEN count({column}) {frame} = {window_size} THEN avg({column}) {frame} END"


MOVING_AVERAGES = f"""
WITH {DOCUMENT_SERIES_CTE}
SELECT id, country_name, year, gdp, {_moving_average_sql("gdp", 3)} AS gdp_ma_3,
       {_moving_average_sql("gdp", 5)} AS gdp_ma_5, {_moving_average_sql("gdp", 7)} AS gdp_ma_7,
       {_moving_average_sql("gdp", 5, skip=1)} AS gdp_prior_ma_5
FROM document_series WINDOW w AS (PARTITION BY country_name ORDER BY year, id)"""

EVENT_SERIES_FEATURES = f"""
WITH finite AS (
    SELECT event_id, user_id, ts, CASE WHEN isfinite(value) THEN value END AS seen
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (ORDER BY ts, event_id, seen NULLS FIRST) AS n FROM finite),
filled AS (
    SELECT *, coalesce(last_value(seen IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY n),
                       last_value(seen IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY n DESC))
              AS value
    FROM numbered)
SELECT event_id, user_id, ts, value, lag(value, 1) OVER w AS value_lag_1,
       lag(value, 3) OVER w AS value_lag_3, lag(value, 7) OVER w AS value_lag_7,
       {_moving_average_sql("value", 3)} AS value_ma_3, {_moving_average_sql("value", 7)} AS value_ma_7,
       (isodow(ts) - 1)::INTEGER AS day_of_week, month(ts)::INTEGER AS month
FROM filled WINDOW w AS (PARTITION BY user_id ORDER BY n)
QUALIFY value_lag_7 IS NOT NULL"""
