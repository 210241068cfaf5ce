"""DuckDB SQL equivalents of the ``profiles`` queries."""

from yearwise.queries.common_sql import PANEL_CTE, TREND_CTE, format_each
from yearwise.schema import CSV_HEADERS, MEASURES

_PLOTTED_MEASURES = ("gdp", "population", "final_consumption_expenditure")


def _unpivot_sql(source: str, measures: tuple[str, ...]) -> str:
    template = f"SELECT *, '{{0}}' AS measure, {{0}}::DOUBLE AS v FROM {source}"
    return format_each(template, measures, " UNION ALL ")


def _correlation_sql(x: str, y: str) -> str:
    non_null_filter = f"FILTER (WHERE {x} + {y} IS NOT NULL)"
    return f"""CASE WHEN count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1
                    THEN corr({x}, {y}) END"""


_STATISTICS = """
count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value,
quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
max(v) AS max_value"""

EXPLORE_SERIES = f"""
WITH {TREND_CTE},
unfilled AS (
    SELECT country_name, measure, min(year) AS first_year, max(year) AS last_year,
           count(*) - count(v) AS missing_count
    FROM ({_unpivot_sql("panel", (*_PLOTTED_MEASURES, "per_capita_gni"))}) GROUP BY ALL),
filled AS (
    SELECT country_name, measure, {_STATISTICS}, {_correlation_sql("v", "gdp")} AS gdp_correlation
    FROM ({_unpivot_sql("trend", (*_PLOTTED_MEASURES, "per_capita_gni"))}) GROUP BY ALL)
SELECT * FROM unfilled JOIN filled USING (country_name, measure)"""

_NULL_FLAGS = format_each(
    "SELECT country_name, '{0}' AS name, {0} IS NULL AS missing FROM tidy",
    CSV_HEADERS,
    " UNION ALL ",
)

MISSING_COUNTS = f"""
WITH {PANEL_CTE}
SELECT country_name, coalesce(name, 'total') AS column_name,
       count(*) FILTER (WHERE missing) AS missing_count, count(*) AS cell_count
FROM ({_NULL_FLAGS}) GROUP BY country_name, ROLLUP (name)"""

SERIES_COVERAGE = f"""
WITH {PANEL_CTE}
SELECT country_name, count(*) AS row_count,
       min(year)::BIGINT AS first_year, max(year)::BIGINT AS last_year,
       last_year - first_year + 1 - count(DISTINCT year) AS skipped,
       greatest(max(step) - 1, 0)::BIGINT AS longest_skip,
       count(DISTINCT year) FILTER (WHERE step = 0) AS repeated,
       coalesce(bool_and(step = 1), TRUE) AS regular
FROM (SELECT *, year - lag(year) OVER (PARTITION BY country_name ORDER BY year) AS step FROM panel)
GROUP BY country_name"""

DESCRIBE_MEASURES = f"""
WITH {PANEL_CTE} SELECT measure, {_STATISTICS} FROM ({_unpivot_sql("tidy", MEASURES)}) GROUP BY measure"""

CORRELATION_MATRIX = f"""
WITH {PANEL_CTE}, cells AS ({_unpivot_sql("panel", (*_PLOTTED_MEASURES, "exports"))})
SELECT a.country_name, a.measure AS measure_a, b.measure AS measure_b,
       count(a.v + b.v) AS pair_count, {_correlation_sql("a.v", "b.v")} AS correlation
FROM cells a JOIN cells b USING (row_id) GROUP BY ALL"""

GDP_CORRELATES = f"""
WITH {PANEL_CTE}
SELECT *, row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, measure)::INTEGER AS rank
FROM (SELECT measure, count(v + gdp) AS pair_count, {_correlation_sql("v", "gdp")} AS correlation
      FROM ({_unpivot_sql("tidy", MEASURES)}) WHERE measure <> 'gdp' GROUP BY measure)"""

_DISTRIBUTION_CTE = f"""{PANEL_CTE},
observed AS (SELECT country_name, measure, v FROM ({_unpivot_sql("panel", _PLOTTED_MEASURES)}) WHERE v IS NOT NULL),
shapes AS (
    SELECT *, max_value - min_value AS extent,
           CASE WHEN extent = 0 THEN 1 ELSE ceil(greatest(
               log2(value_count) + 1,
               least(2 * sqrt(value_count), extent * cbrt(value_count) / nullif(2 * (q3 - q1), 0))))
           END::INTEGER AS k
    FROM (SELECT country_name, measure, {_STATISTICS} FROM observed GROUP BY ALL))"""

HISTOGRAM_BINS = f"""
WITH {_DISTRIBUTION_CTE},
bins AS (
    SELECT country_name, measure, bin::INTEGER AS bin, bin = k - 1 AS closed,
           CASE WHEN extent = 0 THEN min_value - 0.5 ELSE min_value + bin * (extent / k) END
               AS lower_edge,
           CASE WHEN extent = 0 THEN max_value + 0.5 WHEN closed THEN max_value
                ELSE min_value + (bin + 1) * (extent / k) END AS upper_edge
    FROM (SELECT *, unnest(range(k)) AS bin FROM shapes))
SELECT country_name, measure, bin, lower_edge, upper_edge,
       count(*) FILTER (WHERE v >= lower_edge AND (closed OR v < upper_edge)) AS value_count
FROM bins JOIN observed USING (country_name, measure) GROUP BY ALL"""

DENSITY_CURVE = f"""
WITH {_DISTRIBUTION_CTE},
grid AS (
    SELECT *, min_value + point * extent / 199 AS x, stddev * pow(value_count, -0.2) AS h
    FROM (SELECT *, unnest(range(200))::INTEGER AS point FROM shapes WHERE extent > 0))
SELECT country_name, measure, point, x,
       avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
       density * any_value(value_count * extent / k) AS scaled_count
FROM grid JOIN observed USING (country_name, measure) GROUP BY country_name, measure, point, x"""

LAG_REGRESSION = f"""
WITH {TREND_CTE},
pairs AS (SELECT country_name, gdp_lag_1 AS x, CASE WHEN x IS NOT NULL THEN gdp END AS y FROM trend)
SELECT country_name, count(x) AS pair_count,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       pow({_correlation_sql("x", "y")}, 2) AS r2
FROM pairs GROUP BY country_name"""
