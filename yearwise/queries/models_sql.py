"""DuckDB SQL equivalents of the ``models`` queries that do not require model fitting."""

from yearwise.models.experiment import FEATURES
from yearwise.queries.common_sql import MODEL_TABLE_CTE, format_each

_STANDARDIZE_TEMPLATE = """
({0} - avg({0}) FILTER (WHERE split = 'train') OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (WHERE split = 'train') OVER (), 0), 1) AS z_{0}"""

STANDARD_SCALE = f"""
WITH {MODEL_TABLE_CTE} SELECT row_id, split, {format_each(_STANDARDIZE_TEMPLATE, FEATURES)} FROM model_table"""
