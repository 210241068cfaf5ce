"""Relational store constraints, validated on whole tables instead of row by row at write time."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, length, lit

from yearwise.functions.text import trimmed
from yearwise.operators.quality import duplicate_keys, orphan_keys, rule_violations
from yearwise.schema import (
    FACT_KEY,
    MAX_CURRENCY_LENGTH,
    MAX_NAME_LENGTH,
    REQUIRED_COLUMNS,
)


def find_constraint_violations(panel: DataFrame) -> DataFrame:
    """Return one row per release row and violated not-null, length or uniqueness constraint."""
    violation_conditions = {
        f"missing_{name}": isnull(name) for name in REQUIRED_COLUMNS
    } | {
        "name_too_long": length(trimmed("country_name")) > MAX_NAME_LENGTH,
        "currency_too_long": length(trimmed("currency")) > MAX_CURRENCY_LENGTH,
    }
    return rule_violations(panel, "row_id", violation_conditions).unionByName(
        duplicate_keys(panel, "row_id", FACT_KEY), allowMissingColumns=True
    )


def find_foreign_key_violations(
    tables: Mapping[str, DataFrame], countries: DataFrame
) -> DataFrame:
    """Return each table's country ids that are missing from ``countries``, with their year ranges."""
    year_bounds = F.min("year").alias("first_year"), F.max("year").alias("last_year")
    table_violations = [
        orphan_keys(df, countries, "country_id", *year_bounds).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    ]
    return functools.reduce(DataFrame.unionByName, table_violations)
