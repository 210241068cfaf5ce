"""Table-level data quality checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lit,
    struct,
    when,
    zip_with,
)

from yearwise.functions.text import quoted
from yearwise.operators.cleaning import all_not_null
from yearwise.operators.joins import salted_join


def rule_violations(
    df: DataFrame, row_id: str, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per input row and violated rule; ``violation_conditions`` is keyed by violation name."""
    violations = array_compact(
        array(
            *[when(condition, name) for name, condition in violation_conditions.items()]
        )
    )
    return df.select(row_id, explode(violations).alias("violation"))


def duplicate_keys(df: DataFrame, row_id: str, keys: Sequence[str]) -> DataFrame:
    """Find rows that duplicate the non-null key of a row with a lower id, reported as ``first_row_id``."""
    keyed_df = df.select(row_id, *keys).where(all_not_null(keys))
    duplicate_keys_df = (
        keyed_df.groupBy(*keys)
        .agg(F.min(row_id).alias("first_row_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates_df = salted_join(keyed_df, duplicate_keys_df, keys, row_id).where(
        col(row_id) > col("first_row_id")
    )
    return duplicates_df.select(
        row_id, lit("duplicate_key").alias("violation"), "first_row_id"
    )


def orphan_keys(
    df: DataFrame, parent_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return each non-null key missing from ``parent_df``, with ``row_count`` and any extra aggregates."""
    grouped = df.where(col(key).isNotNull()).groupBy(key)
    return grouped.agg(F.count("*").alias("row_count"), *aggregates).join(
        parent_df, key, "left_anti"
    )


def missing_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count nulls per group and column, and report each group's sum under the column name ``total``."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in columns)
    counts_df = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), expr(f"array({count_exprs})").alias("_observed")
    )

    def build_entry(name: Column, non_null_count: Column, cell_count: Column) -> Column:
        missing_count = (cell_count - non_null_count).alias("missing_count")
        return struct(
            name.alias("column_name"), missing_count, cell_count.alias("cell_count")
        )

    row_count = col("_rows")
    per_column = zip_with(
        lit(list(columns)),
        "_observed",
        lambda name, count: build_entry(name, count, row_count),
    )
    total_non_null = aggregate(
        "_observed", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    total = build_entry(lit("total"), total_non_null, row_count * len(columns))
    return counts_df.select(*keys, inline(concat(per_column, array(total))))


def period_coverage(df: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Summarize missing and duplicate integer periods between each series' first and last period.

    Lags and moving averages are row-based, so they correspond to periods only in a ``regular`` series.
    """
    period_counts_df = df.groupBy(
        *keys, col(period).cast("bigint").alias("_period")
    ).count()
    gap_size = (
        col("_period")
        - lag("_period").over(Window.partitionBy(*keys).orderBy("_period"))
        - 1
    )
    return (
        period_counts_df.withColumn("_skipped", coalesce(gap_size, lit(0)))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.min("_period").alias(f"first_{period}"),
            F.max("_period").alias(f"last_{period}"),
            F.sum("_skipped").alias("skipped"),
            F.max("_skipped").alias("longest_skip"),
            count_if(col("count") > 1).alias("repeated"),
        )
        .withColumn("regular", expr("skipped = 0 AND repeated = 0"))
    )
