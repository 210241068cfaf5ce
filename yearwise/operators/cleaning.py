"""Cleaning a table's column names and values before it is analysed or stored."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, when

from yearwise.functions.numbers import parse_number
from yearwise.functions.text import BYTE_ORDER_MARK, quoted, trimmed


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip whitespace and a byte-order mark from the column names."""
    return df.toDF(*[name.removeprefix(BYTE_ORDER_MARK).strip() for name in df.columns])


def trim_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from the given string columns."""
    return df.withColumns({name: trimmed(quoted(name)) for name in columns})


def clean_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Normalize missing numbers to null: parse strings, and replace NaN and infinities with null."""
    dtypes, cleaned = dict(df.dtypes), {}
    for name in columns:
        quoted_name = quoted(name)
        if dtypes[name] == "string":
            cleaned[name] = parse_number(quoted_name)
        elif dtypes[name] in ("double", "float"):
            cleaned[name] = expr(
                f"IF(abs({quoted_name}) < double('inf'), {quoted_name}, NULL)"
            )
    return df.withColumns(cleaned) if cleaned else df


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "TRUE"
    )


def first_missing_reason(columns: Iterable[str]) -> Column:
    """Return ``missing_<column>`` for the first null column, or null if all are present."""
    return coalesce(*[when(isnull(name), f"missing_{name}") for name in columns])
