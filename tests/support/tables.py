"""Helpers for reading tables without Spark and comparing rows regardless of order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = conn.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(table):
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def collect_column(df, column, order_by):
    return [row[column] for row in df.orderBy(order_by).collect()]


def _sort_key(row, columns):
    """Return a sort key with non-float values first, so rounding differences cannot reorder keyed rows."""
    non_float_values = [
        repr(row[name]) for name in columns if not isinstance(row[name], float)
    ]
    return non_float_values, [
        row[name] for name in columns if isinstance(row[name], float)
    ]


def assert_same_rows(actual, expected, rel=1e-9, absolute=1e-12):
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    columns = list(expected[0])
    assert set(actual[0]) == set(columns), set(actual[0]) ^ set(columns)
    sorted_rows = [
        sorted(rows, key=lambda row: _sort_key(row, columns))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        for name in columns:
            a, b = actual_row[name], expected_row[name]
            if isinstance(a, float) and isinstance(b, float):
                values_match = math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
            else:
                values_match = a == b and type(a) is type(b)
            assert (
                values_match
            ), f"{name}: {a!r} instead of {b!r}\n{actual_row}\n{expected_row}"
