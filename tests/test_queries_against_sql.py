"""Test each query against its DuckDB reference SQL, where one exists."""

import importlib

import pytest

from tests.support.tables import assert_same_rows, run_duckdb_query
from yearwise.queries.catalog import get_query_registry


def sql_query_params():
    for name, query in get_query_registry().items():
        statement = getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
        if statement:
            yield pytest.param(statement, id=name, marks=pytest.mark.query(run=query))


@pytest.mark.parametrize("statement", list(sql_query_params()))
def test_query_matches_reference_sql(result, data_dir, statement):
    assert_same_rows(result, run_duckdb_query(data_dir, statement))
