"""Check corpus queries against their DuckDB SQL equivalents, where defined, on sample and edge-case texts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support.tables import assert_same_rows, run_duckdb_query
from yearwise.llm import queries, queries_sql

SQL_QUERY_NAMES = [
    name for name in vars(queries_sql) if name.isupper() and not name.startswith("_")
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory, sample_dir, sample_documents):
    tables_dir = tmp_path_factory.mktemp("corpus")
    edge_case_docs = [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    pq.write_table(
        pa.Table.from_pylist([*sample_documents, *edge_case_docs]),
        tables_dir / "documents.parquet",
    )
    (tables_dir / "benchmark.parquet").symlink_to(f"{sample_dir}/benchmark.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES, ids=str.lower)
def test_query_matches_duckdb_sql(spark, tables, name):
    assert_same_rows(
        getattr(queries, name.lower())(spark, tables),
        run_duckdb_query(tables, getattr(queries_sql, name)),
    )
