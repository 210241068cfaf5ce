import pytest

from tests.support.tables import read_parquet_rows


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return read_parquet_rows(sample_dir, "documents")
