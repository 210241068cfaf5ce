import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.awkward import write_edge_case_tables
from yearwise.operators.segments import SEGMENT_ROWS_SETTING
from yearwise.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "yearwise-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cut_at(spark):
    """Sets the length above which series are cut, for one test."""
    yield lambda rows: spark.conf.set(SEGMENT_ROWS_SETTING, str(rows))
    spark.conf.unset(SEGMENT_ROWS_SETTING)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(folder, bundles=f"{sample_dir}/model_bundles.parquet")
    return folder


@pytest.fixture(params=["sample_dir", "awkward_dir"], ids=["sample", "awkward"])
def data_dir(request):
    """The sample tables, and small awkward ones."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Starts the queries of the module's selected tests, a few at a time, since each leaves cores idle."""
    sessions = {"sample_dir": spark, "awkward_dir": spark.newSession()}
    sessions["awkward_dir"].conf.set(SEGMENT_ROWS_SETTING, "12")

    def run(query, session, folder):
        return query(session, folder).toArrow()

    with ThreadPoolExecutor(3) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        running = {}
        for test in request.session.items:
            if test.module is request.module:
                query = test.get_closest_marker("query").kwargs["run"]
                tables = test.callspec.params["data_dir"]
                pool = (
                    stream_pool if query.__name__.startswith("stream") else batch_pool
                )
                running[test] = pool.submit(
                    run, query, sessions[tables], request.getfixturevalue(tables)
                )
        yield running
        for unfinished in running.values():
            unfinished.cancel()


@pytest.fixture
def result(request, running_queries, data_dir):
    """What the test's ``query`` returns for ``data_dir``; awkward series are cut every 12 rows."""
    return running_queries[request.node].result()
