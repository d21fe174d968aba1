"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import odd_tables
from tests.support import QueryResult
from venuerec.plans import discover_queries
from venuerec.runtime.session import get_session

MAX_CONCURRENT_QUERIES = 6


class DataDirs(dict):
    def __missing__(self, name: str) -> str:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data set sf0.01",
            pytrace=False,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            # The tests run thousands of tiny jobs that finish before the optimising JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return input directories by name: 'given' (sample data), 'odd' (handwritten edge cases) and 'empty'."""
    dirs = DataDirs(
        odd=odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.rows()),
        empty=odd_tables.write(tmp_path_factory.mktemp("empty"), {}),
    )
    if "TEST_DATA_DIR" in os.environ:
        dirs["given"] = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
    return dirs


@pytest.fixture(params=["given", "odd"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture
def odd_dir(data_dirs) -> str:
    return data_dirs["odd"]


@pytest.fixture(scope="module")
def running_queries(request, spark, data_dirs):
    """Start the queries for the module's selected tests concurrently, since each leaves most cores idle."""

    def run_query(name: str, input_dir: str) -> QueryResult:
        df = discover_queries()[name](spark, input_dir)
        return QueryResult(df.columns, df.collect())

    selected_queries = dict.fromkeys(
        (marker.args[0], data_dirs[test.callspec.params["data_dir"]])
        for test in request.session.items
        if test.module is request.module
        for marker in test.iter_markers("query")
        if test.callspec.params["data_dir"] in data_dirs
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {query: pool.submit(run_query, *query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries, data_dir) -> QueryResult:
    """Return the result of running the query named in the test's `query` marker on `data_dir`."""
    return running_queries[
        request.node.get_closest_marker("query").args[0], data_dir
    ].result()
