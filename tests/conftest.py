import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from stockcurves import build_session
from stockcurves.plans import all_queries
from tests.fleets import Fleet, make_edge_case_fleet

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session whose time zone has a DST transition during the test weeks."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Zurich",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} -XX:+UseParallelGC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dirs() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_dirs) -> str:
    return str(sample_dirs / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(sample_dirs) -> str:
    return str(sample_dirs / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return make_edge_case_fleet(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return Fleet().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a function that looks up a result by query name and data directory fixture name.

    A query on tiny tables leaves most cores idle, so the queries for a module's selected tests
    run concurrently.
    """

    def run_query(query_name: str, data_dir: str):
        return all_queries()[query_name](spark, data_dir).toArrow()

    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in request.session.items
        if test.module is request.module and "result_of" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (query_name, dir_fixture): pool.submit(
                run_query, query_name, request.getfixturevalue(dir_fixture)
            )
            for query_name, dir_fixture in selected_cases
        }
        yield lambda query_name, dir_fixture: futures[query_name, dir_fixture].result()
        pool.shutdown(cancel_futures=True)
