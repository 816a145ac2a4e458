import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starload.session import RECOMMENDED_SETTINGS, temporary_settings
from starload.sources.scratch import scratch_scope
from tests.building import LARGE_DATA_SETTINGS

pytest.register_assert_rewrite("tests.comparing")


def pytest_addoption(parser):
    parser.addoption(
        "--snapshot", default="sf0.01", help="the folder in TEST_DATA_DIR to run on"
    )


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that allows two attempts per task.

    The session time zone observes daylight saving time; results must not depend on it.
    """
    settings = {
        **RECOMMENDED_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(request) -> str:
    """Return the path of the snapshot directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the snapshots", pytrace=False
        )
    name = request.config.getoption("--snapshot", "sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(autouse=True)
def own_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def run_ahead(request, spark):
    """Run ``check(session, **params)`` concurrently for all selected cases of a parametrized test.

    Running small jobs sequentially leaves most cores idle. The runner returns a dict mapping each
    tuple of parameter values to its future.
    """

    def run_in_new_session(check, params):
        with scratch_scope():
            return check(spark.newSession(), **params)

    def run(test, check):
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test
        ]
        with ThreadPoolExecutor(max_workers=6) as pool:
            return {
                tuple(case.values()): pool.submit(run_in_new_session, check, case)
                for case in cases
            }

    return run
