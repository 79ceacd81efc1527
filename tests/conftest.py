import os
from functools import cache

import pytest

from spinweave.operators.joins import MAX_GROUP_ROWS_SETTING
from spinweave.session import get_spark_session
from spinweave.sources.scratch import MAX_LOCAL_ROWS_SETTING
from tests.odd_tables import write_edge_case_tables
from tests.support import SqlReference, to_pandas

# Query planning and compilation dominate the runtime on small test tables.
FAST_PLANNING_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_spark_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            **FAST_PLANNING_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folder(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def expected(folder):
    return SqlReference(folder)


@pytest.fixture(scope="session")
def result(spark, folder):
    """Return a job runner that caches results per session and defaults to the test tables."""
    return cache(lambda job, input_folder=folder: to_pandas(job(spark, input_folder)))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_expected(odd_folder):
    return SqlReference(odd_folder)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tight_limits(configure):
    """Lower the row limits so small inputs exercise the code paths for large groups and results."""
    configure({MAX_GROUP_ROWS_SETTING: 20, MAX_LOCAL_ROWS_SETTING: 4})
