"""Shared fixtures for the Spark session and the test warehouses."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from emberloom.session import BROADCAST_THRESHOLD_KEY
from tests.support import get_data_dir, local_session, settings
from tests.warehouse import make_edge_case_tables, write_warehouse


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale", default="sf0.01", help="the folder in TEST_DATA_DIR to test with"
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def supplied(request: pytest.FixtureRequest) -> str:
    """Return the path of the supplied warehouse selected by ``--scale``."""
    return get_data_dir(request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small warehouse of edge-case rows and return its path."""
    return write_warehouse(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session", params=["awkward", "supplied"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and supplied warehouses."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasts so that every operator uses its non-broadcast fallback."""
    thresholds = {
        BROADCAST_THRESHOLD_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture(params=["broadcast", "no_broadcast"])
def either_way(request: pytest.FixtureRequest) -> None:
    """Run a test once with broadcasts and once without."""
    if request.param == "no_broadcast":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches so that results must be merged across batches."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
