import os
from pathlib import Path

import pytest

from snapdock.session import build_session
from snapdock.sinks.warehouse import Warehouse
from snapdock.sources import datasource
from tests import odd_tables
from tests.recorder import ResponseRecorder
from tests.stub_service import StubService


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR on which jobs are checked",
    )
    parser.addoption(
        "--seed",
        type=int,
        default=1,
        help="the seed from which the odd tables are made up",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # A half-hour offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.default.parallelism": "4",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def odd_dir(request, tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"),
        odd_tables.generate_tables(request.config.getoption("--seed")),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), {name: [] for name in odd_tables.SCHEMAS}
    )


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def recorder(tmp_path):
    return ResponseRecorder(tmp_path / "log")


@pytest.fixture
def service(tmp_path):
    (tmp_path / "service").mkdir()
    return StubService(tmp_path / "service")


@pytest.fixture
def connected(spark, service):
    """Point the Spark session's data source at the stub service and yield the service."""
    datasource.register(spark, service.session)
    yield service
    datasource.register(spark)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for one test."""
    originals = {}

    def set_conf(name, value):
        originals.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in originals.items():
        spark.conf.set(name, value)
