"""Shared fixtures for the Spark session and test datasets."""

import uuid

import pytest

from pulseloom.session import build_session
from pulseloom.settings import Settings
from tests import odd_tables
from tests.support import DataFolder, get_test_data_dir, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="built,sf0.01",
        help="folders of TEST_DATA_DIR to check the queries on; 'built' is made by the tests",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("data").split(",")
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset so that time-zone-dependent queries fail."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data(request, spark, tmp_path_factory):
    if request.param == "built":
        data_dir = write_tables(
            tmp_path_factory.mktemp("built"), **odd_tables.build_tables()
        )
        return DataFolder(spark, data_dir, supplied=False)
    return DataFolder(spark, get_test_data_dir(request.param), supplied=True)


@pytest.fixture
def settings(tmp_path):
    """Return ingest settings that use empty locations and allow logs to start after offset 0."""
    table = f"test_{uuid.uuid4().hex}.features"
    output = f"{tmp_path}/job output"
    return Settings(
        source=f"{tmp_path}/log", output=output, table=table, lost_offsets="record"
    )
