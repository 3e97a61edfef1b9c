import os
from pathlib import Path

import pytest

from cellarflow.session import build_session
from cellarflow.workspace import create_local_table
from tests import odd_tables
from tests.support import NO_BROADCAST, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cellarflow-tests",
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark):
    """Build a small DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_table(spark, rows, schema)


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to simulate cluster-scale tables."""
    with settings(spark, NO_BROADCAST):
        yield
