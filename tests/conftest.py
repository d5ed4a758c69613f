import os
from pathlib import Path

import pytest

from martwright.session import build_session
from martwright.storage.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, settings, write_source

_TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.default.parallelism": "2",
    "spark.sql.shuffle.partitions": "3",
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # On tiny datasets, whole-stage code generation costs far more than it saves.
    "spark.sql.codegen.wholeStage": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    catalog_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    session = build_session(
        "martwright-tests", cores=6, **_TEST_SETTINGS, **catalog_conf
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small dataset with nulls, duplicates, malformed values and hot keys, and return its path."""
    return write_source(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def as_if_huge(spark):
    """Force small inputs through the code paths meant for large, skewed tables."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def warehouse(spark, output) -> Warehouse:
    return Warehouse(spark, output)
