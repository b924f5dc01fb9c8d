from __future__ import annotations

import os

import pytest

from hourcast.session import build_session
from tests import awkward_tables
from tests.support import use_non_utc_time_zone, with_tiny_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset of mostly edge-case rows and return its directory."""
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    awkward_tables.write(output_dir)
    return output_dir


@pytest.fixture
def as_if_huge(spark):
    with with_tiny_limits(spark):
        yield


@pytest.fixture
def foreign_time_zone(spark):
    with use_non_utc_time_zone(spark):
        yield
