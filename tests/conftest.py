"""Shared fixtures: a single Spark session for all tests, and the sample tables under ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest

from marketmill.session import get_session
from marketmill.sources.warehouse import scratch_warehouse
from tests.rows import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone where DST skipped midnight in the sample years, to check that results are time zone independent.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = get_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def warehouse(spark):
    with scratch_warehouse(spark) as empty_warehouse:
        yield empty_warehouse
