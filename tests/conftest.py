"""Fixtures for all tests. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from tests.support import collect_formatted_rows, write_tables
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tillhouse tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def run_on(spark, tmp_path):
    """Run a job on the given tables and return its rows, with dates, timestamps and decimals formatted as strings."""
    return lambda job, **tables: collect_formatted_rows(
        job(spark, write_tables(tmp_path / "source", **tables))
    )
