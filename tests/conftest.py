"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from pigeonhole.session import build_session
from tests import odd_tables

ATTEMPTS_PER_TASK = 2
STANDARD_TABLES = ["sf0.001", "odd", "empty"]


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="run the whole-job tests on this folder instead: a name below TEST_DATA_DIR, a path, 'odd' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("tables") or STANDARD_TABLES,
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use an unusual UTC offset to catch jobs that assume the session time zone is UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session(f"local[4,{ATTEMPTS_PER_TASK}]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_dir():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.SCHEMAS, [])
    )


@pytest.fixture
def data_dir(request):
    """Return the directory of the parametrized dataset: generated, handwritten edge-case or empty tables."""
    if request.param in ("odd", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return str(request.getfixturevalue("generated_dir") / request.param)
