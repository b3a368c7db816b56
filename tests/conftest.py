"""Session-scoped Spark and table fixtures shared by the test suite."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from shelfcast.session import build_session
from shelfcast.sources.tables import RetailTables
from tests.helpers import TEST_SESSION_SETTINGS, make_reference_sql_runner
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start Spark outside the repository so workers cannot import the package, as on a cluster."""
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session(TEST_SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the folder containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(test_data, tmp_path_factory) -> str:
    """Return a folder containing the smallest sample tables, with edge-case rows added to each."""
    folder = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(test_data / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def tables(spark, data_dir) -> RetailTables:
    return RetailTables(spark, data_dir)


@pytest.fixture(scope="session")
def expected(data_dir):
    """Return a function that runs a named reference SQL query against ``data_dir``."""
    return make_reference_sql_runner(data_dir)
