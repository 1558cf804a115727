"""Shared Spark session and loan book fixtures."""

import os

import pytest

from loanlens.session import build_session
from tests.books import write_edge_case_book
from tests.support import Runs


def get_book_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_book() -> str:
    """Return the path to a loan book with a few hundred loans."""
    return get_book_path("sf0.001")


@pytest.fixture(scope="session")
def regular_book() -> str:
    """Return the path to a loan book with a few thousand loans."""
    return get_book_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_book(regular_book, tmp_path_factory) -> str:
    """Copy the regular book with skewed keys, extra nulls, edge cases and multi-file tables."""
    return write_edge_case_book(regular_book, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["regular_book", "awkward_book"])
def book(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def runs(spark, book, tmp_path_factory) -> Runs:
    return Runs(spark, book, tmp_path_factory.mktemp("runs"))
