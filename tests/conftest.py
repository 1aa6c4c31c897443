"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tenura import Store
from tenura.session import build_session
from tenura.statements import build_statement
from tests.messy_delivery import write_messy_delivery
from tests.support import run_duckdb_query


def pytest_collection_modifyitems(items):
    """The comparisons with SQL go last, by when `both_results` has computed most of them."""
    items.sort(key=lambda item: "stated_query" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session whose time zone is far from UTC, which no result may depend on."""
    session = build_session(
        "tenura-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    """An empty store."""
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def sample_folder():
    """A delivery of about 25,000 export rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_folder():
    """A delivery of about 2,500 export rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    """A generated delivery in which faults and edge values are the rule."""
    return write_messy_delivery(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session", autouse=True)
def both_results(request, spark):
    """Spark's and DuckDB's result for each selected comparison, computed in the background.

    A test on small data leaves most cores idle.
    """

    def compute(query, folder):
        return query(spark, folder).toArrow(), run_duckdb_query(
            folder, build_statement(query.__name__)
        )

    cases = [
        (item.callspec.params["stated_query"], item.callspec.params["delivery"])
        for item in request.session.items
        if "stated_query" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(2)
    yield {
        (query, delivery): pool.submit(
            compute, query, request.getfixturevalue(delivery)
        )
        for query, delivery in cases
    }
    pool.shutdown(cancel_futures=True)
