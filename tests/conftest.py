"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from scripflow.session import CHECKPOINT_DIR_KEY, ROWS_PER_TASK_KEY, build_session
from scripflow.sources.schemas import SCHEMAS
from tests.feeds import FileFeed
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import read_input_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a DST time zone. Results must not depend on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> str:
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def market(spark, test_data, tmp_path_factory) -> str:
    """Create a data directory with about 120 companies plus the edge-case rows."""
    source_dir = f"{test_data}/sf0.01"
    tables = {
        name: [*read_input_rows(source_dir, name), *EDGE_CASE_ROWS.get(name, [])]
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("market"), **tables)


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory, market) -> str:
    """Create a data directory in which only `key_rules` is populated."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), key_rules=read_input_rows(market, "key_rules")
    )


@pytest.fixture
def feed(spark, market, tmp_path) -> Callable[[str], FileFeed]:
    """Return a factory that creates a `FileFeed` for a market table."""
    return partial(FileFeed, spark, market, tmp_path)


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    """Treat groups of more than 20 rows as large to exercise the hot-key plans."""
    spark.conf.set(ROWS_PER_TASK_KEY, "20")
    yield
    spark.conf.unset(ROWS_PER_TASK_KEY)


@pytest.fixture(params=["small groups", "large groups"])
def either_plan(request) -> None:
    """Parametrize a test over the small-group and large-group execution plans."""
    if request.param == "large groups":
        request.getfixturevalue("small_tasks")
