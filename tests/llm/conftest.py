"""Data directory and Spark config fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest


@pytest.fixture(scope="session")
def corpus(test_data) -> str:
    """Return a data directory with 1,000 documents."""
    return f"{test_data}/sf0.01"


@pytest.fixture(scope="session")
def large_corpus(test_data) -> str:
    """Return a data directory with enough labelled documents to measure accuracy."""
    return f"{test_data}/sf0.1"


@pytest.fixture
def with_conf(spark) -> Iterator[Callable[[str, str | None], None]]:
    """Yield a function that sets or unsets Spark config values, restoring them after the test."""
    original_conf = {}

    def set_conf(key: str, value: str | None) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)

    yield set_conf
    for setting in list(original_conf.items()):
        set_conf(*setting)
