"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.runtime import build_session
from tallyhouse.store.warehouse import Warehouse
from tests.compare import LARGE_DATA_CONF
from tests.feeds import FeedBuilder
from tests.messy_feeds import generate_messy_feeds


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A Spark session in a time zone with daylight saving, to expose time-zone-dependent behaviour."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing sample data at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small landing zone with many ties, duplicates, malformed payloads and orphan records."""
    return generate_messy_feeds(tmp_path_factory.mktemp("messy"), seed=7).write()


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A landing zone in which every feed is empty."""
    return FeedBuilder(tmp_path_factory.mktemp("empty")).write()


@pytest.fixture
def feeds(tmp_path: Path) -> FeedBuilder:
    """An empty feed builder for the test to populate."""
    return FeedBuilder(tmp_path / "landing")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark: SparkSession) -> Iterator:
    """A function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings) -> None:
    """Make Spark plan queries as it would for large datasets."""
    settings(LARGE_DATA_CONF)


@pytest.fixture
def small_loads(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat every load as a small increment to a large table, and compact after every second load."""
    monkeypatch.setattr("tallyhouse.store.warehouse.SMALL_LOAD_RATIO", 0)
    monkeypatch.setattr("tallyhouse.store.warehouse.MOST_LOADS", 2)


@pytest.fixture(params=["as_they_are", "small_loads"])
def either_load_size(request: pytest.FixtureRequest) -> None:
    """Run the test once with the default load thresholds and once with `small_loads`."""
    if request.param == "small_loads":
        request.getfixturevalue("small_loads")
