"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from pointmill.session import build_session
from tests import books


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "pointmill tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable auto-broadcast joins and partition coalescing to mimic plans for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def sample_books():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_book(sample_books):
    return str(sample_books / "sf0.001")


@pytest.fixture(scope="session")
def sample_book(sample_books):
    return str(sample_books / "sf0.01")


@pytest.fixture(scope="session")
def large_book(sample_books):
    return str(sample_books / "sf0.1")


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory):
    return books.write_book(
        tmp_path_factory.mktemp("awkward"), **books.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory):
    return books.write_book(tmp_path_factory.mktemp("empty"))
