"""Spark configuration for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def few_shuffle_tasks(configure):
    configure("spark.sql.shuffle.partitions", "3")
