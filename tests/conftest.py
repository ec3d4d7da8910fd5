"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from demandloom.session import session_builder
from tests import odd_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Mexico_City",
    }
    session = (
        session_builder("tests").master("local[4]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(small: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a copy of the small dataset with added nulls, duplicates, edge-case names and one skewed series."""
    return odd_tables.write_edge_case_tables(small, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(small: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data folder in which every table is empty."""
    return odd_tables.write_empty_tables(small, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
