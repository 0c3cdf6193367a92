"""Shared fixtures for the Spark session and the external and generated test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import generated
from tests.builders import write_export
from vacancymill.operators.ordered import MIN_SLICE_ROWS
from vacancymill.session import build_session
from vacancymill.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_test_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def supplied() -> str:
    """Return the path to the external dataset at a scale factor large enough for training."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def supplied_large() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with nulls, duplicates, ties, unusual text and hot keys."""
    return write_export(
        tmp_path_factory.mktemp("awkward"), generated.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def vacant(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which all tables except the rule tables are empty."""
    return write_export(
        tmp_path_factory.mktemp("vacant"), generated.generate_empty_tables()
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum slice size so that small test groups are split like hot keys."""
    spark.conf.set(MIN_SLICE_ROWS, "4")
    yield
    spark.conf.unset(MIN_SLICE_ROWS)


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that both sides shuffle, as they would at scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
