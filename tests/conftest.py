"""Shared fixtures for the Spark session and the test data directories."""

import os
import uuid
from pathlib import Path

import pytest

from roadtoll.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # Generated code processes so few rows in tests that full JIT optimization costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def own_database(spark):
    """Switch to a fresh database to isolate the test's catalog tables from those of other tests."""
    previous_database = spark.catalog.currentDatabase()
    test_database = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {test_database}")
    spark.catalog.setCurrentDatabase(test_database)
    yield
    spark.catalog.setCurrentDatabase(previous_database)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of test data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    if not (data_root / "odd").is_dir():
        pytest.skip("The test data has no folder of odd tables")
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))
