"""Shared fixtures for the local Spark session and test input directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rollcall.session import build_session, clone_session
from rollcall.storage.warehouse import Warehouse
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import write_tables

# Thousands of small queries generate more code than fits in the JVM's default code cache.
_JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session that retries failed tasks, as a cluster would."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so that joins shuffle as they would at scale."""
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(params=["spark", "shuffling"])
def either_join(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def warehouse(spark, out_dir) -> Warehouse:
    return Warehouse(spark, out_dir)
