"""Shared Spark session and sample data fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from rollcall.session import clone_session


@pytest.fixture(scope="session")
def session(spark) -> SparkSession:
    """Return a session that mimics a cluster: no automatic broadcast joins and multiple partitions per shuffle."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.leafNodeDefaultParallelism": 3,
    }
    return clone_session(spark, spark_conf)


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
