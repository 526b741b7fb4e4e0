"""Scratch storage that is shared by all executors and survives executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import get_shuffle_partitions
from rollcall.storage.files import Folder, estimate_size_bytes

_MIN_FILE_BYTES = 2 * 2**20

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    """Return the scratch root under the checkpoint directory.

    If none is configured, fall back to the warehouse directory, unless that is a node-local path on a cluster.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:") and sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    return f"{root.rstrip('/')}/rollcall"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing else uses, under the folder named by ``spark.checkpoint.dir``."""
    return f"{_scope.get() or _shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Run the block with a dedicated scratch directory that is deleted on exit.

    DataFrames materialized in the scope must be consumed within it. Data written outside any scope is not cleaned up.
    """
    with Folder(spark, _shared_root(spark)).temporary_subfolder() as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def _write_and_read_back(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back in ``spark``, which defaults to its own session.

    The result is computed once, survives executor loss and has a known size, which lets
    downstream joins decide whether to broadcast it.
    """
    spark = spark or rows.sparkSession
    return _write_and_read_back(rows, spark, new_scratch_path(spark, "step"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate data."""
    result_path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        return _write_and_read_back(compute(), spark, result_path)


def materialize_compactly(rows: DataFrame, like: DataFrame) -> DataFrame:
    """Materialize the output of a loop iteration, estimating its size from the stored table ``like``.

    Iterative computations usually shrink their data. Once each task would write a tiny file that the next
    iteration has to list and open, the output is repartitioned into fewer files.
    """
    num_files = estimate_size_bytes(like) // _MIN_FILE_BYTES + 1
    return materialize(
        rows.repartition(num_files)
        if num_files < get_shuffle_partitions(rows.sparkSession)
        else rows
    )
