"""Warehouse maintenance jobs: commit history, time travel and repairs.

These jobs run against the ``out_dir`` of other jobs. Each job that modifies it commits a single version and
returns its history entry, so any of them can be rolled back with ``restore_version``.
"""

from datetime import datetime, timedelta
from itertools import chain, islice, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import timestamp_ntz_lit, utc_now
from rollcall.operators.mutations import delete_where
from rollcall.plans.ingest.loader import HISTORY
from rollcall.registry import job
from rollcall.storage.warehouse import Warehouse

_HISTORY_COLUMNS = "version int, committed_at timestamp_ntz, statement string, changed_tables array<string>"


def _get_commit_history(warehouse: Warehouse, versions: int) -> DataFrame:
    entries = []
    for after, before in islice(
        pairwise(chain(warehouse.history(), [warehouse.snapshot(0)])), versions
    ):
        table_names = sorted(before.tables | after.tables)
        changed_tables = [
            name
            for name in table_names
            if before.tables.get(name) != after.tables.get(name)
        ]
        entries.append(
            (after.version, after.committed_at, after.statement, changed_tables)
        )
    return warehouse.spark.createDataFrame(entries, _HISTORY_COLUMNS)


@job
def version_history(
    spark: SparkSession, warehouse_dir: str, versions: int = 100
) -> DataFrame:
    """List the latest versions, newest first, with their commit time, statement and changed tables."""
    return _get_commit_history(Warehouse(spark, warehouse_dir), versions)


@job
def read_table(
    spark: SparkSession,
    warehouse_dir: str,
    table: str,
    version: int | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Read a table at the latest version, at a given version, or as of a UTC timestamp."""
    if version is not None and as_of is not None:
        raise ValueError("give a version or a moment, not both")
    warehouse = Warehouse(spark, warehouse_dir)
    return (warehouse.as_of(as_of) if as_of else warehouse.snapshot(version)).read(
        table
    )


@job
def recent_load_history(
    spark: SparkSession, warehouse_dir: str, hours: float = 3
) -> DataFrame:
    """Return the load status of each file processed within the given number of hours, newest first."""
    since = utc_now() - timedelta(hours=hours)
    stats_columns = (
        "row_count",
        "row_parsed",
        "error_count",
        "first_error_message",
        "last_load_time",
    )
    return (
        Warehouse(spark, warehouse_dir)
        .read(HISTORY)
        .filter(F.col("last_load_time") >= timestamp_ntz_lit(since))
        .select("file_name", "table_name", "status", *stats_columns)
        .orderBy(F.desc("last_load_time"), "file_name")
    )


@job
def delete_rows(
    spark: SparkSession, warehouse_dir: str, table: str, condition: str
) -> DataFrame:
    """Delete the rows of a table that match a SQL condition. They remain available in earlier versions."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction(f"DELETE FROM {table} WHERE {condition}") as tx:
        delete_where(tx, table, condition)
    return _get_commit_history(warehouse, 1)


@job
def restore_table(
    spark: SparkSession, warehouse_dir: str, table: str, version: int
) -> DataFrame:
    """Restore a table to the given version."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.restore(table, version)
    return _get_commit_history(warehouse, 1)


@job
def restore_version(spark: SparkSession, warehouse_dir: str, version: int) -> DataFrame:
    """Restore all tables to the given version.

    Use this to roll back a load or a refresh: the load ledger and bookmarks are restored along with the data,
    so the same input can be reprocessed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.rewind(version)
    return _get_commit_history(warehouse, 1)


@job
def compact_table(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """Compact a table's small files, left by incremental loads or micro-batches, into fewer, larger files."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.compact(table)
    return _get_commit_history(warehouse, 1)


@job
def clone_tables(spark: SparkSession, warehouse_dir: str, clone_dir: str) -> DataFrame:
    """Create a zero-copy development clone of all tables that shares their data files."""
    return _get_commit_history(Warehouse(spark, warehouse_dir).clone(clone_dir), 1)
