"""Storage layout of the landing tables: monthly partitioning and zero-copy clones."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date_key, month_to_key
from rollcall.operators.groups import union_by_name, union_with_label
from rollcall.parallel import run_concurrently
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import CLAIMS, FEEDS
from rollcall.storage.files import file_count
from rollcall.storage.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)


def store_claims_by_month(warehouse: Warehouse, claims_df: DataFrame) -> Snapshot:
    """Write the raw claims partitioned by month, with one extra partition for all invalid month values."""
    with warehouse.transaction(f"LOAD {CLAIMS.table}") as tx:
        tx.replace(
            CLAIMS.table,
            claims_df.withColumn("date_key", as_date_key("claim_month")),
            "date_key",
        )
    return tx


@job
def clustered_month_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str = "2025-07",
) -> DataFrame:
    """Partition the claims by month and read a single month using partition pruning.

    Logs how many of the table's files the read scans.
    """
    snapshot = store_claims_by_month(
        Warehouse(spark, out_dir), Landing(spark, data_dir).claims
    )
    partition_df = snapshot.read(CLAIMS.table, [month_to_key(month)])
    files_read = file_count(partition_df)
    total_files = file_count(snapshot.read(CLAIMS.table))
    log.info(
        "the claims of %s are read from %d of %d stored files",
        month,
        files_read,
        total_files,
    )
    return partition_df.filter(F.col("claim_month") == month).selectExpr(
        *CLAIMS.columns, "_source_file AS source_file", "_loaded_at AS loaded_at"
    )


@job
def clone_isolation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clone_dir: str | None = None,
) -> DataFrame:
    """Create a zero-copy clone of the landing tables, truncate its claims, and compare row counts with production.

    Production is stored in ``out_dir``. Its row counts show that it is isolated from changes to the clone.
    """
    landing = Landing(spark, data_dir)
    production = Warehouse(spark, out_dir)
    with production.transaction("LOAD landing tables") as tx:
        run_concurrently(
            spark,
            *(
                partial(tx.replace, feed.table, landing.table(feed.table))
                for feed in FEEDS
            ),
        )
    clone = production.clone(clone_dir)
    with clone.transaction(f"DELETE FROM {CLAIMS.table}") as tx:
        tx.truncate(CLAIMS.table)

    snapshots = {"clone_rows": clone.snapshot(), "prod_rows": production.snapshot()}
    counts = {
        feed.table: union_by_name(
            snapshot.read(feed.table).selectExpr(f"count(*) AS {column}")
            for column, snapshot in snapshots.items()
        )
        for feed in FEEDS
    }
    return (
        union_with_label("table_name", counts)
        .groupBy("table_name")
        .agg(*(F.sum(column).alias(column) for column in snapshots))
    )
