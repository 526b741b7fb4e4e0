"""Jobs that modify a stored copy of the claims, then read or restore earlier versions with time travel."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import timestamp_ntz_lit
from rollcall.functions.numbers import sum_money
from rollcall.operators.groups import union_with_label
from rollcall.operators.mutations import delete_where, multiset_diff, update_where
from rollcall.plans.cleaning import typed_claims
from rollcall.plans.versions.layout import store_claims_by_month
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import CLAIMS
from rollcall.storage.columns import create_empty_df
from rollcall.storage.warehouse import Snapshot, Warehouse

_APPENDED_THROUGH = "claims_appended_through"


@job
def claims_delete_restore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    condition: str = "claim_month LIKE '2025-0%'",
) -> DataFrame:
    """Simulate recovery from an accidental delete: delete claims, read the previous version, and restore it.

    Returns monthly totals for each of the three snapshots for comparison.
    """
    warehouse = Warehouse(spark, out_dir)
    loaded_version = store_claims_by_month(
        warehouse, Landing(spark, data_dir).claims
    ).version
    with warehouse.transaction(f"DELETE FROM {CLAIMS.table} WHERE {condition}") as tx:
        delete_where(tx, CLAIMS.table, condition)
    snapshots = {
        "after_delete": warehouse.snapshot(),
        "before_delete": warehouse.snapshot(loaded_version),
        "restored": warehouse.restore(CLAIMS.table, loaded_version),
    }
    claims_df = union_with_label(
        "state",
        {name: snapshot.read(CLAIMS.table) for name, snapshot in snapshots.items()},
    )
    return (
        typed_claims(claims_df)
        .groupBy("state", "claim_month")
        .agg(
            F.expr("count(*) AS claim_rows"),
            F.expr("count(DISTINCT claim_id) AS distinct_claims"),
            sum_money("claim_amount").alias("total_amount"),
        )
    )


def diff_claims(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the claim rows whose counts differ between two versions, skipping months whose files are unchanged."""
    old_table = before.tables[CLAIMS.table]
    new_table = after.tables[CLAIMS.table]
    months = old_table.with_folders(
        set(old_table.folders) ^ set(new_table.folders)
    ).partitions
    return multiset_diff(
        before.read(CLAIMS.table, months),
        after.read(CLAIMS.table, months),
        CLAIMS.columns,
    )


@job
def claims_update_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    approve: str = "claim_status = 'Pending' AND claim_month < '2025-07'",
    delete: str = "claim_status = 'Rejected'",
) -> DataFrame:
    """Approve some claims and delete others in separate commits, and return the row-level diff."""
    warehouse = Warehouse(spark, out_dir)
    before = store_claims_by_month(warehouse, Landing(spark, data_dir).claims)
    with warehouse.transaction(
        f"UPDATE {CLAIMS.table} SET claim_status = 'Approved' WHERE {approve}"
    ) as tx:
        update_where(tx, CLAIMS.table, approve, {"claim_status": F.lit("Approved")})
    with warehouse.transaction(f"DELETE FROM {CLAIMS.table} WHERE {delete}") as tx:
        delete_where(tx, CLAIMS.table, delete)
    return diff_claims(before, warehouse.snapshot())


def append_by_quarter(warehouse: Warehouse, claims_df: DataFrame) -> None:
    """Incrementally append new claims in one commit per load quarter, timestamped with its latest load time."""

    def filter_loaded_after(cutoff: datetime | str | None) -> DataFrame:
        return (
            claims_df
            if cutoff is None
            else claims_df.filter(F.col("_loaded_at") > timestamp_ntz_lit(cutoff))
        )

    watermark = warehouse.snapshot().marks.get(_APPENDED_THROUGH)
    quarters_df = (
        filter_loaded_after(watermark)
        .groupBy(F.year("_loaded_at"), F.quarter("_loaded_at"))
        .agg(F.max("_loaded_at"))
    )
    for year, quarter, max_ts in sorted(quarters_df.collect()):
        with warehouse.transaction(
            f"APPEND claims landed in {year}-Q{quarter}", at=max_ts
        ) as tx:
            tx.append(
                CLAIMS.table,
                filter_loaded_after(watermark).filter(
                    F.col("_loaded_at") <= timestamp_ntz_lit(max_ts)
                ),
            )
            tx.marks[_APPENDED_THROUGH] = watermark = str(max_ts)


@job
def claims_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timestamp: datetime = datetime(2025, 8, 15),
    offset_seconds: int = 60,
    before_version: int = 2,
) -> DataFrame:
    """Read the claims as of a timestamp, at an offset before the last commit, before a given version, and now.

    The table is loaded in one commit per quarter. Returns monthly totals for each read; a read from
    before the first commit returns no rows.
    """
    warehouse = Warehouse(spark, out_dir)
    append_by_quarter(warehouse, Landing(spark, data_dir).claims)
    current = warehouse.snapshot()
    last_committed_at = current.committed_at or datetime.max
    snapshots = {
        "timestamp": warehouse.as_of(timestamp),
        "offset": warehouse.as_of(
            last_committed_at - timedelta(seconds=offset_seconds)
        ),
        "before_statement": warehouse.snapshot(
            before_version - 1 if before_version <= current.version else 0
        ),
        "current": current,
    }

    def read_claims(snapshot: Snapshot) -> DataFrame:
        df = (
            snapshot.read(CLAIMS.table)
            if CLAIMS.table in snapshot.tables
            else create_empty_df(spark, CLAIMS.schema)
        )
        return df.withColumn("version", F.lit(snapshot.version))

    return (
        typed_claims(
            union_with_label(
                "read_point",
                {name: read_claims(snapshot) for name, snapshot in snapshots.items()},
            )
        )
        .groupBy("read_point", "claim_month", "version")
        .agg(
            F.expr("count(*) AS claim_rows"),
            F.expr("sum(claimed_children) AS children_claimed"),
        )
    )
