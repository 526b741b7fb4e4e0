"""Jobs that incrementally apply new and late-arriving data to the claims fact table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import timestamp_ntz_lit, month_label
from rollcall.parallel import run_concurrently
from rollcall.plans.arrivals import (
    find_arrivals,
    filter_landed_between,
    get_claim_months,
)
from rollcall.plans.licenses import join_effective_terms
from rollcall.plans.star.facts import reload_claim_months
from rollcall.plans.star.model import (
    apply_license_changes,
    update_entity_dimensions,
    write_star,
)
from rollcall.plans.star.tables import (
    DIM_FACILITY,
    DIM_OPERATOR,
    FACT_CLAIMS,
    FACT_CLAIMS_REFRESHED,
)
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.storage.scratch import materialize
from rollcall.storage.warehouse import Snapshot, Transaction, Warehouse


def find_new_facility_months(
    claims: DataFrame, before: Snapshot, after: Snapshot
) -> set[int | None]:
    """Return the claim months of facilities added between the snapshots, whose fact rows still lack a facility key."""
    if before.tables[DIM_FACILITY] == after.tables[DIM_FACILITY]:
        return set()
    new_facilities = after.read(DIM_FACILITY).join(
        before.read(DIM_FACILITY), "facility_key", "left_anti"
    )
    return get_claim_months(claims, materialize(new_facilities.select("facility_id")))


def is_refreshable(star: Snapshot) -> bool:
    return FACT_CLAIMS in star.tables and FACT_CLAIMS_REFRESHED in star.marks


def build_refreshable_star(tx: Transaction, landing: Landing) -> None:
    """Build the star schema and record the claims bookmark for later incremental refreshes."""
    arrivals, _ = run_concurrently(
        tx.spark,
        partial(find_arrivals, landing.claims, None),
        partial(write_star, tx, landing),
    )
    tx.marks[FACT_CLAIMS_REFRESHED] = {
        "bookmark": arrivals.bookmark,
        "version": tx.version,
    }


def refresh_claims_fact(
    warehouse: Warehouse, tx: Transaction, claims: DataFrame
) -> set[int | None]:
    """Reload the stale month partitions and return their date keys."""
    last_refresh = tx.marks[FACT_CLAIMS_REFRESHED]
    arrivals = find_arrivals(claims, last_refresh["bookmark"])
    stale_months = arrivals.changed_months | find_new_facility_months(
        claims, warehouse.snapshot(last_refresh["version"]), tx
    )
    if stale_months:
        reload_claim_months(tx, claims, stale_months)
    tx.marks[FACT_CLAIMS_REFRESHED] = {
        "bookmark": arrivals.bookmark,
        "version": tx.version,
    }
    return stale_months


@job
def fact_claims_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_build_before: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Incrementally refresh the star schema with new claims, register updates and licence changes.

    Only affected months are rewritten, including those with claims for late-arriving facilities.
    If ``out_dir`` has no refreshable claims fact table, an initial load uses the claims landed before
    ``first_build_before``. Returns monthly totals, flagging the months that this run reloaded.
    """
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    is_first_run = not is_refreshable(warehouse.snapshot())
    if is_first_run:
        with warehouse.transaction("BUILD star") as tx:
            initial_claims = filter_landed_between(
                landing.claims, None, first_build_before
            )
            build_refreshable_star(
                tx, landing.with_tables(raw_subsidy_claims=initial_claims)
            )

    with warehouse.transaction("REFRESH star") as tx:
        if not is_first_run:
            update_entity_dimensions(tx, landing)
        reloaded_months = refresh_claims_fact(warehouse, tx, landing.claims)
    return (
        tx.read(FACT_CLAIMS)
        .groupBy("date_key")
        .agg(
            F.expr("count(*) AS claim_rows"),
            F.expr("count(operator_key) AS has_operator"),
            F.expr("count_if(is_duplicate_grain) AS duplicate_grain_rows"),
            F.expr("sum(claim_amount) AS total_amount"),
        )
        .withColumn(
            "reloaded",
            F.expr("coalesce(date_key, 0)").isin(
                [month or 0 for month in reloaded_months]
            ),
        )
    )


@job
def fact_late_change_rekey(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    known_before: datetime = datetime(2025, 10, 1),
) -> DataFrame:
    """Rekey facts for late-arriving licence changes and return the operator-months whose capacity or status changed.

    If ``out_dir`` has no star schema yet, an initial load uses the changes received before ``known_before``.
    """
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    before = warehouse.snapshot()
    if FACT_CLAIMS not in before.tables:
        initial_changes = landing.license_changes.filter(
            F.col("received_at") < timestamp_ntz_lit(known_before)
        )
        with warehouse.transaction("BUILD star") as before:
            write_star(before, landing.with_tables(license_changes=initial_changes))
    with warehouse.transaction(f"MERGE license_changes INTO {DIM_OPERATOR}") as after:
        apply_license_changes(after, landing.license_changes)

    new_terms = after.read(DIM_OPERATOR).selectExpr(
        "operator_key",
        "operator_id",
        "licensed_capacity AS new_capacity",
        "license_status AS new_status",
    )
    old_terms = before.read(DIM_OPERATOR).selectExpr(
        "operator_id",
        "valid_from",
        "valid_to",
        "licensed_capacity AS old_capacity",
        "license_status AS old_status",
    )
    operator_months = (
        after.read(FACT_CLAIMS)
        .groupBy("operator_key", "date_key")
        .agg(
            F.expr("count(*) AS claim_rows"),
            F.expr("sum(claimed_children) AS children_claimed"),
        )
        .join(new_terms, "operator_key")
    )
    return (
        join_effective_terms(operator_months, old_terms)
        .filter("NOT (old_capacity <=> new_capacity AND old_status <=> new_status)")
        .withColumn("claim_month", month_label())
        .selectExpr(
            "operator_id",
            "claim_month",
            "claim_rows",
            "children_claimed",
            "old_capacity",
            "new_capacity",
            "old_status",
            "new_status",
            "children_claimed > old_capacity AS was_breach",
            "children_claimed > new_capacity AS is_breach",
        )
    )
