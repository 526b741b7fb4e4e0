"""Build and update the star schema while maintaining referential integrity between facts and dimensions."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollcall.parallel import run_concurrently
from rollcall.plans.cleaning import clean_operators
from rollcall.plans.star.dimensions import (
    extend_dim_date,
    log_license_changes,
    merge_facility_register,
    merge_license_changes,
    merge_operator_register,
    verify_dimensions,
    write_entity_dimensions,
)
from rollcall.plans.star.facts import flagged_claims, rekey_fact, write_claims_fact
from rollcall.plans.star.tables import (
    DIM_FACILITY,
    DIM_OPERATOR,
    FACT_CLAIMS,
    FACT_CLAIMS_REFRESHED,
    FACTS,
)
from rollcall.sources.landing import Landing
from rollcall.storage.warehouse import Transaction, Warehouse


@contextmanager
def facts_in_step(tx: Transaction) -> Iterator[None]:
    """Rekey any existing fact tables on exit if the block changed the operator or facility dimension."""
    before = tx.frozen()
    yield
    if any(
        tx.tables.get(table) != before.tables.get(table)
        for table in (DIM_OPERATOR, DIM_FACILITY)
    ):
        run_concurrently(
            tx.spark,
            *(
                partial(rekey_fact, tx, fact, before)
                for fact in FACTS
                if fact in tx.tables
            )
        )


def apply_license_changes(tx: Transaction, changes: DataFrame) -> None:
    """Merge licence changes into the operator dimension and rekey any existing fact tables."""
    with facts_in_step(tx):
        merge_license_changes(tx, changes)


def update_dim_operator(tx: Transaction, landing: Landing) -> None:
    """Merge the landed register and its licence changes into the stored operator dimension."""
    log_license_changes(tx, landing.license_changes)
    merge_operator_register(
        tx, clean_operators(landing.operators, landing.region_aliases)
    )


def update_entity_dimensions(tx: Transaction, landing: Landing) -> None:
    """Update the operator and facility dimensions, preserving surrogate keys. Rebuild both if either is missing."""
    if not {DIM_OPERATOR, DIM_FACILITY} <= tx.tables.keys():
        write_entity_dimensions(tx, landing)
        return
    with facts_in_step(tx):
        update_facilities = partial(merge_facility_register, tx, landing.facilities)
        run_concurrently(
            tx.spark, partial(update_dim_operator, tx, landing), update_facilities
        )


def write_star(tx: Transaction, landing: Landing) -> None:
    """Update the dimensions, rebuild the claims fact table and validate the result."""
    tx.drop(FACT_CLAIMS)
    tx.marks.pop(FACT_CLAIMS_REFRESHED, None)
    flagged, *_ = run_concurrently(
        tx.spark,
        partial(flagged_claims, landing.claims),
        partial(update_entity_dimensions, tx, landing),
        partial(extend_dim_date, tx, landing.claims, "claim_month"),
    )
    run_concurrently(
        tx.spark,
        partial(write_claims_fact, tx, landing.claims, flagged),
        partial(verify_dimensions, tx),
    )


def open_star(spark: SparkSession, data_dir: str, out_dir: str | None) -> Warehouse:
    """Return the warehouse in ``out_dir``, first building the star schema from ``data_dir`` if it is missing."""
    warehouse = Warehouse(spark, out_dir)
    if not warehouse.has(FACT_CLAIMS):
        with warehouse.transaction("BUILD star") as tx:
            write_star(tx, Landing(spark, data_dir))
    return warehouse
