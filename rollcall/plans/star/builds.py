"""Jobs that build the star schema in ``out_dir``. Each validates its tables before committing them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.groups import union_with_label
from rollcall.operators.joins import lookup_join
from rollcall.parallel import run_concurrently
from rollcall.plans.cleaning import clean_operators
from rollcall.plans.star.dimensions import (
    build_dim_date_rows,
    resolve_facility_operators,
    merge_facility_changes,
    merge_facility_register,
    count_month_values,
    verify_dimensions,
    fill_month_gaps,
    write_dim_facility,
    write_dim_operator,
    write_dimensions,
)
from rollcall.plans.star.facts import write_enrollment_fact
from rollcall.plans.star.model import (
    facts_in_step,
    open_star,
    update_dim_operator,
    update_entity_dimensions,
    write_star,
)
from rollcall.plans.star.tables import (
    DIM_AGE_BAND,
    DIM_DATE,
    DIM_FACILITY,
    DIM_OPERATOR,
    DIM_REGION,
    FACT_CLAIMS,
    FACT_ENROLLMENT,
)
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.storage.warehouse import Snapshot, Warehouse


@job
def dim_date(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fill_gaps: bool = False,
) -> DataFrame:
    """Build the monthly date dimension from claim months, and write unparseable values to ``invalid_months``.

    ``fill_gaps`` adds intervening months that have no claims, so that charts show them as empty.
    """
    month_counts = count_month_values(Landing(spark, data_dir).claims, "claim_month")
    invalid_months = month_counts.filter("date_key IS NULL").selectExpr(
        "claim_month", "count AS claim_rows"
    )
    dates = build_dim_date_rows(
        fill_month_gaps(month_counts) if fill_gaps else month_counts
    )
    return Warehouse(spark, out_dir).publish(
        dim_date=dates, invalid_months=invalid_months
    )


@job
def dim_operator_initial(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the initial version of every cleaned operator into the SCD Type 2 dimension, with a surrogate key."""
    landing = Landing(spark, data_dir)
    with Warehouse(spark, out_dir).transaction(f"BUILD {DIM_OPERATOR}") as tx:
        write_dim_operator(
            tx, clean_operators(landing.operators, landing.region_aliases)
        )
    return tx.read(DIM_OPERATOR)


@job
def dim_operator_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge licence changes into the operator dimension, keeping prior terms and their effective dates (SCD Type 2).

    The dimension is first loaded if missing, or otherwise synced with the current register. Changes
    for unknown operators are written to ``license_changes_set_aside``.
    """
    warehouse = Warehouse(spark, out_dir)
    if not warehouse.has(DIM_OPERATOR):
        dim_operator_initial(spark, data_dir, warehouse.folder.path)
    with warehouse.transaction(
        f"MERGE license_changes INTO {DIM_OPERATOR}"
    ) as tx, facts_in_step(tx):
        update_dim_operator(tx, Landing(spark, data_dir))
    return tx.read(DIM_OPERATOR)


@job
def dim_facility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the facility dimension, orphans included, with cleaned names and cities and a surrogate key."""
    with Warehouse(spark, out_dir).transaction(f"BUILD {DIM_FACILITY}") as tx:
        write_dim_facility(tx, Landing(spark, data_dir).facilities)
    return tx.read(DIM_FACILITY).drop("change_id", "action")


@job
def dim_facility_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert facility changes (SCD Type 1), preserving the surrogate keys that fact tables reference.

    The dimension is first built if missing, or otherwise synced with the current register.
    """
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    if is_initial_load := not warehouse.has(DIM_FACILITY):
        dim_facility(spark, data_dir, warehouse.folder.path)
    with warehouse.transaction(
        f"MERGE facility_changes INTO {DIM_FACILITY}"
    ) as tx, facts_in_step(tx):
        if not is_initial_load:
            merge_facility_register(tx, landing.facilities)
        merge_facility_changes(tx, landing.facility_changes)
    return tx.read(DIM_FACILITY).drop("change_id")


@job
def dimension_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and validate the date, operator and facility dimensions, and count their rows and business keys.

    This is a full rebuild with new keys, so any fact tables in ``out_dir`` are dropped and must be rebuilt.
    """
    with Warehouse(spark, out_dir).transaction("BUILD dimensions") as tx:
        write_dimensions(tx, Landing(spark, data_dir))
        verify_dimensions(tx)
    current_row_filters = {
        DIM_DATE: "true",
        DIM_OPERATOR: "is_current",
        DIM_FACILITY: "true",
    }
    counts = {
        name: tx.read(name).selectExpr(
            "count(*) AS row_count", f"count_if({condition}) AS business_keys"
        )
        for name, condition in current_row_filters.items()
    }
    return union_with_label("dimension", counts)


def _join_dimensions(
    snapshot: Snapshot, fact_table: str, *operator_columns: str
) -> DataFrame:
    """Join a fact table to its dimensions on surrogate keys, adding facility_id and ``operator_columns``."""
    fact_df = snapshot.read(fact_table)
    with_facility = lookup_join(
        fact_df,
        snapshot.read(DIM_FACILITY).select("facility_key", "facility_id"),
        "facility_key",
        "left",
    )
    operator_versions = snapshot.read(DIM_OPERATOR).selectExpr(
        "operator_key", *operator_columns
    )
    return lookup_join(
        with_facility, operator_versions, "operator_key", "left", skew_from=fact_df
    )


def count_resolved_keys(snapshot: Snapshot) -> DataFrame:
    """Return a single row counting the claims fact rows that resolved each dimension key."""
    facility_counts = (
        snapshot.read(FACT_CLAIMS)
        .groupBy("facility_key")
        .agg(
            F.expr("count(*) AS total"),
            F.expr("count(operator_key) AS has_operator"),
            F.expr("count(date_key) AS has_date"),
            F.expr("count_if(is_duplicate_grain) AS duplicates"),
        )
    )
    return (
        facility_counts.join(
            resolve_facility_operators(snapshot), "facility_key", "left"
        )
        .selectExpr(
            "sum(total) AS total",
            "sum(has_operator) AS has_operator",
            "sum(total) FILTER (WHERE facility_key IS NOT NULL) AS has_facility",
            "sum(has_date) AS has_date",
            "sum(has_date - has_operator) FILTER (WHERE operator_id IS NOT NULL) AS outside_history",
            "sum(duplicates) AS duplicate_grain_rows",
        )
        .fillna(0)
    )


@job
def fact_claims_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the claims fact with typed measures, surrogate keys, the effective operator version and a duplicate flag.

    Existing dimensions keep their keys and are synced with the registers; missing ones are built. Writes the
    null count of each key to ``unresolved_keys``. Returns the fact table joined to its dimension attributes.
    """
    null_count_exprs = (
        f"count_if({key}_key IS NULL) AS lacks_{key}"
        for key in ("operator", "facility", "date")
    )
    with Warehouse(spark, out_dir).transaction(f"BUILD {FACT_CLAIMS}") as tx:
        write_star(tx, Landing(spark, data_dir))
        tx.replace(
            "unresolved_keys",
            tx.read(FACT_CLAIMS).selectExpr("count(*) AS total", *null_count_exprs),
        )
    return _join_dimensions(
        tx,
        FACT_CLAIMS,
        "operator_id",
        "valid_from",
        "licensed_capacity AS capacity_in_force",
    )


@job
def fact_key_resolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the star schema, counting the claims that resolved each key and those that predate licence history.

    The star schema is first built if missing. Fails on duplicate dimension keys or overlapping versions.
    """
    warehouse = Warehouse(spark, out_dir)
    if warehouse.has(FACT_CLAIMS):
        verify_dimensions(warehouse.snapshot())
    return count_resolved_keys(
        open_star(spark, data_dir, warehouse.folder.path).snapshot()
    )


@job
def fact_enrollment_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the enrollment fact on the conformed dimensions plus age band and region.

    Existing dimensions keep their keys, so that both fact tables share them, and missing dimensions are
    built. Returns the fact table with its surrogate keys replaced by dimension attributes.
    """
    landing = Landing(spark, data_dir)
    with Warehouse(spark, out_dir).transaction(f"BUILD {FACT_ENROLLMENT}") as tx:
        update_entity_dimensions(tx, landing)
        run_concurrently(
            spark,
            partial(verify_dimensions, tx),
            partial(write_enrollment_fact, tx, landing.enrollment),
        )
    enriched_df = _join_dimensions(tx, FACT_ENROLLMENT, "operator_id", "valid_from")
    return (
        lookup_join(
            enriched_df,
            tx.read(DIM_REGION),
            "region_key",
            "left",
            skew_from=tx.read(FACT_ENROLLMENT),
        )
        .join(F.broadcast(tx.read(DIM_AGE_BAND)), "age_band_key", "left")
        .select(
            "enrollment_id",
            "date_key",
            "facility_id",
            "age_band",
            "operator_id",
            "valid_from",
            "region",
            "enrolled_count",
            "subsidized_count",
            "is_impossible",
            "is_duplicate_grain",
        )
    )
