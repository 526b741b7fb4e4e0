"""Compare new operator register extracts with the stored records, or merge them into the star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.groups import latest_per_key
from rollcall.parallel import run_concurrently
from rollcall.plans.cleaning import clean_operators
from rollcall.plans.ingest.loads import run_load
from rollcall.plans.ingest.policies import LoadOptions, ResendPolicy
from rollcall.plans.licenses import build_operator_versions
from rollcall.plans.program import LICENSE_TERMS
from rollcall.plans.star.dimensions import (
    log_license_changes,
    merge_facility_changes,
    merge_facility_register,
    merge_operator_register,
    verify_dimensions,
)
from rollcall.plans.star.model import facts_in_step
from rollcall.plans.star.refresh import (
    build_refreshable_star,
    is_refreshable,
    refresh_claims_fact,
)
from rollcall.plans.star.tables import DIM_OPERATOR, FACT_CLAIMS
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import OPERATORS, RECORD_POSITION
from rollcall.storage.scratch import materialize
from rollcall.storage.warehouse import Transaction

_COMPARED_COLUMNS = (
    "operator_name",
    "operator_type",
    "region",
    "license_number",
    *LICENSE_TERMS,
)
_EXTRACT_LOAD_OPTIONS = LoadOptions(
    (OPERATORS,), "CONTINUE", ResendPolicy.REPLACE, require_id=True
)
# Change id for an extract's licence terms, so they take precedence over any licence change on the same day.
_END_OF_DAY_SEQUENCE = 2**63 - 1


@job
def operator_extract_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Load the staged operator extracts and return a column-level diff against the stored records.

    Each operator's latest extract row is compared with its latest licence version. Both are cleaned first,
    so padding and known misspellings are ignored. A capacity or status difference means the value changed
    without a licence change being filed. For an unregistered operator, every value is reported as new.
    """
    landing = Landing(spark, data_dir)
    extracted = Landing(
        spark,
        run_load(
            spark, stage_dir or data_dir, out_dir, _EXTRACT_LOAD_OPTIONS
        ).folder.path,
    ).operators

    def to_string_array(operators: DataFrame, alias: str) -> DataFrame:
        return operators.select(
            "operator_id",
            F.array(*(F.col(c).cast("string") for c in _COMPARED_COLUMNS)).alias(alias),
        )

    versions = build_operator_versions(
        clean_operators(landing.operators, landing.region_aliases),
        landing.license_changes,
    )
    return (
        to_string_array(
            clean_operators(extracted, landing.region_aliases), "extract_value"
        )
        .join(
            to_string_array(versions.filter("is_current"), "recorded_value"),
            "operator_id",
            "left",
        )
        .filter("NOT recorded_value <=> extract_value")
        .selectExpr("*", f"posexplode(array{_COMPARED_COLUMNS}) AS (at, column_name)")
        .selectExpr(
            "operator_id",
            "recorded_value IS NULL AS is_new_operator",
            "column_name",
            "recorded_value[at] AS recorded_value",
            "extract_value[at] AS extract_value",
        )
        .filter("NOT recorded_value <=> extract_value")
    )


def _merge_extracts(tx: Transaction, landing: Landing) -> None:
    latest_records = materialize(
        latest_per_key(tx.read(OPERATORS.table), ["operator_id"], list(RECORD_POSITION))
    )
    extracted, registered = (
        clean_operators(df, landing.region_aliases)
        for df in (latest_records, landing.operators)
    )
    initial_terms = registered.select(
        "operator_id", F.struct(*LICENSE_TERMS).alias("listed")
    )
    updates = extracted.join(initial_terms, "operator_id", "left").withColumns(
        {
            term: F.expr(f"if(listed IS NULL, {term}, listed.{term})")
            for term in LICENSE_TERMS
        }
    )
    register = registered.join(latest_records, "operator_id", "left_anti").unionByName(
        updates.drop("listed")
    )
    effective_dates = latest_records.selectExpr(
        "operator_id",
        "date(_uploaded_at) AS effective_date",
        f"{_END_OF_DAY_SEQUENCE}L AS change_id",
    )
    log_license_changes(tx, landing.license_changes)
    merge_operator_register(
        tx,
        register,
        extracted.select("operator_id", *LICENSE_TERMS).join(
            effective_dates, "operator_id"
        ),
    )


def _merge_facilities(tx: Transaction, landing: Landing) -> None:
    merge_facility_register(tx, landing.facilities)
    merge_facility_changes(tx, landing.facility_changes)


@job
def register_extract_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Merge staged operator extracts and facility changes into the star schema, building it first if needed.

    An operator's latest extract overwrites its descriptive attributes (SCD Type 1), and its licence terms apply from
    the upload date (SCD Type 2). A transferred facility's claims all move to its new operator. Surviving rows keep their
    surrogate keys, and only month partitions with rekeyed claims are rewritten. Returns each version with its claim count.
    """
    landing = Landing(spark, data_dir)
    warehouse = run_load(spark, stage_dir or data_dir, out_dir, _EXTRACT_LOAD_OPTIONS)
    if not is_refreshable(warehouse.snapshot()):
        with warehouse.transaction("BUILD star") as tx:
            build_refreshable_star(tx, landing)
    with warehouse.transaction("MERGE extracts INTO star") as tx:
        with facts_in_step(tx):
            run_concurrently(
                spark,
                partial(_merge_extracts, tx, landing),
                partial(_merge_facilities, tx, landing),
            )
        refresh_claims_fact(warehouse, tx, landing.claims)
        verify_dimensions(tx)
    claim_counts = tx.read(FACT_CLAIMS).groupBy("operator_key").count()
    output_cols = (
        "operator_id",
        "valid_from",
        "valid_to",
        "is_current",
        *LICENSE_TERMS,
        "operator_name",
        "region",
    )
    versions = tx.read(DIM_OPERATOR).join(claim_counts, "operator_key", "left")
    return versions.selectExpr(*output_cols, "coalesce(count, 0) AS claim_rows")
