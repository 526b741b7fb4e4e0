"""Audit findings, supporting evidence and coverage gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.numbers import as_amount, as_count, sum_money
from rollcall.operators.groups import union_by_name, union_with_label, top_per_group
from rollcall.operators.joins import lookup_join
from rollcall.plans.audit.months import (
    breach_totals,
    monthly_excess_over_register,
    with_registered_capacity,
)
from rollcall.plans.cleaning import (
    clean_operators,
    current_claims,
    typed_claims,
    with_operator_id,
)
from rollcall.plans.profiling.integrity import compute_quality_checks
from rollcall.plans.program import IS_CAPACITY_FINDING, PERSISTENT_MONTHS
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.storage.scratch import materialize
from rollcall.storage.warehouse import Warehouse

# Maps each check in the summary to its (severity, finding name, recommendation).
_SUMMARY = {
    "persistent": (
        "CONFIRMED",
        "persistent_breach",
        "Open a formal audit of each operator and review its payments.",
    ),
    "incidental": (
        "QUESTION",
        "incidental_breach",
        "Ask the operator to explain those months before concluding.",
    ),
    "unassessable": (
        "BLOCKED",
        "capacity_unknown",
        "Get the capacity from the licensing register, then audit again.",
    ),
    "orphan_facilities": (
        "INTEGRITY",
        "orphan_facility",
        "Find out which licence each facility runs under.",
    ),
    "duplicate_claim_groups": (
        "INTEGRITY",
        "duplicate_claim",
        "Check whether the month was paid more than once.",
    ),
    "unlisted_enrolling_facilities": (
        "INTEGRITY",
        "orphan_enrollment",
        "Have the source correct the facility ids.",
    ),
    "facilities_without_claims": (
        "UNDER-CLAIMING",
        "no_claims",
        "Contact the facility: it may be owed subsidy.",
    ),
}


def unassessable_operators(operators: DataFrame) -> DataFrame:
    """Return the raw operators with a missing or unparseable capacity, and the reason.

    Capacity comparisons never flag these operators.
    """
    return operators.filter(as_count("licensed_capacity").isNull()).selectExpr(
        "operator_id",
        "trim(operator_name) AS operator_name",
        "license_status",
        "if(licensed_capacity IS NULL, 'missing', 'unreadable') AS reason",
    )


def find_persistent_breachers(
    landing: Landing, min_months: int, tolerance_pct: int = 0
) -> DataFrame:
    """Return the cleaned operators over registered capacity in at least ``min_months`` months, with breach totals."""
    months = monthly_excess_over_register(landing).filter(
        f"100 * excess > {tolerance_pct:d}L * licensed_capacity"
    )
    persistent_breachers = breach_totals(months).filter(
        f"months_in_breach >= {min_months:d}"
    )
    return persistent_breachers.join(clean_operators(landing.operators), "operator_id")


def _with_capacity_findings(operators: DataFrame, inspections: DataFrame) -> DataFrame:
    counts = (
        inspections.filter(IS_CAPACITY_FINDING)
        .groupBy("operator_id")
        .agg(F.expr("count(*) AS capacity_findings"))
    )
    return operators.join(counts, "operator_id", "left").fillna(
        {"capacity_findings": 0}
    )


def _count_unattributed_claims(landing: Landing) -> DataFrame:
    per_facility = with_registered_capacity(
        landing.claims.groupBy("facility_id").count(), landing, "left", even=True
    )
    return per_facility.selectExpr(
        "sum(count) AS claim_rows",
        "sum(count) FILTER (WHERE operator_id IS NULL) AS claim_rows_without_operator",
    ).fillna(0)


@job
def capacity_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_months: int = PERSISTENT_MONTHS,
    whole_dollars: bool = False,
) -> DataFrame:
    """Find operators that persistently claim more children than licensed, and estimate the value of the excess.

    ``evidence`` rates the independent corroboration: STRONG if two or more inspections found the capacity
    exceeded, GOOD if one did. Writes ``capacity_findings`` and two tables of coverage gaps:
    ``operators_not_assessed`` and ``audit_coverage``, which counts the claims with no matching operator.
    ``whole_dollars`` rounds each claim to the nearest dollar, to reconcile with whole-dollar accounts.
    """
    landing = Landing(spark, data_dir)
    if whole_dollars:
        rounded_amount = as_amount("claim_amount", decimals=0).cast("string")
        landing = landing.with_tables(
            raw_subsidy_claims=landing.claims.withColumn("claim_amount", rounded_amount)
        )
    breachers = find_persistent_breachers(landing, min_months)
    findings = _with_capacity_findings(breachers, landing.inspections).selectExpr(
        "operator_id",
        "operator_name",
        "licensed_capacity AS capacity",
        "months_in_breach",
        "total_excess_children",
        "est_excess_value AS est_excess_claim_value",
        "capacity_findings",
        "CASE capacity_findings WHEN 0 THEN 'NONE' WHEN 1 THEN 'GOOD' ELSE 'STRONG' END AS evidence",
        f"{min_months:d} AS min_months",
    )
    published = Warehouse(spark, out_dir).publish(
        capacity_findings=findings,
        operators_not_assessed=unassessable_operators(landing.operators),
        audit_coverage=_count_unattributed_claims(landing),
    )
    return published.drop("min_months")


@job
def persistent_breach_list(
    spark: SparkSession,
    data_dir: str,
    min_months: int = PERSISTENT_MONTHS,
    tolerance_pct: int = 0,
    statuses: tuple[str, ...] = (),
    current_rows_only: bool = False,
) -> DataFrame:
    """List the persistent breachers under configurable breach criteria, most breach months first.

    A month counts if it is more than ``tolerance_pct`` percent over capacity. ``statuses`` filters the
    claims by status, and ``current_rows_only`` deduplicates re-ingested claims.
    """
    landing = Landing(spark, data_dir)
    claims = current_claims(landing.claims) if current_rows_only else landing.claims
    if statuses:
        claims = claims.filter(F.col("claim_status").isin(*statuses))
    return (
        find_persistent_breachers(
            landing.with_tables(raw_subsidy_claims=claims), min_months, tolerance_pct
        )
        .select(
            "operator_id", "operator_name", "months_in_breach", "total_excess_children"
        )
        .orderBy(
            F.desc("months_in_breach"), F.desc("total_excess_children"), "operator_id"
        )
    )


@job
def audit_findings_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_months: int = PERSISTENT_MONTHS,
) -> DataFrame:
    """Summarise persistent breaches, incidental breaches, unassessable operators and data quality issues.

    Writes ``audit_findings_summary``, including the threshold between persistent and incidental breaches.
    """
    landing = Landing(spark, data_dir)
    breach_counts = breach_totals(monthly_excess_over_register(landing)).selectExpr(
        f"count_if(months_in_breach >= {min_months:d}) AS persistent",
        f"count_if(months_in_breach < {min_months:d}) AS incidental",
    )
    unassessable_count = unassessable_operators(landing.operators).selectExpr(
        "count(*) AS unassessable"
    )
    audit_counts = (
        df.unpivot([], df.columns, "check_name", "row_count")
        for df in (breach_counts, unassessable_count)
    )
    when_clauses = " ".join(
        f"WHEN '{check}' THEN array{labels}" for check, labels in _SUMMARY.items()
    )
    summary = (
        union_by_name([*audit_counts, compute_quality_checks(landing, _SUMMARY)])
        .withColumn("texts", F.expr(f"CASE check_name {when_clauses} END"))
        .selectExpr(
            "texts[0] AS severity",
            "texts[1] AS finding",
            "row_count AS affected",
            "texts[2] AS recommendation",
            f"{min_months:d} AS min_months",
        )
    )
    return (
        Warehouse(spark, out_dir)
        .publish(audit_findings_summary=summary)
        .drop("min_months")
    )


@job
def not_assessable_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the operators whose capacity is unknown, with their claim totals and capacity finding counts."""
    landing = Landing(spark, data_dir)
    unassessable = unassessable_operators(landing.operators)
    facilities = landing.facilities.select("facility_id", "operator_id")
    unassessable_facilities = lookup_join(
        facilities, unassessable.select("operator_id"), "operator_id", "left_semi"
    )
    claims = typed_claims(landing.claims).select(
        "facility_id", "claimed_children", "claim_amount"
    )
    claim_totals = (
        with_operator_id(claims, unassessable_facilities)
        .groupBy("operator_id")
        .agg(
            F.expr("count(*) AS claim_rows"),
            F.expr("sum(claimed_children) AS children_claimed"),
            sum_money("claim_amount").alias("amount_claimed"),
        )
    )
    operators_with_totals = unassessable.join(
        claim_totals, "operator_id", "left"
    ).fillna({"claim_rows": 0})
    return _with_capacity_findings(operators_with_totals, landing.inspections)


@job
def top_excess_operators(
    spark: SparkSession, data_dir: str, places: int = 30
) -> DataFrame:
    """Return the top ``places`` operators per region by total children above capacity, for investigation."""
    landing = Landing(spark, data_dir)
    operators = clean_operators(landing.operators, landing.region_aliases)
    breachers = breach_totals(monthly_excess_over_register(landing)).join(
        operators, "operator_id"
    )
    ranked = top_per_group(
        breachers,
        ["region"],
        [F.desc("total_excess_children"), "operator_id"],
        places,
        "place",
    )
    return ranked.select(
        "operator_id",
        "region",
        "place",
        "operator_name",
        "months_in_breach",
        "total_excess_children",
    )


@job
def inspection_corroboration(
    spark: SparkSession, data_dir: str, min_months: int = PERSISTENT_MONTHS
) -> DataFrame:
    """Return the inspections of persistent breachers and unassessable operators, as independent evidence.

    When an operator's capacity is unknown, an inspection finding is the only possible evidence of a breach.
    """
    landing = Landing(spark, data_dir)
    operators_by_status = {
        "CONFIRMED": find_persistent_breachers(landing, min_months),
        "BLOCKED": unassessable_operators(landing.operators),
    }
    flagged = union_with_label("standing", operators_by_status).select(
        "operator_id", "operator_name", "standing"
    )
    return lookup_join(landing.inspections, flagged, "operator_id").selectExpr(
        "inspection_id",
        "operator_id",
        "operator_name",
        "standing",
        "inspection_date",
        "result",
        "finding_summary",
        "follow_up_required",
        f"{IS_CAPACITY_FINDING} AS corroborates",
    )


@job
def finding_lineage(
    spark: SparkSession, data_dir: str, min_months: int = PERSISTENT_MONTHS
) -> DataFrame:
    """Trace each breach month of a persistent breacher back to the source files that make up its total."""
    landing = Landing(spark, data_dir)
    join_keys = ["operator_id", "claim_month"]
    breaches = monthly_excess_over_register(landing).filter("excess > 0")
    monthly_totals = materialize(
        breaches.selectExpr(*join_keys, "children_claimed AS month_total")
    )
    persistent_breachers = (
        monthly_totals.groupBy("operator_id").count().filter(f"count >= {min_months:d}")
    )
    breacher_facilities = lookup_join(
        landing.facilities, persistent_breachers, "operator_id", "left_semi"
    )
    per_file = (
        typed_claims(with_operator_id(landing.claims, breacher_facilities))
        .groupBy(*join_keys, F.expr("_source_file AS source_file"))
        .agg(
            F.expr("count(*) AS claim_rows"),
            F.expr("sum(claimed_children) AS children_claimed"),
            F.expr("max(_loaded_at) AS last_loaded_at"),
        )
    )
    return lookup_join(materialize(per_file), monthly_totals, join_keys, null_safe=True)
