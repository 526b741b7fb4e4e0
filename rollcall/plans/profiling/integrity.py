"""Referential integrity checks on the landing tables: orphan records, rows lost in joins and join fan-out."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date_key
from rollcall.functions.numbers import as_amount, as_count, is_numeric, ratio, sum_money
from rollcall.operators.groups import union_by_name, union_with_label
from rollcall.operators.joins import lookup_join
from rollcall.operators.profile import join_size
from rollcall.plans.cleaning import clean_operators, typed_claims, typed_enrollment
from rollcall.plans.program import ENROLLMENT_FAULTS
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import (
    CLAIMS,
    ENROLLMENT,
    FACILITIES,
    FEEDS,
    INSPECTIONS,
    OPERATORS,
)
from rollcall.storage.warehouse import Warehouse

_PARENT_FEEDS = {
    FACILITIES: OPERATORS,
    INSPECTIONS: OPERATORS,
    ENROLLMENT: FACILITIES,
    CLAIMS: FACILITIES,
}

_REPORTED_CHECKS = (
    *(feed.name for feed in FEEDS),
    "capacity_missing",
    *ENROLLMENT_FAULTS,
    "amount_not_numeric",
    "orphan_facilities",
    "orphan_enrollment",
    "duplicate_claim_groups",
    "facilities_without_claims",
)


def _compute_facility_checks(landing: Landing) -> DataFrame:
    """Return all facility-level check counts in a single row, scanning each table once."""
    enrollment_counts = (
        typed_enrollment(landing.enrollment)
        .groupBy("facility_id")
        .agg(
            F.expr("count(*) AS enrollment"),
            *(
                F.expr(f"count_if({rule}) AS {issue}")
                for issue, rule in ENROLLMENT_FAULTS.items()
            ),
        )
    )
    claim_counts = (
        landing.claims.groupBy("facility_id", "claim_month")
        .agg(
            F.expr("count(*) AS subsidy_claims"),
            F.count_if(~is_numeric("claim_amount")).alias("amount_not_numeric"),
        )
        .selectExpr(
            "* EXCEPT (claim_month)",
            "int(subsidy_claims > 1) AS duplicate_claim_groups",
        )
    )
    counts = union_by_name(
        [
            enrollment_counts,
            claim_counts,
            landing.facilities.selectExpr("facility_id", "1 AS facilities"),
        ]
    )
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in counts.columns
        if name != "facility_id"
    ]
    return (
        counts.groupBy("facility_id")
        .agg(*map(F.expr, sum_exprs))
        .selectExpr(
            *sum_exprs,
            "coalesce(sum(enrollment) FILTER (WHERE facilities = 0), 0) AS orphan_enrollment",
            "count_if(facilities = 0 AND enrollment > 0) AS unlisted_enrolling_facilities",
            "count_if(facilities > 0 AND enrollment > 0 AND subsidy_claims = 0) AS facilities_without_claims",
        )
    )


def _compute_operator_checks(landing: Landing) -> DataFrame:
    """Return all operator-level check counts in a single row."""
    operators = landing.operators.selectExpr(
        "operator_id", "true AS listed", "licensed_capacity IS NULL AS blank"
    )
    facilities = landing.facilities.selectExpr("operator_id", "true AS site")
    return (
        union_by_name([operators, facilities])
        .groupBy("operator_id")
        .agg(
            F.expr("count(listed) AS listed"),
            F.expr("count_if(blank) AS blank"),
            F.expr("count(site) AS sites"),
        )
        .selectExpr(
            "sum(listed) AS operators",
            "sum(blank) AS capacity_missing",
            "sum(sites) FILTER (WHERE listed = 0) AS orphan_facilities",
        )
        .fillna(0)
    )


def compute_quality_checks(landing: Landing, check_names: Collection[str]) -> DataFrame:
    """Compute only the data quality checks in ``check_names``, returning check_name and row_count for each."""
    inspection_counts = landing.inspections.selectExpr("count(*) AS inspections")
    return union_by_name(
        counts.unpivot([], selected_checks, "check_name", "row_count")
        for counts in (
            _compute_facility_checks(landing),
            _compute_operator_checks(landing),
            inspection_counts,
        )
        if (selected_checks := [name for name in counts.columns if name in check_names])
    )


@job
def data_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report row counts and data quality issues in the landing tables before they are used for analysis.

    Covers table sizes, missing capacities, invalid enrollment, non-numeric amounts, orphan records,
    duplicate claims and facilities without claims. Writes ``data_quality_report``.
    """
    report = compute_quality_checks(Landing(spark, data_dir), _REPORTED_CHECKS)
    return Warehouse(spark, out_dir).publish(data_quality_report=report)


@job
def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per claims and enrollment source file, to show which office to ask for corrections.

    A row is faulty if it has an unknown facility, an invalid month or an unparseable number.
    """
    landing = Landing(spark, data_dir)
    table_specs = {
        CLAIMS.table: (
            "claim_month",
            {"claimed_children": as_count, "claim_amount": as_amount},
        ),
        ENROLLMENT.table: (
            "enrollment_month",
            {"enrolled_count": as_count, "subsidized_count": as_count},
        ),
    }
    flagged_by_table = {}
    for table, (month_column, parsers) in table_specs.items():
        parse_failures = (
            F.col(name).isNotNull() & parse(name).isNull()
            for name, parse in parsers.items()
        )
        flagged_by_table[table] = landing.table(table).select(
            "facility_id",
            F.expr("_source_file AS source_file"),
            as_date_key(month_column).isNull().alias("invalid_month"),
            F.greatest(*parse_failures).alias("unreadable"),
        )
    facilities = landing.facilities.selectExpr("facility_id", "true AS listed")
    return (
        lookup_join(
            union_with_label("table_name", flagged_by_table),
            facilities,
            "facility_id",
            "left",
        )
        .groupBy("table_name", "source_file")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(listed IS NULL) AS orphan_rows"),
            F.expr("count_if(invalid_month) AS invalid_month_rows"),
            F.expr("count_if(unreadable) AS unreadable_rows"),
            F.expr(
                "count_if(listed IS NULL OR invalid_month OR unreadable) AS faulty_rows"
            ),
        )
        .withColumn(
            "faulty_pct", ratio("100 * faulty_rows", "row_count", "decimal(5,2)")
        )
    )


@job
def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose operator or facility does not exist, which an inner join would silently drop."""
    landing = Landing(spark, data_dir)
    orphans = {}
    for child, parent in _PARENT_FEEDS.items():
        child_rows = landing.table(child.table).selectExpr(
            f"{child.id_column} AS record_id",
            f"{parent.id_column} AS missing_key",
            "_source_file AS source_file",
        )
        parent_keys = landing.table(parent.table).selectExpr(
            f"{parent.id_column} AS missing_key"
        )
        orphans[child.table] = lookup_join(
            child_rows, parent_keys, "missing_key", "left_anti"
        )
    return union_with_label("child_table", orphans)


@job
def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many claim and enrollment rows are excluded from the audit, and which step drops them.

    A row is assessable if it joins to a facility whose operator exists and has a capacity.
    """
    landing = Landing(spark, data_dir)
    measures = {
        CLAIMS.table: typed_claims(landing.claims).selectExpr(
            "facility_id", "claimed_children AS children", "claim_amount AS amount"
        ),
        ENROLLMENT.table: typed_enrollment(landing.enrollment).selectExpr(
            "facility_id", "enrolled_count AS children"
        ),
    }
    facility_totals = (
        union_with_label("table_name", measures)
        .groupBy("table_name", "facility_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(children) AS children"),
            F.expr("sum(amount) AS amount"),
        )
    )
    operator_outcomes = clean_operators(landing.operators).selectExpr(
        "operator_id",
        "if(licensed_capacity IS NULL, 'no_capacity', 'assessable') AS outcome",
    )
    facility_outcomes = lookup_join(
        landing.facilities.select("facility_id", "operator_id"),
        operator_outcomes,
        "operator_id",
        "left",
    )
    return (
        facility_totals.join(
            facility_outcomes.fillna({"outcome": "no_operator"}), "facility_id", "left"
        )
        .fillna({"outcome": "no_facility"})
        .groupBy("table_name", "outcome")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(children) AS children"),
            sum_money("amount").alias("amount"),
        )
    )


@job
def join_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row counts of common joins before running them, to detect fan-out that inflates totals."""
    landing = Landing(spark, data_dir)
    facilities = landing.facilities.select("operator_id")
    join_sizes = {
        "claims_facilities": join_size(
            landing.claims.select("facility_id"),
            landing.facilities.select("facility_id"),
        ),
        "facilities_operators": join_size(
            facilities, landing.operators.select("operator_id")
        ),
        "facilities_inspections": join_size(
            facilities, landing.inspections.select("operator_id")
        ),
        "claims_enrollment": join_size(
            landing.claims.selectExpr("facility_id", "claim_month AS month"),
            landing.enrollment.selectExpr("facility_id", "enrollment_month AS month"),
        ),
    }
    return union_with_label("join_name", join_sizes)
