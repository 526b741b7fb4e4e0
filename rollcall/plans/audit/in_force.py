"""Point-in-time audits that evaluate each month against the licence terms effective on its first day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date_key, month_index, month_label
from rollcall.functions.numbers import sum_money
from rollcall.plans.audit.months import breach_totals, monthly_excess_over_history
from rollcall.plans.cleaning import (
    clean_operators,
    typed_enrollment,
    with_operator_id,
    filter_within_history,
)
from rollcall.plans.licenses import (
    license_history,
    build_operator_versions,
    join_effective_terms,
)
from rollcall.plans.program import IS_APPROVED, LICENSE_TERMS, PERSISTENT_MONTHS
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.storage.scratch import materialize
from rollcall.storage.warehouse import Warehouse


@job
def capacity_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective capacity and the children claimed for every operator-month with claims."""
    return monthly_excess_over_history(Landing(spark, data_dir)).select(
        "operator_id",
        "claim_month",
        "capacity_in_force",
        "valid_from",
        "children_claimed",
    )


@job
def breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive months over capacity, to distinguish sustained breaches from isolated ones."""
    # Gaps and islands: the month index minus the row number is constant within a streak.
    streak_id = month_index() - F.expr(
        "row_number() OVER (PARTITION BY operator_id ORDER BY date_key)"
    )
    return (
        monthly_excess_over_history(Landing(spark, data_dir))
        .filter("excess > 0")
        .withColumn("streak", streak_id)
        .groupBy("operator_id", "streak")
        .agg(
            month_label("min(date_key)").alias("first_month"),
            month_label("max(date_key)").alias("last_month"),
            F.expr("int(count(*)) AS months"),
            F.expr("sum(excess) AS excess_children"),
        )
        .drop("streak")
    )


@job
def audit_across_versions(
    spark: SparkSession, data_dir: str, min_months: int = PERSISTENT_MONTHS
) -> DataFrame:
    """Count breach months across all of an operator's historical capacities.

    ``missed_per_capacity`` flags operators that stay below the threshold when each capacity is counted
    separately, such as an operator with two breach months under each of two licences.
    """
    return (
        breach_totals(
            monthly_excess_over_history(Landing(spark, data_dir)), "capacity_in_force"
        )
        .groupBy("operator_id")
        .agg(
            F.expr("sum(months_in_breach) AS months_in_breach"),
            F.expr("count(*) AS capacities_breached"),
            F.expr("sum(total_excess_children) AS total_excess_children"),
            F.expr(f"max(months_in_breach) < {min_months:d} AS missed_per_capacity"),
        )
        .filter(f"months_in_breach >= {min_months:d}")
    )


@job
def overwrite_misjudged_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months that would be false positives or false negatives if audited against current capacity only."""
    landing = Landing(spark, data_dir)
    latest_capacity = F.expr(
        "max_by(licensed_capacity, valid_from) OVER (PARTITION BY operator_id)"
    )
    versions = license_history(landing).withColumn("current_capacity", latest_capacity)
    return (
        monthly_excess_over_history(
            landing, versions=versions.filter("licensed_capacity <> current_capacity")
        )
        .filter("(excess > 0) <> (children_claimed > current_capacity)")
        .selectExpr(
            "operator_id",
            "claim_month",
            "children_claimed",
            "capacity_in_force",
            "current_capacity",
            "if(excess > 0, 'missed', 'wrongly_accused') AS misjudgment",
        )
    )


@job
def claims_by_license_status(
    spark: SparkSession,
    data_dir: str,
    statuses: tuple[str, ...] = ("Expired", "Probation"),
) -> DataFrame:
    """Find subsidies approved for months in which the operator's licence was expired or on probation."""
    return (
        monthly_excess_over_history(Landing(spark, data_dir), counted=IS_APPROVED)
        .filter(F.col("license_status").isin(*statuses))
        .groupBy("operator_id", "license_status")
        .agg(
            F.expr("count(*) AS months"),
            month_label("min(date_key)").alias("first_month"),
            month_label("max(date_key)").alias("last_month"),
            F.expr("sum(claim_rows) AS claim_rows"),
            sum_money("amount_claimed").alias("approved_amount"),
        )
    )


@job
def breach_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend of operators over capacity in each region, for the breach dashboard."""
    landing = Landing(spark, data_dir)
    operators = clean_operators(landing.operators, landing.region_aliases)
    versions = build_operator_versions(
        operators.select("operator_id", "region", *LICENSE_TERMS),
        landing.license_changes,
    )
    prev_month_window = "OVER (PARTITION BY region ORDER BY month_index RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return (
        monthly_excess_over_history(landing, versions=versions)
        .groupBy("region", "claim_month", month_index().alias("month_index"))
        .agg(
            F.expr("count(*) AS operators_claiming"),
            F.expr("count(excess) AS operators_assessed"),
            F.expr("count_if(excess > 0) AS operators_in_breach"),
            F.expr("sum(if(excess > 0, excess, 0)) AS excess_children"),
        )
        .withColumn(
            "breach_change",
            F.expr(
                f"operators_in_breach - sum(operators_in_breach) {prev_month_window}"
            ),
        )
        .drop("month_index")
    )


@job
def enrollment_over_capacity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the operator-months in which enrollment exceeded the effective licensed capacity.

    Writes them to ``enrollment_over_capacity``, and months with unknown capacity to ``enrollment_not_assessed``.
    """
    landing = Landing(spark, data_dir)
    per_facility = (
        filter_within_history(typed_enrollment(landing.enrollment), "enrollment_month")
        .groupBy("facility_id", "enrollment_month")
        .agg(F.expr("sum(enrolled_count) AS children"))
    )
    per_operator = (
        with_operator_id(per_facility, landing.facilities, even=True)
        .groupBy("operator_id", "enrollment_month")
        .agg(
            F.expr("sum(children) AS children_enrolled"),
            F.expr("count(*) AS facilities"),
        )
        .withColumn("date_key", as_date_key("enrollment_month"))
    )
    flagged_months = materialize(
        join_effective_terms(per_operator, license_history(landing))
        .filter("children_enrolled > capacity_in_force OR capacity_in_force IS NULL")
        .select(
            "operator_id",
            "enrollment_month",
            "capacity_in_force",
            "children_enrolled",
            F.expr("children_enrolled - capacity_in_force AS excess_children"),
            "facilities",
        )
    )
    return Warehouse(spark, out_dir).publish(
        enrollment_over_capacity=flagged_months.filter("capacity_in_force IS NOT NULL"),
        enrollment_not_assessed=flagged_months.filter("capacity_in_force IS NULL").drop(
            "excess_children"
        ),
    )
