"""Inspection audits: comparison with same-month claims and detection of overdue follow-ups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date, to_date_key, month_label
from rollcall.operators.joins import lookup_join
from rollcall.plans.audit.months import monthly_claims
from rollcall.plans.licenses import license_history, join_effective_terms
from rollcall.plans.program import IS_CAPACITY_FINDING
from rollcall.registry import job
from rollcall.sources.landing import Landing


def dated_inspections(inspections: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the inspections with a parseable date, adding ``day``, the month's ``date_key`` and a capacity flag."""
    parsed = inspections.withColumn("day", as_date("inspection_date")).filter(
        "day IS NOT NULL"
    )
    return parsed.select(
        "inspection_id",
        "operator_id",
        "day",
        to_date_key("day").alias("date_key"),
        F.expr(f"{IS_CAPACITY_FINDING} AS capacity_finding"),
        *extra_cols,
    )


@job
def inspection_month_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each inspection with that month's claims to check whether the two sources agree on a breach."""
    landing = Landing(spark, data_dir)
    inspections = dated_inspections(landing.inspections)
    inspected_months = inspections.select("operator_id", "date_key").distinct()
    month_context = (
        join_effective_terms(inspected_months, license_history(landing))
        .select(
            "operator_id",
            "date_key",
            month_label().alias("claim_month"),
            "capacity_in_force",
        )
        .join(
            monthly_claims(landing.claims, landing.facilities),
            ["operator_id", "claim_month"],
            "left",
        )
    )
    verdict_sql = """
        CASE WHEN children_claimed > capacity_in_force THEN if(capacity_finding, 'both', 'claims_only')
             WHEN children_claimed <= capacity_in_force THEN if(capacity_finding, 'inspection_only', 'neither')
             ELSE 'unknown' END"""
    return lookup_join(
        inspections, month_context, ["operator_id", "date_key"]
    ).selectExpr(
        "inspection_id",
        "operator_id",
        "claim_month AS month",
        "children_claimed",
        "capacity_in_force",
        "capacity_finding",
        f"{verdict_sql} AS verdict",
    )


@job
def overdue_follow_ups(
    spark: SparkSession, data_dir: str, within_days: int = 90
) -> DataFrame:
    """List the inspections whose required follow-up was late or is missing.

    The follow-up is the operator's next inspection on a later day. It is 'late' if it took more than
    ``within_days``, and 'missing' if there is none and the deadline has passed as of the latest
    inspection date in the dataset.
    """
    inspections = dated_inspections(
        Landing(spark, data_dir).inspections, "result", "follow_up_required"
    )
    next_inspections = (
        inspections.select("operator_id", "day")
        .distinct()
        .withColumn(
            "next_visit",
            F.expr("lead(day) OVER (PARTITION BY operator_id ORDER BY day)"),
        )
    )
    requiring_follow_up = inspections.filter("upper(trim(follow_up_required)) = 'Y'")
    return (
        lookup_join(requiring_follow_up, next_inspections, ["operator_id", "day"])
        .withColumn(
            "days_waited",
            F.datediff(
                F.coalesce("next_visit", inspections.agg(F.max("day")).scalar()), "day"
            ),
        )
        .filter(f"days_waited > {within_days:d}")
        .selectExpr(
            "inspection_id",
            "operator_id",
            "day AS inspection_date",
            "result",
            "capacity_finding",
            "next_visit",
            "days_waited",
            "if(next_visit IS NULL, 'missing', 'late') AS follow_up",
        )
    )
