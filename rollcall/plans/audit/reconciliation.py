"""Reconciliation of claims against enrollment, to detect both under-claiming and over-claiming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import is_month_sql
from rollcall.functions.numbers import ratio, sum_money
from rollcall.operators.groups import union_by_name
from rollcall.operators.joins import lookup_join
from rollcall.plans.audit.months import with_registered_capacity
from rollcall.plans.cleaning import (
    clean_operators,
    typed_claims,
    typed_enrollment,
    with_operator_id,
)
from rollcall.plans.program import FIRST_AUDITED_MONTH, IS_APPROVED, RATE_CARD
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.storage.scratch import materialize


def claims_and_enrollment(landing: Landing) -> DataFrame:
    """Union the typed claim and enrollment rows that have a facility and a valid ``month``, tagged with ``is_claim``.

    Aggregating the union compares both sources in one shuffle and avoids join fan-out.
    ``card_amount`` is an enrollment row's subsidy according to the rate card.
    """
    rate_clauses = " ".join(
        f"WHEN '{band}' THEN {rate}L" for band, rate in RATE_CARD.items()
    )
    claims = typed_claims(landing.claims).selectExpr(
        "facility_id",
        "claim_month AS month",
        "true AS is_claim",
        "claimed_children",
        "claim_amount",
    )
    enrollment = typed_enrollment(landing.enrollment).selectExpr(
        "facility_id",
        "enrollment_month AS month",
        "false AS is_claim",
        "age_band",
        "enrolled_count",
        "subsidized_count",
        f"subsidized_count * CASE age_band {rate_clauses} END AS card_amount",
    )
    return union_by_name([claims, enrollment]).filter(
        f"facility_id IS NOT NULL AND {is_month_sql('month')}"
    )


@job
def claims_vs_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile children claimed with eligible enrollment per facility-month, flagging mismatches on either side."""
    verdict_sql = """
        CASE WHEN NOT has_claim THEN 'no_claim'
             WHEN NOT has_enrollment THEN 'no_enrollment'
             WHEN difference IS NULL THEN 'unknown'
             WHEN difference > 0 THEN 'over'
             WHEN difference < 0 THEN 'under'
             ELSE 'match' END"""
    return (
        claims_and_enrollment(Landing(spark, data_dir))
        .groupBy("facility_id", "month")
        .agg(
            F.expr("sum(claimed_children) AS children_claimed"),
            F.expr("sum(subsidized_count) AS children_subsidized"),
            F.expr("bool_or(is_claim) AS has_claim"),
            F.expr("bool_or(NOT is_claim) AS has_enrollment"),
        )
        .withColumn("difference", F.expr("children_claimed - children_subsidized"))
        .withColumn("verdict", F.expr(verdict_sql))
        .drop("has_claim", "has_enrollment")
    )


@job
def expected_subsidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rate card subsidy for eligible enrollment with the amount claimed, per operator-month.

    ``unpriced_rows`` counts the enrollment rows that lack a parseable count or a known age band.
    """
    landing = Landing(spark, data_dir)
    amounts = claims_and_enrollment(landing).select(
        "facility_id", "month", "is_claim", "card_amount", "claim_amount"
    )
    return (
        with_registered_capacity(amounts, landing)
        .groupBy("operator_id", "month")
        .agg(
            sum_money("card_amount").alias("expected_amount"),
            F.expr("count_if(NOT is_claim AND card_amount IS NULL) AS unpriced_rows"),
            sum_money("claim_amount").alias("claimed_amount"),
        )
        .withColumn(
            "variance",
            F.expr("CAST(claimed_amount - expected_amount AS decimal(22,2))"),
        )
    )


@job
def funding_by_age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each region's approved funding per child is explained by its age mix.

    Infants receive almost four times the subsidy of schoolchildren, so regional differences need not imply
    unequal treatment. ``card_per_child`` is the average rate card subsidy for the children enrolled in
    the funded facility-months, and ``unexplained_per_child`` is the amount claimed beyond that.
    """
    landing = Landing(spark, data_dir)
    approved_claims = landing.claims.filter(
        f"{IS_APPROVED} AND claim_month >= '{FIRST_AUDITED_MONTH}'"
    )
    measures = ("claimed_children", "claim_amount", "priced_children", "card_amount")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    funded_months = (
        claims_and_enrollment(landing.with_tables(raw_subsidy_claims=approved_claims))
        .withColumn(
            "priced_children", F.expr("if(card_amount IS NULL, NULL, subsidized_count)")
        )
        .groupBy("facility_id", "month")
        .agg(F.expr("bool_or(is_claim) AS is_funded"), *sum_exprs)
        .filter("is_funded")
    )
    return (
        with_operator_id(funded_months, landing.facilities, even=True)
        .groupBy("operator_id")
        .agg(*sum_exprs)
        .join(clean_operators(landing.operators, landing.region_aliases), "operator_id")
        .groupBy("region")
        .agg(
            F.expr("sum(claimed_children) AS children_claimed"),
            ratio("sum(claim_amount)", "sum(claimed_children)").alias(
                "funding_per_child"
            ),
            ratio("sum(card_amount)", "sum(priced_children)").alias("card_per_child"),
        )
        .withColumn(
            "unexplained_per_child",
            F.expr("CAST(funding_per_child - card_per_child AS decimal(22,2))"),
        )
    )


@job
def under_claiming_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities that enrolled children but never filed a claim, and may be owed money."""
    landing = Landing(spark, data_dir)
    facilities = landing.facilities.select(
        "facility_id", "facility_name", "operator_id"
    )
    non_filers = materialize(
        facilities.join(
            landing.claims.select("facility_id").distinct(), "facility_id", "left_anti"
        )
    )
    totals = (
        typed_enrollment(
            lookup_join(
                landing.enrollment,
                non_filers.select("facility_id"),
                "facility_id",
                "left_semi",
            )
        )
        .groupBy("facility_id")
        .agg(
            F.expr("count(DISTINCT enrollment_month) AS months_with_enrollment"),
            F.expr("sum(subsidized_count) AS total_subsidized_children"),
        )
    )
    names = landing.operators.select("operator_id", "operator_name")
    return lookup_join(
        non_filers.join(totals, "facility_id"),
        names,
        "operator_id",
        "left",
        skew_from=non_filers,
    ).select(
        "facility_id",
        "facility_name",
        "operator_name",
        "months_with_enrollment",
        "total_subsidized_children",
    )


@job
def region_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise claiming operators, facilities, children and capacity by region and operator type.

    The landing tables are used as is: misspelled regions form separate groups, and the average capacity
    is weighted by each operator's number of claim rows.
    """
    landing = Landing(spark, data_dir)
    per_facility = (
        typed_claims(landing.claims)
        .groupBy("facility_id")
        .agg(
            F.expr("count(*) AS claim_rows"),
            F.expr("sum(claimed_children) AS children"),
        )
    )
    per_operator = (
        with_operator_id(per_facility, landing.facilities, even=True)
        .groupBy("operator_id")
        .agg(
            F.expr("count(*) AS sites"),
            F.expr("sum(claim_rows) AS claim_rows"),
            F.expr("sum(children) AS children"),
        )
    )
    total_weight = "sum(claim_rows) FILTER (WHERE licensed_capacity IS NOT NULL)"
    return (
        per_operator.join(clean_operators(landing.operators), "operator_id")
        .groupBy("region", "operator_type")
        .agg(
            F.expr("count(*) AS operators"),
            F.expr("sum(sites) AS facilities"),
            F.expr("sum(children) AS total_children_claimed"),
            ratio(
                "sum(claim_rows * licensed_capacity)", total_weight, "decimal(18,1)"
            ).alias("avg_licensed_capacity"),
        )
    )
