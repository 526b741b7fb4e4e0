"""Claim aggregations at the operator-month grain used by every audit.

Claims are filed per facility, but a licence covers all of an operator's facilities together. Most facilities
have one claim a month, so pre-aggregating before the operator join would add a shuffle for little benefit.
``lookup_join`` redistributes the few skewed facilities, and partial aggregation reduces them right after the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date_key
from rollcall.functions.numbers import sum_money, sum_prorated_sql
from rollcall.operators.joins import lookup_join
from rollcall.plans.cleaning import clean_operators, typed_claims, with_operator_id
from rollcall.plans.licenses import license_history, join_effective_terms
from rollcall.plans.program import CLAIM_GRAIN, FIRST_AUDITED_MONTH
from rollcall.sources.landing import Landing


def _select_claim_measures(claims: DataFrame) -> DataFrame:
    return typed_claims(claims).select(*CLAIM_GRAIN, "claimed_children", "claim_amount")


def _aggregate_by_month(operator_claims: DataFrame, *group_cols: str) -> DataFrame:
    return operator_claims.groupBy("operator_id", "claim_month", *group_cols).agg(
        F.expr("count(*) AS claim_rows"),
        F.expr("sum(claimed_children) AS children_claimed"),
        sum_money("claim_amount").alias("amount_claimed"),
    )


def monthly_claims(
    claims: DataFrame, facilities: DataFrame, skew_from: DataFrame | None = None
) -> DataFrame:
    """Aggregate raw claims by operator_id and claim_month into claim_rows, children_claimed and amount_claimed.

    All rows are included regardless of status, and the month is not validated. Claims are dropped if
    their facility is unregistered or has no operator.
    """
    linked_facilities = facilities.filter("operator_id IS NOT NULL")
    return _aggregate_by_month(
        with_operator_id(
            _select_claim_measures(claims), linked_facilities, skew_from=skew_from
        )
    )


def with_registered_capacity(
    df: DataFrame, landing: Landing, how: str = "inner", even: bool = False
) -> DataFrame:
    """Add operator_id and licensed_capacity by facility. By default, rows with no registered operator are dropped.

    Facilities are joined to operators first, so the large input needs only one join for both columns.
    """
    facilities = landing.facilities.select("facility_id", "operator_id")
    capacities = clean_operators(landing.operators).select(
        "operator_id", "licensed_capacity"
    )
    lookup = lookup_join(facilities, capacities, "operator_id")
    return lookup_join(
        df,
        lookup,
        "facility_id",
        how,
        even=even,
        size_from=facilities.withColumn("capacity", F.lit(0)),
    )


def monthly_excess_over_register(landing: Landing) -> DataFrame:
    """Return monthly claim totals for registered operators, with registered capacity and the ``excess`` over it.

    Capacity is available right after aggregation, so callers can filter to breaches before further shuffles.
    ``excess`` is null if the child count or the capacity is unknown, so such a month is never a breach.
    """
    months = _aggregate_by_month(
        with_registered_capacity(_select_claim_measures(landing.claims), landing),
        "licensed_capacity",
    )
    return months.withColumn("excess", F.expr("children_claimed - licensed_capacity"))


def with_excess_over_effective_terms(
    months: DataFrame, versions: DataFrame
) -> DataFrame:
    """Add the effective terms and ``excess`` to ``monthly_claims`` rows, dropping those outside the licence history."""
    months_with_terms = join_effective_terms(
        months.withColumn("date_key", as_date_key("claim_month")), versions
    )
    return months_with_terms.withColumn(
        "excess", F.expr("children_claimed - capacity_in_force")
    )


def monthly_excess_over_history(
    landing: Landing, counted: str = "true", versions: DataFrame | None = None
) -> DataFrame:
    """Compute each registered operator's monthly excess over the capacity effective at the time.

    ``counted`` is a SQL predicate that selects the claims to include.
    """
    claims = landing.claims.filter(
        f"claim_month >= '{FIRST_AUDITED_MONTH}' AND ({counted})"
    )
    months = monthly_claims(claims, landing.facilities)
    return with_excess_over_effective_terms(
        months, license_history(landing) if versions is None else versions
    )


def breach_totals(months: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the months with a positive ``excess`` by operator and ``group_cols``.

    Each month's excess is valued at that month's average claim amount per child.
    """
    return (
        months.filter("excess > 0")
        .groupBy("operator_id", *group_cols)
        .agg(
            F.expr("count(*) AS months_in_breach"),
            F.expr("max(children_claimed) AS peak_claimed"),
            F.expr("sum(excess) AS total_excess_children"),
            F.expr(
                sum_prorated_sql("amount_claimed", "excess", "children_claimed")
            ).alias("est_excess_value"),
        )
    )
