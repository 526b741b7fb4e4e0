"""Pre-aggregated tables of approved funding, so that dashboards do not have to scan the claims."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import timestamp_ntz_lit, month_label, quarter_label
from rollcall.functions.numbers import ratio, sum_money
from rollcall.operators.groups import split_hot_keys, union_by_name
from rollcall.operators.joins import lookup_join
from rollcall.operators.keys import sparse_keys
from rollcall.plans.arrivals import (
    find_arrivals,
    in_months,
    filter_landed_between,
    get_claim_months,
    capture_register_changes,
)
from rollcall.plans.cleaning import approved_claims, clean_operators, with_operator_id
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.storage.scratch import materialize, scratch_scope
from rollcall.storage.warehouse import Warehouse

FUNDING_SUMMARY = "funding_summary"

_REGISTER = "funding_summary_register"
_BOOKMARK = "funding_summary_bookmark"


def _join_facility_regions(landing: Landing) -> DataFrame:
    """Return registered operators' facilities with their region and, for multi-facility operators, a ``chain`` ID."""
    facilities = landing.facilities.select("facility_id", "operator_id")
    operator_regions = clean_operators(
        landing.operators, landing.region_aliases
    ).select("operator_id", "region")
    operators = (
        sparse_keys(operator_regions, operator_regions.columns, "number")
        .join(facilities.groupBy("operator_id").count(), "operator_id")
        .selectExpr("operator_id", "region", "if(count > 1, number, NULL) AS chain")
    )
    return lookup_join(facilities, operators, "operator_id")


def _aggregate_funding_by_region_and_month(
    facilities: DataFrame, claims: DataFrame, is_new: Column
) -> DataFrame:
    """Aggregate raw claims into approved funding by region and month.

    One shuffle by facility serves both the facility count and the region lookup. Single-facility operators are
    counted through their facility, so only chains need a second shuffle at the operator and month grain.
    """
    agg_exprs = [
        F.expr("sum(claimed_children) AS claimed_children"),
        sum_money("claim_amount").alias("claim_amount"),
        F.expr("bool_or(refreshed) AS refreshed"),
    ]
    grain = ("facility_id", "date_key")
    hot_key_claims, other_claims = (
        approved_claims(df).select(
            *grain, "claimed_children", "claim_amount", is_new.alias("refreshed")
        )
        for df in split_hot_keys(claims, ["facility_id"])
    )
    by_facility = (
        union_by_name([other_claims, hot_key_claims.groupBy(*grain).agg(*agg_exprs)])
        .repartition("facility_id")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY facility_id, date_key ORDER BY date_key) = 1 AS opens_month",
        )
    )
    return (
        with_operator_id(by_facility, facilities, "region", "chain", even=True)
        .groupBy("region", "date_key", "chain")
        .agg(F.expr("count_if(opens_month) AS sites"), *agg_exprs)
        .groupBy("region", "date_key")
        .agg(
            F.expr("sum(if(chain IS NULL, sites, 1)) AS operators"),
            F.expr("sum(sites) AS facilities"),
            *agg_exprs,
        )
        .select(
            "region",
            month_label().alias("claim_month"),
            "operators",
            "facilities",
            F.expr("claimed_children AS total_children_claimed"),
            F.expr("claim_amount AS total_funding"),
            ratio("claim_amount", "claimed_children").alias("funding_per_child"),
            "refreshed",
            "date_key",
        )
    )


def _refresh_summary_incrementally(
    warehouse: Warehouse,
    landing: Landing,
    facilities: DataFrame,
    new_since: datetime,
    landed_before: datetime | None,
) -> None:
    with warehouse.transaction(
        f"REFRESH {FUNDING_SUMMARY}", only_if_changed=True
    ) as tx:
        bookmark = tx.marks.get(_BOOKMARK) if FUNDING_SUMMARY in tx.tables else None
        arrivals = find_arrivals(landing.claims, bookmark, landed_before)
        landed_claims, stale_months = filter_landed_between(
            landing.claims, None, arrivals.end
        ), arrivals.changed_months - {None}
        if (
            changed_facilities := capture_register_changes(
                tx, _REGISTER, facilities.drop("chain")
            )
        ) is not None:
            stale_months |= get_claim_months(
                approved_claims(landed_claims), changed_facilities
            )
        claims = landed_claims.filter(in_months(stale_months))
        summary = _aggregate_funding_by_region_and_month(
            facilities, claims, F.col("_loaded_at") >= timestamp_ntz_lit(new_since)
        )
        tx.create(FUNDING_SUMMARY, dict(summary.dtypes), "date_key")
        if stale_months:
            tx.replace_partitions(FUNDING_SUMMARY, summary, stale_months)
        tx.marks[_BOOKMARK] = arrivals.bookmark


@job
def funding_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_build_before: datetime = datetime(2025, 10, 1),
) -> DataFrame:
    """Incrementally refresh the summary of approved funding by region and month.

    A month is recomputed only if it has new claims, or claims from a facility whose registration, operator or
    region has changed. If ``out_dir`` has no summary yet, an initial load uses the claims landed before
    ``first_build_before``. ``refreshed`` flags the rows that include claims landed at or after that cutoff.
    """
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    with scratch_scope(spark):
        facilities = materialize(_join_facility_regions(landing))
        if not warehouse.has(FUNDING_SUMMARY):
            _refresh_summary_incrementally(
                warehouse,
                landing,
                facilities,
                first_build_before,
                landed_before=first_build_before,
            )
        _refresh_summary_incrementally(
            warehouse, landing, facilities, first_build_before, landed_before=None
        )
    return warehouse.read(FUNDING_SUMMARY).drop("date_key")


@job
def funding_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``funding_rollup``, a cube of approved funding by region, operator type and quarter.

    ``rolled_up`` is the grouping ID bitmask that distinguishes subtotals from null values: 4 for all regions,
    2 for all operator types and 1 for all quarters.
    """
    landing = Landing(spark, data_dir)
    claims = approved_claims(landing.claims).select(
        "facility_id", "date_key", "claimed_children", "claim_amount"
    )
    operators = clean_operators(landing.operators, landing.region_aliases).selectExpr(
        "*", "count(*) OVER (PARTITION BY operator_id) = 1 AS listed_once"
    )
    operator_quarters = (
        with_operator_id(claims, landing.facilities)
        .groupBy("operator_id", quarter_label().alias("quarter"))
        .agg(
            F.expr("sum(claimed_children) AS claimed"),
            F.expr("sum(claim_amount) AS amount"),
        )
        .join(operators, "operator_id")
        .selectExpr(
            "*",
            "quarter = min(quarter) OVER (PARTITION BY operator_id) AS is_first_quarter",
        )
    )
    # A distinct count would shuffle each operator once per grouping set. Operators with a single register entry have
    # one row per quarter, so count their rows instead: all rows within a quarter, and only the first across quarters.
    operator_count_sql = """
        if(grouping(quarter) = 0, count_if(listed_once), count_if(listed_once AND is_first_quarter))
        + count(DISTINCT if(listed_once, NULL, operator_id))"""
    # An all-null row does not affect the aggregates, but guarantees a grand total when there are no approved claims.
    placeholder_row = spark.range(1, numPartitions=1).selectExpr(
        "string(NULL) AS operator_id"
    )
    rollup = (
        union_by_name([operator_quarters, placeholder_row])
        .cube("region", "operator_type", "quarter")
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr(f"{operator_count_sql} AS operators"),
            F.expr("sum(claimed) AS children"),
            sum_money("amount").alias("funding"),
        )
        .filter("operators > 0 OR rolled_up = 7")
        .selectExpr("rolled_up", "* EXCEPT (rolled_up)")
        .withColumn("funding_per_child", ratio("funding", "children"))
    )
    return Warehouse(spark, out_dir).publish(funding_rollup=rollup)
