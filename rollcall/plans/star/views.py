"""Named views over the star schema. They are stored as SQL text, so queries always read the latest commit.

A prefix that names an existing database, like ``audit.``, registers them in the catalog for other sessions
and reporting tools. Any other prefix creates session-scoped temporary views.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.numbers import ratio_sql, sum_prorated_sql
from rollcall.plans.program import IS_APPROVED, PERSISTENT_MONTHS
from rollcall.plans.star.model import open_star
from rollcall.plans.star.tables import DIM_DATE, DIM_FACILITY, DIM_OPERATOR, FACT_CLAIMS
from rollcall.registry import job
from rollcall.storage.warehouse import Warehouse, create_view


def _publish_view(
    warehouse: Warehouse, prefix: str, name: str, query: str
) -> DataFrame:
    warehouse.expose(
        {
            prefix + table: table
            for table in (FACT_CLAIMS, DIM_OPERATOR, DIM_FACILITY, DIM_DATE)
        }
    )
    create_view(warehouse.spark, prefix + name, query)
    return warehouse.spark.table(prefix + name)


def publish_capacity_audit(
    warehouse: Warehouse, prefix: str = "", min_months: int = PERSISTENT_MONTHS
) -> DataFrame:
    """Create and return the ``v_capacity_audit`` view over an existing star schema."""
    excess_sql = "(children - licensed_capacity)"
    query = f"""
        WITH months AS (
            SELECT operator_key, date_key, sum(claimed_children) AS children, sum(claim_amount) AS amount
            FROM {prefix}{FACT_CLAIMS}
            GROUP BY operator_key, date_key
        )
        SELECT operator_id, operator_name, region,
               licensed_capacity AS capacity_in_force,
               count(*) AS months_in_breach,
               max(children) AS peak_claimed,
               sum({excess_sql}) AS total_excess_children,
               {sum_prorated_sql("amount", excess_sql, "children")} AS est_excess_value
        FROM months JOIN {prefix}{DIM_OPERATOR} USING (operator_key)
        WHERE children > licensed_capacity
        GROUP BY operator_id, operator_name, region, licensed_capacity
        HAVING count(*) >= {min_months:d}"""
    return _publish_view(warehouse, prefix, "v_capacity_audit", query)


def publish_funding_by_region(warehouse: Warehouse, prefix: str = "") -> DataFrame:
    """Define ``v_funding_by_region`` on a built star, and return it."""
    query = f"""
        WITH per_facility AS (
            SELECT operator_key, facility_key, sum(claimed_children) AS children, sum(claim_amount) AS funding
            FROM {prefix}{FACT_CLAIMS}
            WHERE {IS_APPROVED}
            GROUP BY operator_key, facility_key
        ),
        per_operator AS (
            SELECT region, count(DISTINCT facility_key) AS sites, sum(children) AS children, sum(funding) AS funding
            FROM per_facility JOIN {prefix}{DIM_OPERATOR} USING (operator_key)
            GROUP BY region, operator_id
        )
        SELECT region,
               count(*) AS operators,
               sum(sites) AS facilities,
               sum(children) AS total_children_claimed,
               CAST(sum(funding) AS decimal(22,2)) AS total_funding,
               {ratio_sql("sum(funding)", "sum(children)")} AS funding_per_child
        FROM per_operator
        GROUP BY region"""
    return _publish_view(warehouse, prefix, "v_funding_by_region", query)


@job
def capacity_audit_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    view_prefix: str = "",
    min_months: int = PERSISTENT_MONTHS,
) -> DataFrame:
    """Publish the compliance view of persistent breaches of the licensed capacity in effect at the time.

    Returns one row per operator and capacity exceeded in at least ``min_months`` months, sorted by estimated
    excess value descending. Builds the star schema first if ``out_dir`` has none.
    """
    audit = publish_capacity_audit(
        open_star(spark, data_dir, out_dir), view_prefix, min_months
    )
    return audit.orderBy(F.desc("est_excess_value"), "operator_id", "capacity_in_force")


@job
def funding_by_region_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    view_prefix: str = "",
) -> DataFrame:
    """Publish the policy view of approved funding and funding per child by region.

    Results are sorted by total funding descending. Builds the star schema first if ``out_dir`` has none.
    """
    funding = publish_funding_by_region(
        open_star(spark, data_dir, out_dir), view_prefix
    )
    return funding.orderBy(F.desc("total_funding"), "region")
