"""Entity resolution for operators that appear to belong to the same business."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import normalized
from rollcall.operators.components import connected_components, edges_from_shared_values
from rollcall.operators.groups import union_by_name
from rollcall.operators.joins import lookup_join
from rollcall.plans.audit.months import monthly_claims
from rollcall.plans.cleaning import clean_operators
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.storage.scratch import materialize


def assign_operator_groups(landing: Landing) -> DataFrame:
    """Return each operator's capacity and group_id, the smallest operator_id in its connected component."""
    emails_df = landing.operators.select(
        "operator_id", normalized("contact_email").alias("email")
    ).filter("email <> ''")
    facilities_df = landing.facilities.select(
        "operator_id",
        normalized("street_address").alias("street"),
        normalized("postal_code").alias("postal"),
    ).filter("street <> '' AND postal <> ''")
    addresses_df = lookup_join(
        facilities_df,
        landing.operators.select("operator_id"),
        "operator_id",
        "left_semi",
    )
    edges_df = union_by_name(
        [
            edges_from_shared_values(emails_df, "operator_id", ["email"]),
            edges_from_shared_values(addresses_df, "operator_id", ["street", "postal"]),
        ]
    )
    components_df = connected_components(edges_df).selectExpr(
        "node AS operator_id", "component AS group_id"
    )
    members_df = clean_operators(landing.operators).join(
        components_df, "operator_id", "left"
    )
    group_id = F.coalesce("group_id", "operator_id").alias("group_id")
    return materialize(members_df.select("operator_id", group_id, "licensed_capacity"))


@job
def linked_operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group operators linked by a shared email or facility address so they can be audited as one business."""
    members_df = assign_operator_groups(Landing(spark, data_dir))
    groups_df = members_df.groupBy("group_id").agg(
        F.expr("count(*) AS group_size"),
        F.expr("sum(licensed_capacity) AS group_capacity"),
    )
    return lookup_join(members_df.drop("licensed_capacity"), groups_df, "group_id")


@job
def linked_group_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each group of two or more linked operators against its combined licensed capacity.

    Returns the months in which a member exceeds its own capacity. 'group_over' means the group also
    exceeds its combined capacity. 'spare_elsewhere' means other members had spare capacity, so children may
    just be recorded under the wrong license. The verdict is 'unknown' if any member's capacity is null.
    """
    landing = Landing(spark, data_dir)
    members_df = assign_operator_groups(landing)
    linked_groups_df = (
        members_df.groupBy("group_id")
        .agg(
            F.expr("count(*) AS group_size"),
            F.expr(
                "if(count(licensed_capacity) = count(*), sum(licensed_capacity), NULL) AS group_capacity"
            ),
        )
        .filter("group_size > 1")
    )
    verdict_sql = """
        CASE WHEN children_claimed > group_capacity THEN 'group_over'
             WHEN children_claimed <= group_capacity THEN 'spare_elsewhere'
             ELSE 'unknown' END"""
    return (
        monthly_claims(landing.claims, landing.facilities)
        .join(members_df, "operator_id")
        .groupBy("group_id", "claim_month")
        .agg(
            F.expr("sum(children_claimed) AS children_claimed"),
            F.expr(
                "count_if(children_claimed > licensed_capacity) AS members_in_breach"
            ),
        )
        .filter("members_in_breach > 0")
        .join(linked_groups_df, "group_id")
        .withColumn("verdict", F.expr(verdict_sql))
    )
