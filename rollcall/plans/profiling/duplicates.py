"""Duplicate detection for months claimed more than once and claims loaded more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.numbers import as_amount, as_count
from rollcall.operators.groups import find_duplicate_rows, concat_sorted_per_key
from rollcall.plans.cleaning import current_claims, typed_claims
from rollcall.plans.program import CLAIM_GRAIN, IS_APPROVED
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import CLAIMS


@job
def duplicate_claim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each facility and month that has multiple claim rows, with their sorted claim ids.

    ``distinct_claims`` is 1 when the same claim was simply reloaded. The id list is a single value that
    grows with the group size; ``duplicate_claim_rows`` returns the same claims as separate rows.
    """
    duplicates = find_duplicate_rows(Landing(spark, data_dir).claims, CLAIM_GRAIN)
    renames = {
        "item_count": "claim_count",
        "distinct_items": "distinct_claims",
        "items": "claim_ids",
    }
    return concat_sorted_per_key(
        duplicates, CLAIM_GRAIN, "claim_id"
    ).withColumnsRenamed(renames)


@job
def duplicate_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of claims that share a facility and month, with their source files."""
    claims = Landing(spark, data_dir).claims.dropna(subset=CLAIM_GRAIN)
    return find_duplicate_rows(claims, CLAIM_GRAIN).selectExpr(
        *CLAIMS.columns, "_loaded_at AS loaded_at", "_source_file AS source_file"
    )


@job
def double_billing_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the recoverable amount for each facility and month with multiple approved claims.

    Claims are deduplicated to their current row, so a reloaded claim does not count as double billing.
    The claim whose id sorts first is treated as the original, and the others are recoverable.
    """
    claims = typed_claims(current_claims(Landing(spark, data_dir).claims))
    return (
        claims.filter(
            f"{IS_APPROVED} AND facility_id IS NOT NULL AND date_key IS NOT NULL"
        )
        .groupBy(*CLAIM_GRAIN)
        .agg(
            F.expr("count(*) AS approved_claims"),
            F.expr("min(claim_id) AS original_claim_id"),
            F.expr("min_by(claim_amount, claim_id) AS original_amount"),
            F.expr("sum(claim_amount) AS total"),
            F.expr("count(claim_amount) AS priced"),
        )
        .filter("approved_claims > 1")
        .withColumn(
            "others_priced", F.expr("priced - int(original_amount IS NOT NULL)")
        )
        .selectExpr(
            "* EXCEPT (total, priced, others_priced)",
            "CAST(if(others_priced > 0, total - nvl(original_amount, 0), NULL) AS decimal(22,2)) AS recoverable_amount",
            "approved_claims - 1 - others_priced AS unpriced_claims",
        )
    )


@job
def restated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims reloaded with a different child count, amount or status, and report the amount change.

    The duplicate claim check does not catch a claim that is increased after it was first filed.
    Formatting differences, such as '$700' versus '700.00', do not count as restatements.
    """
    claims = Landing(spark, data_dir).claims
    load_order = f"struct(_loaded_at, {', '.join(CLAIMS.columns)})"
    original_and_latest = (
        find_duplicate_rows(claims, ["claim_id"])
        .groupBy("claim_id")
        .agg(
            F.expr("count(*) AS landings"),
            F.expr(f"min({load_order}) AS original"),
            F.expr(f"max({load_order}) AS latest"),
        )
    )
    comparison = original_and_latest.select(
        "claim_id",
        "latest.facility_id",
        "latest.claim_month",
        "landings",
        *(
            as_count(f"{version}.claimed_children").alias(f"{version}_children")
            for version in ("original", "latest")
        ),
        *(
            as_amount(f"{version}.claim_amount").alias(f"{version}_amount")
            for version in ("original", "latest")
        ),
        *(
            F.expr(f"{version}.claim_status AS {version}_status")
            for version in ("original", "latest")
        ),
    )
    is_unchanged = " AND ".join(
        f"original_{field} <=> latest_{field}"
        for field in ("children", "amount", "status")
    )
    return comparison.filter(f"NOT ({is_unchanged})").selectExpr(
        "*", "latest_amount - original_amount AS amount_change"
    )
