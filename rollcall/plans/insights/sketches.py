"""Approximate aggregations using fixed-size sketches, for queries whose exact result would shuffle every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date_key, month_label, quarter_label
from rollcall.operators.groups import union_with_label
from rollcall.operators.joins import lookup_join
from rollcall.plans.cleaning import approved_claims, clean_operators
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import CLAIMS, ENROLLMENT
from rollcall.storage.scratch import materialize
from rollcall.storage.warehouse import Warehouse

# 2^14 HyperLogLog registers take 8 KB and give a standard error of 0.8 percent.
_HLL_PRECISION = 14
_QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2000
_SKETCH_MERGE_GROUPS = 256


@job
def approx_claim_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of claims and claiming facilities by month, by quarter and overall.

    Writes one row of HyperLogLog sketches per month to ``coverage_sketches``, then merges them for
    each period without rescanning the claims.
    """
    monthly_sketches_df = (
        Landing(spark, data_dir)
        .claims.groupBy(as_date_key("claim_month").alias("date_key"))
        .agg(
            F.expr("count(*) AS claim_rows"),
            F.hll_sketch_agg("facility_id", _HLL_PRECISION).alias("facilities"),
            F.hll_sketch_agg("claim_id", _HLL_PRECISION).alias("claims"),
        )
        .filter("date_key IS NOT NULL")
    )
    return (
        Warehouse(spark, out_dir)
        .publish(coverage_sketches=monthly_sketches_df)
        .withColumn(
            "period", F.explode(F.array(month_label(), quarter_label(), F.lit("all")))
        )
        .groupBy("period")
        .agg(
            F.expr("sum(claim_rows) AS claim_rows"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(facilities)) AS approx_facilities"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(claims)) AS approx_claims"),
        )
    )


@job
def approx_funding_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of approved funding per child by region, to show variation that the mean hides."""
    landing = Landing(spark, data_dir)
    regions_df = clean_operators(landing.operators, landing.region_aliases).select(
        "operator_id", "region"
    )
    facilities_df = materialize(
        lookup_join(landing.facilities, regions_df, "operator_id").select(
            "facility_id", "region"
        )
    )
    per_child_df = approved_claims(landing.claims).selectExpr(
        "facility_id",
        "if(claimed_children > 0, double(claim_amount) / claimed_children, NULL) AS per_child",
    )
    return (
        lookup_join(per_child_df, facilities_df, "facility_id")
        .groupBy("region")
        .agg(
            F.expr("count(per_child) AS claim_rows"),
            F.percentile_approx(
                "per_child", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .filter("claim_rows > 0")
        .selectExpr(
            "region",
            "claim_rows",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
    )


@job
def frequent_facility_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter facility ids in enrollment and claims, which violate the table grain and skew joins.

    Returns every id with at least ``share`` of its table's rows, and none with less than half of
    that. Each task builds a frequent-items sketch with a frequency error below a fifth of ``share``.
    Only the sketches are shuffled, and they are merged in a two-level aggregation.
    """
    landing = Landing(spark, data_dir)
    max_items = int(20 / share)
    ids_by_table = {
        table: landing.table(table).select("facility_id").dropna()
        for table in (ENROLLMENT.table, CLAIMS.table)
    }
    return (
        union_with_label("table_name", ids_by_table)
        .withColumn("merge_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("table_name", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(facility_id, {max_items}) AS sketch"),
            F.expr("count(*) AS table_rows"),
        )
        .groupBy("table_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
            F.expr("sum(table_rows) AS table_rows"),
        )
        .selectExpr(
            "table_name",
            f"inline(approx_top_k_estimate(sketch, {int(2 / share)}))",
            "table_rows",
        )
        .filter(f"count >= 0.75 * {share} * table_rows")
        .selectExpr(
            "table_name", "item AS facility_id", "count AS approx_rows", "table_rows"
        )
    )
