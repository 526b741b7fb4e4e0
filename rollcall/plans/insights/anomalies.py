"""Detect claim anomalies that rule-based checks do not cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.numbers import sum_money
from rollcall.operators.joins import lookup_join
from rollcall.plans.audit.reconciliation import claims_and_enrollment
from rollcall.plans.cleaning import clean_operators
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.storage.scratch import materialize

_PEER_GROUP = ["region", "operator_type", "claim_month"]
_MIN_OWN_MONTHS = 4
_MIN_PEERS = 8

# The interquartile range of a normal distribution, in standard deviations.
_IQR_TO_SIGMA_RATIO = 1.349
# A constant series has zero spread. Flooring it at 5% of the median keeps small changes from scoring high.
_MIN_RELATIVE_SPREAD = 0.05


def _robust_z_score_sql(value_col: str, quartiles_col: str) -> str:
    """Return SQL for a robust z-score: the distance from the median in IQR-estimated standard deviations."""
    sigma_sql = f"({quartiles_col}[2] - {quartiles_col}[0]) / {_IQR_TO_SIGMA_RATIO}"
    return f"({value_col} - {quartiles_col}[1]) / greatest({sigma_sql}, {_MIN_RELATIVE_SPREAD} * abs({quartiles_col}[1]), 1)"


def _aggregate_facility_months(landing: Landing) -> DataFrame:
    operators_df = clean_operators(landing.operators, landing.region_aliases).select(
        "operator_id", "region", "operator_type"
    )
    facilities_df = lookup_join(
        landing.facilities.select("facility_id", "operator_id"),
        operators_df,
        "operator_id",
        "left",
    )
    return (
        claims_and_enrollment(landing)
        .groupBy("facility_id", F.expr("month AS claim_month"))
        .agg(
            F.expr("count_if(is_claim) AS claim_rows"),
            F.expr("sum(claimed_children) AS children_claimed"),
            F.expr("sum(subsidized_count) AS children_subsidized"),
            sum_money("claim_amount").alias("amount_claimed"),
        )
        .filter("claim_rows > 0")
        .withColumn(
            "per_child",
            F.expr(
                "if(children_claimed > 0, double(amount_claimed) / children_claimed, NULL)"
            ),
        )
        .join(facilities_df, "facility_id", "left")
    )


def _compute_peer_quartiles(monthly_df: DataFrame) -> DataFrame:
    """Compute the quartiles of the amount per child for each peer group.

    Amounts are first rounded to three significant digits, so a group of any size reduces to a small
    histogram and the result is independent of row order.
    """
    bin_width_sql = "pow(10, floor(log10(greatest(abs(per_child), 1))) - 2)"
    return (
        monthly_df.groupBy(*_PEER_GROUP)
        .agg(
            F.expr("count(per_child) AS peers"),
            F.expr(
                f"percentile(rint(per_child / {bin_width_sql}) * {bin_width_sql}, array(0.25, 0.5, 0.75)) AS peer_quartiles"
            ),
        )
        .filter(f"peers >= {_MIN_PEERS}")
    )


@job
def claim_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Score each facility's monthly claims against its own history, its enrollment and its peers.

    Each of the three signals is a signed z-score, or null when there is too little data
    for the comparison:

    history_z     children claimed vs. all of the facility's months, including this one
    enrollment_z  children claimed vs. eligible children enrolled that month
    peer_z        amount per child vs. facilities with the same region, operator type and month

    Medians and quartiles are used throughout so that outliers do not mask each other. ``score`` is
    the Euclidean norm of the three signals, and ``main_signal`` names the largest in magnitude.
    """
    monthly_df = materialize(_aggregate_facility_months(Landing(spark, data_dir)))
    # Each window partition has one row per calendar month, regardless of the facility's claim count.
    facility_window = "OVER (PARTITION BY facility_id)"
    signal_exprs = {
        "history": f"if(own_months >= {_MIN_OWN_MONTHS}, {_robust_z_score_sql('children_claimed', 'own_quartiles')}, NULL)",
        "enrollment": "(children_claimed - children_subsidized) / sqrt(greatest(children_subsidized, 1))",
        "peer": _robust_z_score_sql("per_child", "peer_quartiles"),
    }
    sum_of_squares_sql = " + ".join(
        f"coalesce(pow({name}_z, 2), 0)" for name in signal_exprs
    )
    magnitudes_sql = ", ".join(
        f"struct(abs({name}_z) AS strength, '{name}' AS name)" for name in signal_exprs
    )
    return (
        lookup_join(
            monthly_df,
            _compute_peer_quartiles(monthly_df),
            _PEER_GROUP,
            "left",
            null_safe=True,
        )
        .selectExpr(
            "*",
            f"count(children_claimed) {facility_window} AS own_months",
            f"percentile(children_claimed, array(0.25, 0.5, 0.75)) {facility_window} AS own_quartiles",
        )
        .selectExpr(
            "facility_id",
            "claim_month",
            "operator_id",
            "claim_rows",
            "children_claimed",
            "children_subsidized",
            "amount_claimed",
            *(f"round({expr}, 3) AS {name}_z" for name, expr in signal_exprs.items()),
        )
        .withColumn("score", F.expr(f"round(sqrt({sum_of_squares_sql}), 3)"))
        .withColumn(
            "main_signal",
            F.expr(f"if(score > 0, greatest({magnitudes_sql}).name, NULL)"),
        )
        .withColumn("is_anomaly", F.col("score") >= threshold)
    )
