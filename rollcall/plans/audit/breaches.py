"""Capacity breach profiling and sensitivity analysis of the audit findings.

These jobs compare claims with the capacity in the operator register and ignore licence changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.numbers import ratio
from rollcall.operators.groups import union_by_name
from rollcall.operators.joins import lookup_join
from rollcall.plans.audit.findings import unassessable_operators
from rollcall.plans.audit.months import (
    breach_totals,
    monthly_claims,
    monthly_excess_over_register,
)
from rollcall.plans.cleaning import (
    clean_operators,
    current_claims,
    typed_claims,
    with_operator_id,
)
from rollcall.plans.program import CLAIM_GRAIN, IS_APPROVED, PERSISTENT_MONTHS
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.storage.scratch import materialize
from rollcall.storage.warehouse import Warehouse


@job
def operator_monthly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facility claims by operator and month, and add each operator's licensed capacity."""
    landing = Landing(spark, data_dir)
    return (
        monthly_claims(landing.claims, landing.facilities)
        .join(clean_operators(landing.operators), "operator_id")
        .select(
            "operator_id",
            "claim_month",
            "operator_name",
            "region",
            "licensed_capacity",
            "children_claimed",
        )
    )


@job
def breach_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the count, size and months of breaches for every operator that claimed above capacity.

    Writes ``breach_profile``. Also writes ``operators_not_assessed``, so that operators with an unknown
    capacity are not mistaken for compliant ones.
    """
    landing = Landing(spark, data_dir)
    breaches = (
        monthly_excess_over_register(landing)
        .filter("excess > 0")
        .withColumn("use", ratio("children_claimed", "licensed_capacity"))
        .groupBy("operator_id")
        .agg(
            F.expr("count(*) AS months_in_breach"),
            F.expr("max(children_claimed) AS peak_claimed"),
            F.expr("max(excess) AS peak_excess"),
            ratio("sum(use)", "count(use)", "decimal(18,2)").alias(
                "avg_capacity_ratio"
            ),
            F.expr(
                "coalesce(listagg(claim_month, ', ') WITHIN GROUP (ORDER BY claim_month), '') AS breach_months"
            ),
        )
    )
    profile = (
        clean_operators(landing.operators)
        .drop("license_number")
        .join(breaches, "operator_id")
    )
    return Warehouse(spark, out_dir).publish(
        breach_profile=profile,
        operators_not_assessed=unassessable_operators(landing.operators),
    )


def _operators_by_breach_months(landing: Landing) -> DataFrame:
    totals = breach_totals(monthly_excess_over_register(landing))
    return totals.groupBy("months_in_breach").agg(F.expr("count(*) AS num_operators"))


@job
def breach_distribution(
    spark: SparkSession, data_dir: str, operators_per_block: int = 1
) -> DataFrame:
    """Build a histogram of operators by number of breach months, to justify the persistence threshold.

    Increase ``operators_per_block`` to keep the bars readable for a large register.
    """
    bar = F.repeat(
        F.lit("\N{FULL BLOCK}"),
        F.expr(f"int(ceil(num_operators / {operators_per_block:d}))"),
    )
    return _operators_by_breach_months(Landing(spark, data_dir)).withColumn(
        "histogram", bar
    )


@job
def breach_threshold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the persistence threshold that best splits the breaching operators into two clusters.

    ``spread`` is the within-cluster sum of squares, which the best threshold minimises. ``in_gap`` is
    true if no operator's breach month count equals the threshold.
    """
    # The unpartitioned windows run over the distribution: one row per breach month count, not per operator.
    moments = _operators_by_breach_months(Landing(spark, data_dir)).selectExpr(
        "int(months_in_breach) AS months",
        "CAST(num_operators AS decimal(12,0)) AS n",
        "CAST(num_operators * months_in_breach AS decimal(18,0)) AS total",
        "CAST(num_operators * months_in_breach * months_in_breach AS decimal(18,0)) AS squares",
    )
    forward_window = (
        "OVER (ORDER BY months ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    candidate_splits = moments.selectExpr(
        "months",
        "coalesce(lag(months) OVER (ORDER BY months), 1) + 1 AS lowest",
        "sum(n) OVER (ORDER BY months) - n AS n_below",
        "sum(total) OVER (ORDER BY months) - total AS total_below",
        f"sum(n) {forward_window} AS n_above",
        f"sum(total) {forward_window} AS total_above",
        "sum(squares) OVER () AS squares",
    )
    # Use a single division of two exact integers so that rounding cannot break ties between equal spreads.
    safe_n_below = "greatest(n_below, 1)"
    spread_sql = f"""
        double((squares * {safe_n_below} - total_below * total_below) * n_above - total_above * total_above * {safe_n_below})
        / double({safe_n_below} * n_above)"""
    return (
        candidate_splits.filter("months >= lowest")
        .selectExpr(
            "*",
            "explode(sequence(lowest, months)) AS threshold",
            f"{spread_sql} AS spread",
        )
        .selectExpr(
            "threshold",
            "bigint(n_below) AS operators_below",
            "bigint(n_above) AS operators_flagged",
            "spread",
            "threshold < months AS in_gap",
            "row_number() OVER (ORDER BY spread, threshold) = 1 AS is_best",
        )
    )


@job
def breach_sensitivity(
    spark: SparkSession,
    data_dir: str,
    tolerances_pct: tuple[int, ...] = (0, 5, 10),
    thresholds: tuple[int, ...] = (1, 2, 3, 7),
) -> DataFrame:
    """Summarise findings for each combination of capacity tolerance and month threshold, to justify both settings."""
    tolerance_col = F.explode(F.lit(sorted(set(tolerances_pct)))).alias("tolerance_pct")
    threshold_col = F.explode(F.lit(sorted(set(thresholds)))).alias("min_months")
    flagged = (
        monthly_excess_over_register(Landing(spark, data_dir))
        .select("*", tolerance_col)
        .filter("100 * children_claimed > (100L + tolerance_pct) * licensed_capacity")
        .groupBy("operator_id", "tolerance_pct")
        .agg(F.expr("count(*) AS months"), F.expr("sum(excess) AS excess"))
        .select("*", threshold_col)
        .filter("months >= min_months")
    )
    param_grid = (
        spark.range(1, numPartitions=1).select(tolerance_col).select("*", threshold_col)
    )
    return (
        union_by_name([flagged, param_grid])
        .groupBy("tolerance_pct", "min_months")
        .agg(
            F.expr("count(months) AS operators_flagged"),
            F.expr("coalesce(sum(months), 0) AS breach_months"),
            F.expr("coalesce(sum(excess), 0) AS excess_children"),
        )
    )


def _candidate_breach_months(landing: Landing) -> DataFrame:
    """Return the operator-months where a subset of the claim rows could exceed capacity, with ``children_all``.

    The sum of the non-negative counts is an upper bound on the sum of any subset.
    """
    facilities = landing.facilities.select("facility_id", "operator_id")
    capacities = (
        clean_operators(landing.operators)
        .groupBy("operator_id")
        .agg(F.expr("min(licensed_capacity) AS room"))
    )
    capacity_lookup = lookup_join(facilities, capacities, "operator_id")
    all_claims = typed_claims(landing.claims).select(*CLAIM_GRAIN, "claimed_children")
    return (
        lookup_join(
            all_claims,
            capacity_lookup,
            "facility_id",
            size_from=facilities.withColumn("room", F.lit(0)),
        )
        .groupBy("operator_id", "claim_month", "room")
        .agg(
            F.expr("sum(claimed_children) AS children_all"),
            F.expr("sum(least(claimed_children, 0)) AS negative"),
        )
        .filter("children_all - negative > room")
        .select("operator_id", "claim_month", "children_all")
    )


def _filter_claims_in_month_range(
    claims: DataFrame, months: DataFrame, landing: Landing
) -> DataFrame:
    """For each operator in ``months``, keep the claims whose month is null or within its min/max month range.

    Using a range rather than a list of months keeps the lookup table at one row per facility.
    """
    ranges = months.groupBy("operator_id").agg(
        F.min("claim_month").alias("since"), F.max("claim_month").alias("until")
    )
    facility_ranges = lookup_join(
        landing.facilities.select("facility_id", "operator_id"), ranges, "operator_id"
    )
    in_range = "claim_month IS NULL OR claim_month BETWEEN since AND until"
    return lookup_join(
        claims,
        facility_ranges,
        "facility_id",
        "left_semi",
        where=in_range,
        skew_from=landing.claims,
    )


@job
def breach_after_dedupe(
    spark: SparkSession, data_dir: str, min_months: int = PERSISTENT_MONTHS
) -> DataFrame:
    """Check whether breaches remain after removing re-ingested rows, unapproved claims and duplicate submissions.

    Breach months are counted over all rows, over each claim's current row, and over the one approved
    claim per facility and month that should have been paid. The pass over all rows runs first and
    identifies the candidate months for the other two.
    """
    landing = Landing(spark, data_dir)
    candidate_months = materialize(_candidate_breach_months(landing))
    # Deduplicate before filtering, since a later row may move a claim out of a candidate month.
    # The file name can be dropped because it only breaks ties between otherwise identical rows.
    latest_claims = typed_claims(
        current_claims(landing.claims.drop("_source_file"))
    ).selectExpr(
        *CLAIM_GRAIN,
        "claimed_children",
        f"if({IS_APPROVED}, claim_id, NULL) AS approved_id",
    )
    deduplicated = (
        _filter_claims_in_month_range(latest_claims, candidate_months, landing)
        .groupBy(*CLAIM_GRAIN)
        .agg(
            F.expr("sum(claimed_children) AS children_current"),
            F.expr("min_by(claimed_children, approved_id) AS children_paid"),
        )
    )
    scenarios = ("all", "current", "paid")
    return (
        union_by_name(
            [
                candidate_months,
                with_operator_id(deduplicated, landing.facilities, even=True),
            ]
        )
        .groupBy("operator_id", "claim_month")
        .agg(
            *(F.expr(f"sum(children_{name}) AS children_{name}") for name in scenarios)
        )
        .join(clean_operators(landing.operators), "operator_id")
        .groupBy("operator_id")
        .agg(
            *(
                F.expr(
                    f"count_if(children_{name} > licensed_capacity) AS months_{name}"
                )
                for name in scenarios
            )
        )
        .filter("greatest(months_all, months_current, months_paid) > 0")
        .withColumn(
            "finding_holds", F.expr(f"least(months_all, months_paid) >= {min_months:d}")
        )
    )
