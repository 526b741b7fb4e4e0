"""Incremental monthly audit that processes each claim once and retains the findings of every run."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date_key, to_date_key, month_label
from rollcall.operators.groups import union_by_name
from rollcall.operators.joins import lookup_join
from rollcall.operators.mutations import restate
from rollcall.parallel import run_concurrently
from rollcall.plans.arrivals import (
    Arrivals,
    find_arrivals,
    in_months,
    filter_landed_between,
    capture_register_changes,
)
from rollcall.plans.audit.months import monthly_excess_over_register
from rollcall.plans.cleaning import clean_operators, typed_claims, with_operator_id
from rollcall.plans.program import PERSISTENT_MONTHS
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.storage.scratch import materialize
from rollcall.storage.warehouse import Transaction, Warehouse

MONTHLY_TOTALS = "monthly_totals"
RUN_FINDINGS = "run_findings"

_TOTALS_SCHEMA = {
    "operator_id": "string",
    "claim_month": "string",
    "children_claimed": "bigint",
    "excess": "bigint",
    "date_key": "int",
}
_FINDINGS_SCHEMA = {
    "run_key": "int",
    "operator_id": "string",
    "months_in_breach": "bigint",
    "total_excess_children": "bigint",
    "newly_flagged": "boolean",
}
_REGISTER_TABLE = "audited_register"
_RUNS = "audit_runs"
_BOOKMARK = "audit_bookmark"


def _running_totals(
    landing: Landing, new_claims: DataFrame, stored_totals: DataFrame
) -> DataFrame:
    """Compute running totals per operator and month, each valid from run_key until next_run.

    The stored totals are treated as run 0. Each window partition has at most one row per run.
    """
    claims = typed_claims(new_claims).withColumn("run_key", to_date_key("_loaded_at"))
    operator_claims = with_operator_id(claims, landing.facilities).selectExpr(
        "operator_id", "claim_month", "run_key", "claimed_children AS children_claimed"
    )
    # The window reuses the join's partitioning by operator, avoiding another shuffle.
    window_sql = "OVER (PARTITION BY operator_id, claim_month ORDER BY run_key)"
    return (
        union_by_name([operator_claims, stored_totals.withColumn("run_key", F.lit(0))])
        .groupBy("operator_id", "claim_month", "run_key")
        .agg(F.expr("sum(children_claimed) AS delivered"))
        .join(clean_operators(landing.operators), "operator_id")
        .select(
            "operator_id",
            "claim_month",
            as_date_key("claim_month").alias("date_key"),
            "run_key",
            F.expr(f"lead(run_key) {window_sql} AS next_run"),
            F.expr(f"sum(delivered) {window_sql} AS children_claimed"),
            F.expr(f"sum(delivered) {window_sql} - licensed_capacity AS excess"),
        )
    )


def _build_run_findings(
    breaches: DataFrame,
    runs: list[int],
    prior_findings: DataFrame,
    prior_run: int,
    min_months: int,
) -> DataFrame:
    """Return each run's operators in persistent breach, flagging those not listed in the previous run."""
    findings = (
        breaches.selectExpr("*", f"explode(array({', '.join(map(str, runs))})) AS run")
        .filter("run >= run_key AND (next_run IS NULL OR run < next_run)")
        .groupBy(F.expr("run AS run_key"), "operator_id")
        .agg(
            F.expr("count(*) AS months_in_breach"),
            F.expr("sum(excess) AS total_excess_children"),
        )
        .filter(f"months_in_breach >= {min_months:d}")
    )
    run_number = (
        f"array_position(array({', '.join(map(str, [prior_run, *runs]))}), run_key)"
    )
    in_prior_run = f"lag({run_number}) OVER (PARTITION BY operator_id ORDER BY run_key) <=> {run_number} - 1"
    return (
        union_by_name([findings, prior_findings.select("run_key", "operator_id")])
        .withColumn("newly_flagged", F.expr(f"NOT ({in_prior_run})"))
        .filter(f"run_key > {prior_run}")
    )


def _recompute_months_with_withdrawals(
    tx: Transaction, landing: Landing, arrivals: Arrivals
) -> None:
    """Recompute the affected months from the remaining claims, since deleted claims cannot be subtracted."""
    remaining_claims = filter_landed_between(
        landing.claims, None, arrivals.start
    ).filter(in_months(arrivals.thinned_months))
    monthly_excess = monthly_excess_over_register(
        landing.with_tables(raw_subsidy_claims=remaining_claims)
    )
    totals = monthly_excess.withColumn("date_key", as_date_key("claim_month")).select(
        *_TOTALS_SCHEMA
    )
    tx.replace_partitions(MONTHLY_TOTALS, totals, arrivals.thinned_months)


def _reaudit_operators(
    tx: Transaction,
    landing: Landing,
    operators: DataFrame,
    landed_before: str,
    min_months: int,
) -> None:
    """Replay all past runs for the given operators, using the claims of their current facilities."""
    facilities = lookup_join(
        landing.facilities.select("facility_id", "operator_id"),
        operators,
        "operator_id",
        "left_semi",
    )
    scoped_landing = landing.with_tables(raw_facilities=materialize(facilities))
    audited_claims = filter_landed_between(landing.claims, None, landed_before)
    totals = materialize(
        _running_totals(scoped_landing, audited_claims, tx.read(MONTHLY_TOTALS, ()))
    )
    findings = _build_run_findings(
        totals.filter("excess > 0"),
        tx.marks[_RUNS],
        tx.read(RUN_FINDINGS, ()),
        0,
        min_months,
    )
    run_concurrently(
        tx.spark,
        partial(
            restate,
            tx,
            MONTHLY_TOTALS,
            operators,
            totals.filter("next_run IS NULL").select(*_TOTALS_SCHEMA),
        ),
        partial(restate, tx, RUN_FINDINGS, operators, findings),
    )


def _audit_arrivals(
    tx: Transaction, landing: Landing, arrivals: Arrivals, min_months: int
) -> None:
    """Run the audit for each month in which claims landed. If there are only withdrawals, recompute the last run."""
    runs = arrivals.landing_months or tx.marks[_RUNS][-1:]
    affected_months = arrivals.claim_months
    new_claims = filter_landed_between(landing.claims, arrivals.start, arrivals.end)
    unaffected_months = tx.tables[MONTHLY_TOTALS].partitions - affected_months
    prior_runs = [run for run in tx.marks.get(_RUNS, []) if run < runs[0]]
    prior_run = max(prior_runs, default=0)

    totals = materialize(
        _running_totals(landing, new_claims, tx.read(MONTHLY_TOTALS, affected_months))
    )
    unaffected_totals = tx.read(MONTHLY_TOTALS, unaffected_months).withColumn(
        "run_key", F.lit(0)
    )
    breaches = union_by_name([totals, unaffected_totals]).filter("excess > 0")
    findings = _build_run_findings(
        breaches, runs, tx.read(RUN_FINDINGS, [prior_run]), prior_run, min_months
    )
    latest_totals = totals.filter("next_run IS NULL").select(*_TOTALS_SCHEMA)
    run_concurrently(
        tx.spark,
        partial(tx.replace_partitions, MONTHLY_TOTALS, latest_totals, affected_months),
        partial(tx.replace_partitions, RUN_FINDINGS, findings, runs),
    )
    tx.marks[_RUNS] = prior_runs + runs


@job
def monthly_audit_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landed_before: datetime | None = None,
    min_months: int = PERSISTENT_MONTHS,
) -> DataFrame:
    """Update the audit from the claims landed since it last ran, and return the findings of all runs.

    Each calendar month in which claims landed is one run. Its claims are added to ``monthly_totals``,
    rewriting only the affected month partitions, and its findings are written to ``run_findings``.
    Late-arriving claims never alter an earlier run's findings. Missed runs are backfilled in a
    single pass, with the same result as running them sequentially.

    Every run is evaluated against the current registers. An operator that was registered late, or whose capacity
    or facilities have changed, is re-audited from the first run; other operators' rows are unchanged.
    """
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    capacities = clean_operators(landing.operators).select(
        "operator_id", "licensed_capacity"
    )
    register = lookup_join(
        landing.facilities.select("facility_id", "operator_id"),
        capacities,
        "operator_id",
    )
    with warehouse.transaction("REFRESH audit", only_if_changed=True) as tx:
        tx.create(MONTHLY_TOTALS, _TOTALS_SCHEMA, "date_key")
        tx.create(RUN_FINDINGS, _FINDINGS_SCHEMA, "run_key")
        arrivals = find_arrivals(landing.claims, tx.marks.get(_BOOKMARK), landed_before)
        if (
            changes := capture_register_changes(tx, _REGISTER_TABLE, register)
        ) is not None and _RUNS in tx.marks:
            _reaudit_operators(
                tx,
                landing,
                changes.select("operator_id").distinct(),
                arrivals.start,
                min_months,
            )
        if arrivals.thinned_months:
            _recompute_months_with_withdrawals(tx, landing, arrivals)
        if arrivals.changed_months:
            _audit_arrivals(tx, landing, arrivals, min_months)
        tx.marks[_BOOKMARK] = arrivals.bookmark
    return (
        warehouse.read(RUN_FINDINGS)
        .select(month_label("run_key").alias("run_month"), "*")
        .drop("run_key")
    )
