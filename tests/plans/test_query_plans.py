"""Test the scans and shuffles of the most expensive reports when no table is small enough to broadcast."""

import re

import pytest

from rollcall.plans.audit.breaches import operator_monthly_claims
from rollcall.plans.audit.in_force import (
    breach_streaks,
    capacity_in_force,
    claims_by_license_status,
)
from rollcall.plans.audit.months import breach_totals, monthly_excess_over_register
from rollcall.plans.audit.reconciliation import claims_vs_enrollment
from rollcall.plans.ingest.preview import header_drift_check
from rollcall.plans.profiling.duplicates import double_billing_recovery
from rollcall.plans.profiling.shape import column_profile
from rollcall.plans.profiling.values import (
    impossible_enrollment_rows,
    mixed_date_normalisation,
)
from rollcall.session import clone_session
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import CLAIMS
from tests.support.compare import get_executed_plan


def _find_table_scan(table: str, plan: str) -> str:
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    )
    return scan


@pytest.fixture(scope="module")
def plan(shuffling, empty_dir):
    session = clone_session(shuffling, {"spark.sql.maxMetadataStringLength": 10_000})
    return lambda run: get_executed_plan(run(session, empty_dir))


def test_monthly_rollup_scans_claims_once_and_prunes_to_three_columns(plan):
    scan = _find_table_scan(CLAIMS.table, plan(operator_monthly_claims))
    assert scan.endswith(
        "ReadSchema: struct<facility_id:string,claim_month:string,claimed_children:string>"
    )


def test_month_and_status_filters_are_pushed_down(plan):
    pushed_filters = _find_table_scan(
        CLAIMS.table, plan(claims_by_license_status)
    ).partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(claim_month,2025-01)" in pushed_filters
    assert "EqualTo(claim_status,Approved)" in pushed_filters


def test_breach_filter_runs_in_same_stage_as_monthly_aggregation(plan):
    nodes = plan(
        lambda spark, path: breach_totals(
            monthly_excess_over_register(Landing(spark, path))
        )
    ).splitlines()
    (filter_index,) = (
        i
        for i, node in enumerate(nodes)
        if re.search(r"Filter .*children_claimed.* > 0", node)
    )
    assert re.search(
        r"HashAggregate\(keys=\[operator_id#\d+, claim_month", nodes[filter_index + 1]
    )


def test_column_profile_plan_has_no_sort(plan):
    assert not re.search(r"\bSort", plan(column_profile))


@pytest.mark.parametrize(
    ("run", "shuffles"),
    [
        (mixed_date_normalisation, 0),
        (impossible_enrollment_rows, 0),
        (header_drift_check, 0),
        (claims_vs_enrollment, 1),
        (column_profile, 2),
        (double_billing_recovery, 2),
        (operator_monthly_claims, 5),
        (capacity_in_force, 6),
        (breach_streaks, 6),
    ],
)
def test_reports_have_expected_shuffle_count_and_no_python_udfs(plan, run, shuffles):
    plan_text = plan(run)
    assert plan_text.count("Exchange ") == shuffles
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan_text)
