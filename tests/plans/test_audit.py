"""Audit tests on a synthetic dataset small enough to verify by hand."""

from collections import Counter
from datetime import datetime

import pytest

from rollcall.plans.audit.findings import (
    audit_findings_summary,
    capacity_audit,
    persistent_breach_list,
)
from rollcall.plans.audit.in_force import audit_across_versions
from rollcall.plans.audit.reconciliation import under_claiming_facilities
from rollcall.plans.audit.refresh import (
    MONTHLY_TOTALS,
    RUN_FINDINGS,
    monthly_audit_refresh,
)
from tests.support.compare import (
    diff_against_sql,
    get_rewritten_partitions,
    collect_row_counts,
    values_of,
)
from tests.support.faults import stopped_at_commit
from tests.support.tables import (
    claim,
    enrolled,
    facility,
    license_change,
    operator,
    write_tables,
)


def _make_monthly_claims(
    facility_id: str, *child_counts: int, amount: str = "$1,000.50"
) -> list[dict]:
    """Build one claim per month starting in January, each loaded in the following month."""
    return [
        claim(
            facility_id,
            f"2025-{month:02d}",
            count,
            amount,
            _loaded_at=datetime(2025, month + 1, 10),
        )
        for month, count in enumerate(child_counts, 1)
    ]


@pytest.fixture(scope="module")
def register(tmp_path_factory) -> str:
    operator_by_facility = {
        "F1": "chain",
        "F2": "chain",
        "F3": "slip",
        "F4": "blank",
        "F5": "cut",
        "F6": "gone",
        "F7": "slip",
    }
    findings = [
        ("chain", " CAPACITY EXCEEDED"),
        ("chain", "Nothing to report"),
        ("blank", "Capacity exceeded"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("register"),
        raw_operators=[
            operator("chain", 30),
            operator("slip"),
            operator("blank", None),
            operator("cut"),
        ],
        raw_facilities=[
            facility(facility_id, operator_id)
            for facility_id, operator_id in operator_by_facility.items()
        ],
        raw_subsidy_claims=[
            # F1 and F2 are each within their operator's capacity, but their total exceeds it from January to March.
            *_make_monthly_claims("F1", 20, 20, 20, 15),
            *_make_monthly_claims("F2", 20, 20, 20, 15),
            # January exceeds capacity only because of a duplicate claim.
            *_make_monthly_claims("F3", 30),
            *_make_monthly_claims("F3", 30),
            *_make_monthly_claims("F4", 900, 900, 900),
            # Two months exceed the licensed capacity of 50, then two exceed the reduced capacity of 40.
            *_make_monthly_claims("F5", 55, 55, 45, 45),
            *_make_monthly_claims("F6", 900),
            *_make_monthly_claims(None, 900),
        ],
        raw_enrollment=[
            enrolled("F7", "2025-01", "Infant", 5),
            enrolled("F8", "2025-01", "Infant", 5),
        ],
        raw_inspections=[
            {
                "inspection_id": f"I{index}",
                "operator_id": operator_id,
                "finding_summary": summary,
            }
            for index, (operator_id, summary) in enumerate(findings)
        ],
        license_changes=[license_change(1, "cut", "2025-02-02", 40)],
    )


def test_audit_persists_findings_unassessed_operators_and_coverage(
    spark, register, warehouse, out_dir
):
    assert collect_row_counts(capacity_audit(spark, register, out_dir)) == {
        ("chain", None, 30, 3, 30, 1500.75, 1, "GOOD"): 1
    }
    assert values_of(warehouse.read("capacity_findings"), "min_months") == [3]
    assert collect_row_counts(
        warehouse.read("operators_not_assessed"), "operator_id", "reason"
    ) == {("blank", "missing"): 1}
    assert collect_row_counts(warehouse.read("audit_coverage")) == {(19, 2): 1}


def test_threshold_and_rounding_are_configurable(spark, register):
    findings_df = capacity_audit(spark, register, min_months=2, whole_dollars=True)
    assert dict(
        findings_df.select("operator_id", "est_excess_claim_value").collect()
    ) == {"chain": 1501.5, "cut": 182.0}


@pytest.mark.parametrize(
    ("definition", "expected"),
    [
        ({}, ["chain", "cut", "slip"]),
        ({"tolerance_pct": 10}, ["chain", "slip"]),
        ({"tolerance_pct": 20, "current_rows_only": True}, ["chain"]),
        ({"statuses": ("Pending",)}, []),
    ],
)
def test_breach_list_is_sorted_by_severity_for_each_definition(
    spark, register, definition, expected
):
    breaches_df = persistent_breach_list(spark, register, min_months=1, **definition)
    assert [row.operator_id for row in breaches_df.collect()] == expected


def test_summary_counts_findings_by_type(spark, register):
    assert dict(
        audit_findings_summary(spark, register).select("finding", "affected").collect()
    ) == {
        "persistent_breach": 1,
        "incidental_breach": 2,
        "capacity_unknown": 1,
        "orphan_facility": 1,
        "duplicate_claim": 1,
        "orphan_enrollment": 1,
        "no_claims": 1,
    }


def test_detects_under_claiming_despite_claim_with_null_facility_id(spark, register):
    assert values_of(under_claiming_facilities(spark, register), "facility_id") == [
        "F7"
    ]


def test_detects_breach_spanning_two_license_versions(spark, register):
    assert collect_row_counts(audit_across_versions(spark, register)) == Counter(
        [("chain", 3, 1, 30, False), ("cut", 4, 2, 20, True)]
    )


def test_monthly_refresh_rewrites_only_affected_partitions(
    spark, register, warehouse, out_dir
):
    monthly_audit_refresh(spark, register, out_dir, landed_before=datetime(2025, 5, 1))
    before = warehouse.snapshot()
    findings_df = monthly_audit_refresh(spark, register, out_dir)
    assert collect_row_counts(findings_df) == Counter(
        [("2025-04", "chain", 3, 30, True), ("2025-05", "chain", 3, 30, False)]
    )
    assert get_rewritten_partitions(MONTHLY_TOTALS, before, warehouse.snapshot()) == {
        202504
    }
    assert get_rewritten_partitions(RUN_FINDINGS, before, warehouse.snapshot()) == {
        202505
    }


def test_interrupted_repeated_and_mid_month_runs_do_not_double_count(
    spark, awkward_dir, out_dir
):
    monthly_audit_refresh(
        spark, awkward_dir, out_dir, landed_before=datetime(2025, 6, 1)
    )
    with stopped_at_commit("REFRESH"):
        monthly_audit_refresh(spark, awkward_dir, out_dir)
    for landed_before in (datetime(2025, 10, 2), None, None):
        findings_df = monthly_audit_refresh(spark, awkward_dir, out_dir, landed_before)
    assert (
        diff_against_sql(findings_df.toArrow(), "monthly_audit_refresh", awkward_dir)
        == ""
    )
