"""Check report outputs against hand-calculated results for a small synthetic subsidy program.

Operator A has a licensed capacity of 10 and claims 12, 11 and 15 children (the last across two claims). B claims 6
twice, but its capacity was reduced from 20 to 5 in February; it shares a contact email with A. N has a null capacity.
Facility FX references a missing operator, and its only claim was loaded twice with different values.
"""

from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from rollcall.registry import get_all_jobs
from rollcall.sources.schemas import FACILITIES, OPERATORS
from rollcall.storage.warehouse import Warehouse
from tests.support.compare import collect_row_counts
from tests.support.tables import (
    claim,
    claim_line,
    enrolled,
    facility,
    license_change,
    operator,
    operator_line,
    upload,
    write_tables,
)

_FEBRUARY = datetime(2025, 2, 1)
_DECEMBER = datetime(2025, 12, 1)
_LINKED_ATTRIBUTES = {"operator_type": "Private", "contact_email": "desk@care.example"}
_INSPECTION_COLUMNS = (
    "inspection_id",
    "operator_id",
    "inspection_date",
    "result",
    "finding_summary",
    "follow_up_required",
)
_TABLES = {
    "raw_operators": [
        operator(
            "A",
            10,
            region="north",
            operator_name="Oak House",
            license_number="L-1",
            **_LINKED_ATTRIBUTES,
        ),
        operator("B", 20, region="south", **_LINKED_ATTRIBUTES),
        operator("N", None, region="north", operator_type="Private"),
    ],
    "raw_facilities": [
        facility("FA", "A"),
        facility("FB", "B"),
        facility("FN", "N"),
        facility("FX", "gone"),
    ],
    "license_changes": [
        license_change(1, "B", "2025-02-01", 5, license_status="Probation")
    ],
    "raw_subsidy_claims": [
        claim("FA", "2025-01", 12, 120, claim_id="A1", _loaded_at=_FEBRUARY),
        claim("FA", "2025-02", 11, "$110", claim_id="A2"),
        claim("FA", "2025-03", 8, 80, claim_id="A3"),
        claim("FA", "2025-03", 7, 70, claim_id="A4", _source_file="late.csv"),
        claim("FB", "2025-01", 6, 60, claim_id="B1", claim_status="Pending"),
        claim("FB", "2025-02", 6, 60, claim_id="B2"),
        claim("FN", "2025-01", 30, 300, claim_id="N1"),
        claim("FX", "2025-01", 1, 10, claim_id="X1", _loaded_at=_FEBRUARY),
        claim("FX", "2025-01", 2, 20, claim_id="X1", claim_status="approved"),
    ],
    "raw_enrollment": [
        enrolled(
            "FA", "2025-01", "Infant", 10, enrollment_id="E1", enrolled_count="11"
        ),
        enrolled("FN", "2025-01", "Toddler", 30, enrollment_id="E2"),
        enrolled("lost", "2025-01", "Infant", 0, enrollment_id="E3"),
    ],
    "raw_inspections": [
        dict(
            zip(
                _INSPECTION_COLUMNS,
                ("I1", "A", "2025-01-15", "Fail", "Capacity exceeded", "Y"),
                strict=True,
            )
        ),
        dict(
            zip(
                _INSPECTION_COLUMNS,
                ("I2", "A", "06/30/2025", "Pass", None, "N"),
                strict=True,
            )
        ),
    ],
    "stage_files": [
        upload(1, "a.csv", claim_line("C1"), "C2,ragged"),
        upload(2, "a.csv", claim_line("C1"), claim_line("C2")),
        upload(3, "b_sheet.csv", claim_line("C3").replace(",", ";")),
        upload(4, "operators.csv", operator_line("A", 15), feed=OPERATORS),
        upload(5, "facilities.csv", feed=FACILITIES),
    ],
}

# Maps each job name to (columns to select with an optional WHERE clause, expected rows).
_EXPECTED_RESULTS = {
    "breach_after_dedupe": ("*", [("A", 3, 3, 2, False)]),
    "breach_distribution": ("*", [(3, 1, "█")]),
    "breach_profile": (
        "operator_id peak_claimed peak_excess avg_capacity_ratio",
        [("A", 15, 5, Decimal("1.27"))],
    ),
    "breach_sensitivity": (
        "* WHERE min_months = 2",
        [(0, 2, 1, 3, 8), (5, 2, 1, 3, 8), (10, 2, 1, 2, 7)],
    ),
    "breach_streaks": (
        "*",
        [("A", "2025-01", "2025-03", 3, 8), ("B", "2025-02", "2025-02", 1, 1)],
    ),
    "breach_threshold_split": (
        "*",
        [(2, 0, 1, 0, True, True), (3, 0, 1, 0, False, False)],
    ),
    "breach_trend_by_region": (
        "operators_in_breach breach_change WHERE region = 'SOUTH'",
        [(0, None), (1, 1)],
    ),
    "capacity_completeness": (
        "*",
        [("delivery.csv", 3, 2, 1, 0, 0), (None, 3, 2, 1, 0, 0)],
    ),
    "capacity_in_force": (
        "claim_month capacity_in_force WHERE operator_id = 'B'",
        [("2025-01", 20), ("2025-02", 5)],
    ),
    "claim_coverage": ("*", [("2025-01", "2025-03", 3, 4)]),
    "claims_as_of": (
        "read_point version children_claimed WHERE claim_month = '2025-01'",
        [
            ("timestamp", 1, 13),
            ("offset", 1, 13),
            ("before_statement", 1, 13),
            ("current", 2, 51),
        ],
    ),
    "claims_by_license_status": (
        "*",
        [("B", "Probation", 1, "2025-02", "2025-02", 1, 60)],
    ),
    "claims_update_diff": (
        "claim_id claim_status rows_after",
        [("B1", "Pending", 0), ("B1", "Approved", 1)],
    ),
    "claims_vs_enrollment": (
        "facility_id difference verdict WHERE verdict <> 'no_enrollment'",
        [("FA", 2, "over"), ("FN", 0, "match"), ("lost", None, "no_claim")],
    ),
    "clone_isolation": (
        "* WHERE clone_rows <> prod_rows",
        [("raw_subsidy_claims", 0, 9)],
    ),
    "column_profile": (
        "present missing distinct_values min_value WHERE column_name = 'region'",
        [(3, 0, 2, "north")],
    ),
    "double_billing_recovery": ("*", [("FA", "2025-03", 2, "A3", 80, 70, 0)]),
    "duplicate_claim_groups": (
        "*",
        [("FA", "2025-03", 2, 2, "A3, A4"), ("FX", "2025-01", 2, 1, "X1, X1")],
    ),
    "duplicate_claim_rows": (
        "claim_id claimed_children",
        [("A3", "8"), ("A4", "7"), ("X1", "1"), ("X1", "2")],
    ),
    "enrollment_over_capacity": ("*", [("A", "2025-01", 10, 11, 1, 1)]),
    "expected_subsidy": (
        "operator_id variance WHERE expected_amount > 0",
        [("A", -10_880), ("N", -26_700)],
    ),
    "finding_lineage": (
        "source_file children_claimed month_total WHERE claim_month = '2025-03'",
        [("delivery.csv", 8, 15), ("late.csv", 7, 15)],
    ),
    "forced_reload": (
        "* WHERE load_step IN ('repeat', 'forced')",
        [("repeat", 0, 2, 2, 200), ("forced", 2, 4, 2, 400)],
    ),
    "funding_by_age_mix": ("region card_per_child", [("NORTH", 950), ("SOUTH", None)]),
    "funding_rollup": (
        "region operators funding WHERE rolled_up = 3",
        [("NORTH", 2, 680), ("SOUTH", 1, 60)],
    ),
    "impossible_enrollment_rows": ("enrollment_id issue", [("E3", "zero_enrolled")]),
    "inspection_corroboration": (
        "standing corroborates",
        [("CONFIRMED", True), ("CONFIRMED", False)],
    ),
    "inspection_month_context": (
        "month children_claimed verdict",
        [("2025-01", 12, "both"), ("2025-06", None, "unknown")],
    ),
    "join_fanout_check": (
        "* WHERE multiplies",
        [("facilities_inspections", 4, 2, 1, 2, 2, True)],
    ),
    "join_loss_report": (
        "outcome row_count amount WHERE table_name = 'raw_subsidy_claims'",
        [("assessable", 6, 500), ("no_capacity", 1, 300), ("no_operator", 2, 30)],
    ),
    "linked_group_audit": (
        "children_claimed verdict",
        [(children, "spare_elsewhere") for children in (18, 17, 15)],
    ),
    "linked_operator_groups": (
        "*",
        [("A", "A", 2, 30), ("B", "A", 2, 30), ("N", "N", 1, None)],
    ),
    "load_abort_on_error": (
        "rows_parsed rows_loaded first_error_line WHERE feed = 'subsidy_claims'",
        [(2, 0, 3), (2, 2, None), (1, 0, 2)],
    ),
    "mixed_date_normalisation": (
        "date_form parsed_date WHERE record_id = 'I2'",
        [("MM/DD/YYYY", date(2025, 6, 30))],
    ),
    "non_numeric_amounts": ("*", [("A2", "$110", "delivery.csv", 110)]),
    "not_assessable_operators": (
        "*",
        [("N", None, "Active", "missing", 1, 30, 300, 0)],
    ),
    "operator_extract_changes": ("*", [("A", False, "licensed_capacity", "10", "15")]),
    "orphan_records": ("record_id missing_key", [("FX", "gone"), ("E3", "lost")]),
    "overdue_follow_ups": (
        "inspection_id days_waited follow_up",
        [("I1", 166, "late")],
    ),
    "overwrite_misjudged_months": (
        "*",
        [("B", "2025-01", 6, 20, 5, "wrongly_accused")],
    ),
    "quarantine_resolution": (
        "file_id line_number latest_file_id resolution",
        [(1, 3, 2, "fixed"), (3, 2, 3, "open")],
    ),
    "region_type_summary": (
        "*",
        [("NORTH", "Private", 2, 2, 68, 10), ("SOUTH", "Private", 1, 1, 12, 20)],
    ),
    "restated_claims": ("claim_id original_children latest_children", [("X1", 1, 2)]),
    "source_file_quality": (
        "source_file row_count",
        [("delivery.csv", 8), ("late.csv", 1), ("delivery.csv", 3)],
    ),
    "stage_path_load": (
        "statement_number outcome field_1 error_character WHERE file_id <> 2",
        [
            (2, "loaded", "C1", None),
            (2, "rejected", None, 10),
            (1, "loaded", "C3", None),
            (3, "loaded", "A", None),
            (None, "unmatched", None, None),
        ],
    ),
    "top_excess_operators": ("*", [("A", "NORTH", 1, "Oak House", 3, 8)]),
    "value_domain_check": ("*", [("claim_status", "approved", 1, "Approved")]),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **_TABLES)


@pytest.fixture(scope="module")
def found(spark, example_dir) -> dict[str, Future]:
    """Return a result future per job. Jobs run concurrently because a single job leaves most cores idle."""

    def run_job(job_name: str) -> Counter:
        columns, _, condition = _EXPECTED_RESULTS[job_name][0].partition(" WHERE ")
        return collect_row_counts(
            get_all_jobs()[job_name](spark, example_dir).filter(condition or "true"),
            *columns.split(),
        )

    with ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in get_all_jobs()
            if name in _EXPECTED_RESULTS
        }


@pytest.mark.parametrize("name", _EXPECTED_RESULTS)
def test_job_output_matches_expected_rows(found, name):
    assert found[name].result() == Counter(_EXPECTED_RESULTS[name][1])


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        ("breach_profile", "operators_not_assessed", ("N", None, "Active", "missing")),
        (
            "enrollment_over_capacity",
            "enrollment_not_assessed",
            ("N", "2025-01", None, 30, 1),
        ),
    ],
)
def test_unassessable_rows_are_written_to_separate_table(
    spark, example_dir, out_dir, name, table, row
):
    get_all_jobs()[name](spark, example_dir, out_dir)
    assert collect_row_counts(Warehouse(spark, out_dir).read(table)) == {row: 1}


def test_claims_are_committed_per_quarter_with_latest_load_timestamp(
    spark, example_dir, warehouse, out_dir
):
    get_all_jobs()["claims_as_of"](spark, example_dir, out_dir)
    assert [
        (snapshot.version, snapshot.committed_at) for snapshot in warehouse.history()
    ] == [(2, _DECEMBER), (1, _FEBRUARY)]
