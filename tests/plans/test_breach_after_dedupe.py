"""Tests for breaches added or removed by claim deduplication. All rows, including edge cases, are synthetic."""

from collections import Counter
from datetime import datetime

from rollcall.plans.audit.breaches import breach_after_dedupe
from tests.support.compare import get_executed_plan, collect_row_counts
from tests.support.tables import claim, facility, operator, write_tables
from tests.support.tasks import count_shuffled_rows

_LATER = datetime(2026, 1, 1)


def test_months_within_capacity_are_not_reaggregated(shuffling, tmp_path):
    facility_ids = [f"F{index}" for index in range(50)]
    claims = [
        claim(facility_id, f"2025-{month:02d}", 60 if facility_id == "F0" else 40)
        for facility_id in facility_ids
        for month in range(1, 13)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_operators=map(operator, facility_ids),
        raw_facilities=map(facility, facility_ids, facility_ids),
        raw_subsidy_claims=claims,
    )
    assert count_shuffled_rows(shuffling, breach_after_dedupe, data_dir) < 5 * len(
        claims
    )


def test_source_file_column_is_pruned(shuffling, empty_dir):
    assert "_source_file" not in get_executed_plan(
        breach_after_dedupe(shuffling, empty_dir)
    )


def test_breach_counts_per_dedupe_strategy_handle_edge_cases_and_duplicates(
    either_join, tmp_path
):
    claims = [
        *[claim("copied", "2025-01", 30)] * 2,
        claim("offset", "2025-01", 60),
        claim("offset", "2025-01", -20, claim_status="Rejected"),
        claim("moved", "2025-01", 60, claim_id="M"),
        claim(None, "2025-02", 10, claim_id="M", _loaded_at=_LATER),
        claim("tied", "2025-01", 60, "9", claim_id="T"),
        claim("tied", "2025-01", 60, "10", claim_id="T", claim_status="Rejected"),
        claim("double", "2025-01", None, claim_id="D1"),
        claim("double", "2025-01", 60, claim_id="D2"),
        claim("undated", None, 60),
        claim("undated", "2025-01", 10),
        *(claim("steady", month, 60) for month in ("", "2025-01", "soon", None)),
        claim("steady", "2025-02", 10),
        claim("no status", "2025-01", 60, claim_status=None),
        *(
            claim(facility_id, "2025-01", 30)
            for facility_id in ("east", "west", "listed twice")
        ),
        *(
            claim(facility_id, "2025-02", 60)
            for facility_id in (
                "listed twice",
                "unknown capacity",
                "ownerless",
                "unlisted",
            )
        ),
    ]
    case_ids = [
        "copied",
        "offset",
        "moved",
        "tied",
        "double",
        "undated",
        "steady",
        "no status",
        "listed twice",
    ]
    operator_by_facility = {
        "east": "two sites",
        "west": "two sites",
        "unknown capacity": "unknown capacity",
        "ownerless": None,
    }
    data_dir = write_tables(
        tmp_path,
        raw_operators=[
            *map(operator, [*case_ids, "listed twice", "two sites"]),
            operator("unknown capacity", None),
        ],
        raw_facilities=[
            *map(facility, case_ids, case_ids),
            *map(facility, operator_by_facility, operator_by_facility.values()),
        ],
        raw_subsidy_claims=claims,
    )
    assert collect_row_counts(breach_after_dedupe(either_join, data_dir)) == Counter(
        [
            ("copied", 1, 0, 0, False),
            ("offset", 0, 0, 1, False),
            ("moved", 1, 0, 0, False),
            ("tied", 1, 1, 1, False),
            ("double", 1, 1, 0, False),
            ("undated", 1, 1, 1, False),
            ("steady", 4, 4, 4, True),
            ("no status", 1, 1, 0, False),
            ("two sites", 1, 1, 1, False),
            ("listed twice", 2, 2, 2, False),
        ]
    )
