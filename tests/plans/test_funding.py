"""Tests for funding summary counts and shuffle volume. All rows, including edge cases, are synthetic."""

from collections import Counter
from datetime import datetime

import pytest

from rollcall.plans.star.funding import funding_rollup, funding_summary_refresh
from tests.support.compare import diff_against_sql, collect_row_counts
from tests.support.tables import claim, facility, operator, write_tables
from tests.support.tasks import count_shuffled_rows

_EARLY = datetime(2025, 6, 1)
_SITES = [f"F{index}" for index in range(50)]
_MONTHLY_CLAIMS = [
    claim(facility_id, f"2025-{month:02d}", 10, 100)
    for facility_id in _SITES
    for month in range(1, 13)
]


@pytest.fixture
def regular_dir(tmp_path) -> str:
    return write_tables(
        tmp_path,
        raw_operators=map(operator, _SITES),
        raw_facilities=map(facility, _SITES, _SITES),
        raw_subsidy_claims=_MONTHLY_CLAIMS,
    )


@pytest.fixture
def odd_dir(tmp_path, monkeypatch) -> str:
    """Write tables with nulls, duplicates, orphan keys and a 1,000-claim facility always detected as a hot key."""
    monkeypatch.setattr("rollcall.operators.joins._PROBE_FRACTION", 1.0)
    operator_by_facility = {
        "agency": "A",
        "annex": "A",
        "lone": "B",
        "other": "C",
        "nowhere": "D",
        "ownerless": None,
        "lost": "X",
    }
    return write_tables(
        tmp_path,
        raw_operators=[
            operator("A", region="north", operator_type="Private"),
            operator("B", region=" Nrth", operator_type="Private"),
            operator("C", region="NORTH"),
            operator("D"),
        ],
        raw_facilities=map(
            facility, operator_by_facility, operator_by_facility.values()
        ),
        region_aliases=[{"spelling": "NRTH", "region": "NORTH"}],
        raw_subsidy_claims=[
            *(
                claim("agency", "2025-01", 1, "9999999999.99", _loaded_at=_EARLY)
                for _ in range(1000)
            ),
            *(
                claim(facility_id, "2025-01", 10, "$1,000.005")
                for facility_id in (*operator_by_facility, "unlisted", None)
            ),
            *[claim("annex", "2025-02", 5, 50, _loaded_at=_EARLY)] * 2,
            claim("agency", "2025-04", 0, 10),
            claim("lone", "2026-01", None, "n/a"),
            claim("lone", "2025-07", 10, 100, claim_status=None),
            *(
                claim("other", month, 10, 100)
                for month in (None, "", "2025-13", "2024-12")
            ),
        ],
    )


@pytest.fixture
def listed_twice_dir(tmp_path) -> str:
    """Write tables with a duplicate facility and an operator that appears twice in one region and once in another."""
    return write_tables(
        tmp_path,
        raw_operators=[
            *(operator("A", region=region) for region in "NNS"),
            operator("B", region="S"),
        ],
        raw_facilities=map(facility, ["FA", "FB", "FB"], "ABB"),
        raw_subsidy_claims=[
            claim(facility_id, month, 10, 100)
            for facility_id in ("FA", "FB")
            for month in ("2025-01", "2025-04")
        ],
    )


def test_summary_shuffles_claims_once_for_single_facility_operators(
    shuffling, regular_dir
):
    assert count_shuffled_rows(
        shuffling, funding_summary_refresh, regular_dir
    ) < 2.5 * len(_MONTHLY_CLAIMS)


def test_summary_preaggregates_hot_facility_before_shuffle(shuffling, odd_dir):
    assert count_shuffled_rows(shuffling, funding_summary_refresh, odd_dir) < 200


def test_summary_counts_duplicate_operator_and_facility_rows(
    either_join, listed_twice_dir
):
    january_df = funding_summary_refresh(either_join, listed_twice_dir).filter(
        "claim_month = '2025-01'"
    )
    actual = collect_row_counts(
        january_df, "region", "operators", "facilities", "total_funding"
    )
    assert actual == Counter([("N", 2, 2, 200), ("S", 2, 3, 300)])


def test_rollup_does_not_shuffle_operators_per_subtotal(shuffling, regular_dir):
    assert count_shuffled_rows(shuffling, funding_rollup, regular_dir) < 2.5 * len(
        _MONTHLY_CLAIMS
    )


@pytest.mark.parametrize(
    ("tables", "operators"), [("odd_dir", 4), ("listed_twice_dir", 2), ("empty_dir", 0)]
)
def test_rollup_counts_distinct_operators_per_subtotal(
    either_join, request, tables, operators
):
    data_dir = request.getfixturevalue(tables)
    rollup_df = funding_rollup(either_join, data_dir)
    assert diff_against_sql(rollup_df.toArrow(), "funding_rollup", data_dir) == ""
    assert collect_row_counts(rollup_df.filter("rolled_up = 7"), "operators") == {
        (operators,): 1
    }
