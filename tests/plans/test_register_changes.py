"""Test that incremental runs after register changes match a full build and preserve the keys of retained rows."""

from collections import Counter
from datetime import datetime
from functools import partial

import pytest

from rollcall.parallel import run_concurrently
from rollcall.plans.audit.refresh import MONTHLY_TOTALS, monthly_audit_refresh
from rollcall.plans.ingest.extracts import register_extract_merge
from rollcall.plans.star.builds import (
    dim_facility_upsert,
    dim_operator_history,
    fact_claims_build,
    fact_enrollment_build,
)
from rollcall.plans.star.funding import FUNDING_SUMMARY, funding_summary_refresh
from rollcall.plans.star.refresh import fact_claims_refresh
from rollcall.plans.star.tables import (
    DIM_FACILITY,
    DIM_OPERATOR,
    DIM_REGION,
    FACT_CLAIMS,
    FACT_ENROLLMENT,
)
from rollcall.plans.star.views import funding_by_region_view
from rollcall.session import clone_session
from rollcall.sources.schemas import OPERATORS
from rollcall.storage.warehouse import Warehouse
from tests.support.compare import (
    diff_against_sql,
    get_rewritten_partitions,
    collect_row_counts,
)
from tests.support.tables import (
    claim,
    enrolled,
    facility,
    license_change,
    operator,
    operator_line,
    upload,
    write_tables,
)

_MONTHS = {
    "moved": (1, 2, 3),
    "late": (2, 3, 4),
    "of_late": (1, 2, 3),
    "cut": (3, 4, 5),
    "gone": (1, 2, 3),
    "steady": (7, 8, 9),
}
_EVENTS = {
    "raw_subsidy_claims": [
        claim(site, f"2025-0{month}", 60, 600, _loaded_at=datetime(2025, month + 1, 5))
        for site, months in _MONTHS.items()
        for month in months
    ],
    "raw_enrollment": [
        enrolled(site, f"2025-0{months[0]}", "Infant", 5, enrollment_id=site)
        for site, months in _MONTHS.items()
    ],
    "license_changes": [
        license_change(1, "L", "2025-02-01", 20),
        license_change(2, "C", "2025-05-01", 100),
    ],
}
_BEFORE = {
    "raw_operators": [
        operator(name, 100 if name == "C" else 50, region=name) for name in "ABCGS"
    ],
    "raw_facilities": [
        *map(facility, ["moved", "of_late", "cut", "gone", "steady"], "ALCGS")
    ],
}
# One facility is reassigned and one arrives late. Operator L arrives late, C is updated and G is deleted with its facility.
_AFTER = {
    "raw_operators": [
        operator(name, 50, region="new" if name == "C" else name) for name in "ABCLS"
    ],
    "raw_facilities": [
        *map(facility, ["moved", "late", "of_late", "cut", "steady"], "BSLCS")
    ],
}
_JOBS = (
    monthly_audit_refresh,
    funding_summary_refresh,
    dim_operator_history,
    dim_facility_upsert,
    fact_claims_build,
    fact_enrollment_build,
)


@pytest.fixture(scope="module")
def before_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("before"), **_EVENTS, **_BEFORE)


@pytest.fixture(scope="module")
def after_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("after"), **_EVENTS, **_AFTER)


@pytest.fixture(scope="module")
def second_runs(spark, tmp_path_factory, before_dir, after_dir) -> dict:
    """Map each job to its (first snapshot, second snapshot, second result). The jobs run concurrently."""

    def run_twice(job, out_dir: str) -> tuple:
        job(spark, before_dir, out_dir)
        first_snapshot = Warehouse(spark, out_dir).snapshot()
        result = job(spark, after_dir, out_dir).toArrow()
        return first_snapshot, Warehouse(spark, out_dir).snapshot(), result

    runs = [
        partial(run_twice, job, str(tmp_path_factory.mktemp("out"))) for job in _JOBS
    ]
    return dict(zip(_JOBS, run_concurrently(spark, *runs), strict=True))


@pytest.mark.parametrize(
    ("run", "table"),
    [
        (monthly_audit_refresh, MONTHLY_TOTALS),
        (funding_summary_refresh, FUNDING_SUMMARY),
    ],
)
def test_unaffected_month_partitions_are_not_rewritten(second_runs, run, table):
    assert get_rewritten_partitions(table, *second_runs[run][:2]) == set(
        range(202501, 202506)
    )


def test_refresh_propagates_register_changes_to_both_fact_tables(
    spark, before_dir, after_dir, warehouse, out_dir
):
    fact_claims_refresh(spark, before_dir, out_dir)
    fact_enrollment_build(spark, before_dir, out_dir)
    before = warehouse.snapshot()
    fact_claims_refresh(spark, after_dir, out_dir)
    funding = funding_by_region_view(
        spark, after_dir, out_dir, view_prefix="refreshed_"
    ).toArrow()
    assert diff_against_sql(funding, "funding_by_region_view", after_dir) == ""
    assert funding["region"].to_pylist() == ["S", "B", "L", "NEW"]
    assert get_rewritten_partitions(FACT_CLAIMS, before, warehouse.snapshot()) == set(
        range(202501, 202506)
    )
    regions = (
        warehouse.read(FACT_ENROLLMENT)
        .join(warehouse.read(DIM_REGION), "region_key")
        .select("enrollment_id", "region")
    )
    assert dict(regions.collect()) == {
        "moved": "B",
        "of_late": "L",
        "cut": "NEW",
        "steady": "S",
    }


def test_extract_merge_adds_scd2_version_and_is_idempotent(
    spark, tmp_path, warehouse, out_dir
):
    input_dir = write_tables(
        tmp_path / "in",
        raw_operators=[operator("A", 50)],
        raw_facilities=[facility("F1", "A"), facility("F2", "A")],
        raw_subsidy_claims=[
            claim(site, month, 1)
            for site in ("F1", "F2", "F3")
            for month in ("2026-02", "2026-03")
        ],
        license_changes=[license_change(9, "A", "2026-02-02", 99)],
        facility_changes=[
            facility(site, "N", change_id=n, received_at=datetime(2026, 1, 9))
            for n, site in enumerate(["F2", "F3"])
        ],
        stage_files=[
            upload(
                1,
                "operators.csv",
                operator_line("A", 40),
                operator_line("N", 7),
                "ragged",
                feed=OPERATORS,
            )
        ],
    )
    versions = collect_row_counts(
        register_extract_merge(spark, input_dir, out_dir),
        "operator_id",
        "licensed_capacity",
        "claim_rows",
    )
    assert versions == Counter([("A", 50, 1), ("A", 40, 1), ("N", 7, 4)])
    merged = warehouse.snapshot().tables
    register_extract_merge(spark, input_dir, out_dir)
    assert all(
        warehouse.snapshot().tables[name] == merged[name]
        for name in (DIM_OPERATOR, DIM_FACILITY, FACT_CLAIMS)
    )


def test_single_license_change_rewrites_one_dimension_bucket(
    spark, tmp_path, warehouse, out_dir
):
    operators = [operator(f"OP{number}") for number in range(100)]
    input_dir = write_tables(
        tmp_path / "in",
        raw_operators=operators,
        license_changes=[license_change(1, "OP7", "2025-03-01", 9)],
    )
    assert dim_operator_history(spark, input_dir, out_dir).count() == 101
    initial, merged = (
        set(warehouse.snapshot(version).tables[DIM_OPERATOR].folders)
        for version in (1, 2)
    )
    assert (len(initial - merged), len(initial)) == (1, 16)


def test_fact_table_has_one_file_per_partition_after_shuffle_join(
    shuffling, sample_dir, warehouse, out_dir
):
    fact_claims_build(
        clone_session(
            shuffling, {"spark.sql.adaptive.coalescePartitions.enabled": False}
        ),
        sample_dir,
        out_dir,
    )
    assert len(warehouse.read(FACT_CLAIMS).inputFiles()) == len(
        warehouse.snapshot().tables[FACT_CLAIMS].partitions
    )
