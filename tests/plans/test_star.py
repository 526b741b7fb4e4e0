"""Test how the persisted star schema is updated when its source data changes."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.checks import IntegrityError
from rollcall.plans.star.builds import (
    dim_date,
    dim_facility,
    dim_facility_upsert,
    dim_operator_history,
    dim_operator_initial,
    dimension_build,
    fact_claims_build,
    fact_enrollment_build,
    fact_key_resolution,
)
from rollcall.plans.star.dimensions import verify_dimensions
from rollcall.plans.star.facts import flagged_claims, write_claims_fact
from rollcall.plans.star.funding import FUNDING_SUMMARY, funding_summary_refresh
from rollcall.plans.star.model import open_star
from rollcall.plans.star.refresh import fact_claims_refresh, fact_late_change_rekey
from rollcall.plans.star.tables import (
    DIM_FACILITY,
    DIM_OPERATOR,
    FACT_CLAIMS,
    FACT_ENROLLMENT,
    LICENSE_CHANGES_QUARANTINE,
)
from rollcall.plans.star.views import capacity_audit_view, funding_by_region_view
from rollcall.sources.landing import Landing
from tests.support.compare import (
    get_rewritten_partitions,
    collect_row_counts,
    values_of,
)
from tests.support.tables import (
    claim,
    enrolled,
    facility,
    license_change,
    operator,
    write_tables,
)

_EARLY = datetime(2025, 6, 1)
_LATE = datetime(2026, 2, 1)


def _make_tables(**extra_rows: list[dict]) -> dict[str, list[dict]]:
    """Build synthetic tables with two operators and a claim for an unregistered facility, plus any extra rows."""
    tables = {
        "raw_operators": [
            operator("A", 50, region="north"),
            operator("B", 50, region="south"),
        ],
        "raw_facilities": [facility("FA", "A"), facility("FB", "B")],
        "raw_subsidy_claims": [
            *(
                claim("FA", f"2025-0{month}", 45, 900, _loaded_at=_EARLY)
                for month in range(1, 6)
            ),
            claim("FB", "2025-01", 10, 100, _loaded_at=_EARLY),
            claim("FC", "2025-02", 10, 100, _loaded_at=_EARLY),
        ],
        "raw_enrollment": [
            enrolled("FA", "2024-12", "Infant", 5),
            enrolled("FA", "2025-04", "Infant", 5),
        ],
    }
    return {
        name: tables.get(name, []) + extra_rows.get(name, [])
        for name in tables | extra_rows
    }


@pytest.fixture
def source(tmp_path):
    return lambda **extra_rows: write_tables(
        tmp_path / "in", **_make_tables(**extra_rows)
    )


def _get_operator_keys(versions: DataFrame) -> dict:
    return {
        (row.operator_id, str(row.valid_from)): row.operator_key
        for row in versions.collect()
    }


def test_operator_surrogate_keys_are_stable_and_never_reused(
    spark, source, warehouse, out_dir
):
    initial_keys = _get_operator_keys(dim_operator_initial(spark, source(), out_dir))
    changes = [
        license_change(1, "A", "2025-03-01", 40),
        license_change(2, "unlisted", "2025-03-01", 40),
    ]
    merged_keys = _get_operator_keys(
        dim_operator_history(spark, source(license_changes=changes * 2), out_dir)
    )
    assert initial_keys.items() < merged_keys.items()
    assert (
        _get_operator_keys(
            dim_operator_history(spark, source(license_changes=changes), out_dir)
        )
        == merged_keys
    )
    assert values_of(warehouse.read(LICENSE_CHANGES_QUARANTINE), "change_id") == [2]

    dim_operator_history(
        spark,
        source(license_changes=[license_change(3, "A", "2025-03-01", 50)]),
        out_dir,
    )
    assert _get_operator_keys(warehouse.read(DIM_OPERATOR)) == initial_keys
    updated = dim_operator_history(
        spark,
        source(license_changes=[license_change(4, "A", "2025-03-01", 30)]),
        out_dir,
    )
    assert _get_operator_keys(updated)["A", "2025-03-01"] not in merged_keys.values()


def test_facility_upsert_preserves_surrogate_keys_and_assigns_new_keys_sequentially(
    spark, source, out_dir
):
    def make_change(change_id: int, facility_id: str, city: str) -> dict:
        return {
            "change_id": change_id,
            "facility_id": facility_id,
            "city": city,
            "received_at": _LATE,
        }

    keys = dict(
        dim_facility(spark, source(), out_dir)
        .select("facility_id", "facility_key")
        .collect()
    )
    assert sorted(keys.values()) == [1, 2]
    changes = [make_change(5, "FA", "tarn"), make_change(6, "FN", "orrel")]
    merged = dim_facility_upsert(spark, source(facility_changes=changes), out_dir)
    assert collect_row_counts(merged, "facility_key", "city", "action") == Counter(
        [
            (keys["FA"], "Tarn", "overwritten"),
            (keys["FB"], None, "kept"),
            (3, "Orrel", "inserted"),
        ]
    )
    duplicate_and_stale_dir = source(
        facility_changes=[changes[1], make_change(1, "FA", "elsewhere")]
    )
    assert collect_row_counts(
        dim_facility_upsert(spark, duplicate_and_stale_dir, out_dir)
    ) == collect_row_counts(merged)


def test_late_license_change_rekeys_only_affected_partitions_in_both_fact_tables(
    spark, source, warehouse, out_dir
):
    fact_enrollment_build(spark, source(), out_dir)
    fact_claims_build(spark, source(), out_dir)
    assert collect_row_counts(warehouse.read("unresolved_keys")) == {(7, 1, 1, 0): 1}
    assert capacity_audit_view(spark, source(), out_dir, view_prefix="late_").isEmpty()
    before = warehouse.snapshot()

    rekeyed = fact_late_change_rekey(
        spark,
        source(license_changes=[license_change(1, "A", "2025-02-15", 40)]),
        out_dir,
    )
    assert values_of(rekeyed.filter("is_breach AND NOT was_breach"), "claim_month") == [
        "2025-03",
        "2025-04",
        "2025-05",
    ]
    assert get_rewritten_partitions(FACT_CLAIMS, before, warehouse.snapshot()) == {
        202503,
        202504,
        202505,
    }
    assert get_rewritten_partitions(FACT_ENROLLMENT, before, warehouse.snapshot()) == {
        202504
    }
    assert collect_row_counts(spark.table("late_v_capacity_audit")) == {
        ("A", None, "NORTH", 40, 3, 45, 15, 300.0): 1
    }


def test_refresh_loads_new_claims_and_resolves_late_arriving_facilities(
    spark, source, warehouse, out_dir
):
    spark.sql("CREATE DATABASE IF NOT EXISTS policy")
    fact_claims_refresh(
        spark,
        source(license_changes=[license_change(1, "C", "2025-02-01", 5)]),
        out_dir,
    )
    assert (
        funding_by_region_view(spark, source(), out_dir, view_prefix="policy.").count()
        == 2
    )
    before = warehouse.snapshot()

    updated_dir = source(
        raw_operators=[operator("C", 50, region="east")],
        raw_facilities=[facility("FC", "C")],
        raw_subsidy_claims=[claim("FB", "2025-01", 10, 300, _loaded_at=_LATE)],
    )
    months = fact_claims_refresh(spark, updated_dir, out_dir).filter("reloaded")
    assert collect_row_counts(
        months, "date_key", "has_operator", "duplicate_grain_rows"
    ) == {(202501, 3, 2): 1, (202502, 2, 0): 1}
    assert get_rewritten_partitions(FACT_CLAIMS, before, warehouse.snapshot()) == {
        202501,
        202502,
    }
    assert values_of(
        warehouse.read(DIM_OPERATOR).filter("operator_id = 'C'"), "licensed_capacity"
    ) == [5, 50]
    assert warehouse.read(LICENSE_CHANGES_QUARANTINE).isEmpty()
    funding = spark.newSession().table("policy.v_funding_by_region")
    assert dict(funding.select("region", "funding_per_child").collect()) == {
        "NORTH": 20,
        "SOUTH": 20,
        "EAST": 10,
    }
    assert fact_claims_refresh(spark, updated_dir, out_dir).filter("reloaded").isEmpty()


def test_corrupt_dimension_fails_validation_and_rebuild_drops_fact_tables(
    spark, source, warehouse, out_dir
):
    open_star(spark, source(), out_dir)
    with warehouse.transaction("DAMAGE") as tx:
        tx.append(
            DIM_OPERATOR,
            tx.read(DIM_OPERATOR).withColumn(
                "operator_key", F.expr("operator_key + 1000")
            ),
        )
    with pytest.raises(IntegrityError, match="broken operator history"):
        fact_key_resolution(spark, source(), out_dir)
    with pytest.raises(IntegrityError, match="broken operator history"):
        fact_claims_build(spark, source(), out_dir)
    claims = Landing(spark, source()).claims
    with pytest.raises(
        IntegrityError, match="expected 7 rows, found 13"
    ), warehouse.transaction("BUILD") as tx:
        write_claims_fact(tx, claims, flagged_claims(claims))

    dimension_build(spark, source(), out_dir)
    assert not warehouse.has(FACT_CLAIMS)
    with pytest.raises(
        IntegrityError, match="repeated facility_id"
    ), warehouse.transaction("DAMAGE") as tx:
        tx.append(DIM_FACILITY, tx.read(DIM_FACILITY))
        verify_dimensions(tx)


def test_funding_summary_rewrites_only_partitions_with_new_claims(
    spark, source, warehouse, out_dir
):
    funding_summary_refresh(spark, source(), out_dir)
    before = warehouse.snapshot()
    updated_dir = source(
        raw_subsidy_claims=[claim("FB", "2025-03", 10, 300, _loaded_at=_LATE)]
    )
    summary = funding_summary_refresh(spark, updated_dir, out_dir)
    assert collect_row_counts(summary.filter("refreshed"), "region", "claim_month") == {
        ("SOUTH", "2025-03"): 1
    }
    assert collect_row_counts(
        funding_summary_refresh(spark, updated_dir, out_dir)
    ) == collect_row_counts(summary)
    assert get_rewritten_partitions(FUNDING_SUMMARY, before, warehouse.snapshot()) == {
        202503
    }


def test_date_dimension_fills_gaps_and_reports_invalid_months(
    spark, source, warehouse, out_dir
):
    data_dir = source(
        raw_subsidy_claims=[claim("FA", "2024-11", 1), claim("FA", "2025/07", 1)]
    )
    dates = dim_date(spark, data_dir, out_dir, fill_gaps=True)
    assert values_of(dates, "date_key") == [202411, 202412, *range(202501, 202506)]
    assert collect_row_counts(dates.filter("date_key = 202412")) == {
        (202412, "2024-12", 2024, 12, "Dec", "Q4"): 1
    }
    assert collect_row_counts(warehouse.read("invalid_months")) == {("2025/07", 1): 1}
