import pytest

from rollcall.plans.audit.breaches import operator_monthly_claims
from rollcall.plans.ingest.loads import landing_load
from rollcall.plans.versions.maintenance import delete_rows
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import FACILITIES, OPERATORS
from tests.support.compare import collect_row_counts
from tests.support.tables import (
    claim_line,
    facility_line,
    operator_line,
    upload,
    write_tables,
)


def test_jobs_read_latest_dimension_records_and_all_claims(spark, tmp_path, out_dir):
    uploads = [
        upload(
            1,
            "new.csv",
            operator_line("OP1", 8),
            operator_line("OP1", 9),
            feed=OPERATORS,
            day=9,
        ),
        upload(
            2,
            "old.csv",
            operator_line("OP1", 50),
            operator_line("NULL", 50),
            feed=OPERATORS,
        ),
        upload(
            3,
            "sites.csv",
            facility_line("F1", "OP1"),
            facility_line("F1", "OP1"),
            feed=FACILITIES,
        ),
        upload(4, "claims.csv", claim_line("C1"), claim_line("C1")),
    ]
    landing_load(spark, write_tables(tmp_path / "in", stage_files=uploads), out_dir)
    monthly_df = operator_monthly_claims(spark, out_dir)
    assert collect_row_counts(
        monthly_df, "operator_id", "licensed_capacity", "children_claimed"
    ) == {("OP1", 9, 20): 1}


def test_current_dimension_is_materialized_per_load_and_never_stale(
    spark, tmp_path, out_dir
):
    march_upload = upload(
        1, "march.csv", operator_line("OP1", 8), operator_line("OP2", 5), feed=OPERATORS
    )
    april_upload = upload(
        2, "april.csv", operator_line("OP1", 9), feed=OPERATORS, day=9
    )
    landing_load(
        spark, write_tables(tmp_path / "first", stage_files=[march_upload]), out_dir
    )
    landing_load(
        spark,
        write_tables(tmp_path / "second", stage_files=[march_upload, april_upload]),
        out_dir,
    )
    current_df = Landing(spark, out_dir).operators
    assert set(collect_row_counts(current_df, "operator_id", "licensed_capacity")) == {
        ("OP1", "9"),
        ("OP2", "5"),
    }
    assert all("/raw_operators_current/" in file for file in current_df.inputFiles())

    delete_rows(spark, out_dir, OPERATORS.table, "_source_file = 'april.csv'")
    current_df = Landing(spark, out_dir).operators
    assert set(collect_row_counts(current_df, "operator_id", "licensed_capacity")) == {
        ("OP1", "8"),
        ("OP2", "5"),
    }


def test_only_change_feeds_and_aliases_are_optional(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    assert landing.license_changes.isEmpty()
    with pytest.raises(Exception, match="raw_operators.parquet"):
        landing.table(OPERATORS.table)
