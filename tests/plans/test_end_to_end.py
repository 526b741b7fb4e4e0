from collections import Counter

from rollcall.plans.audit.refresh import MONTHLY_TOTALS, monthly_audit_refresh
from rollcall.plans.end_to_end import files_to_audit
from rollcall.plans.ingest.loader import QUARANTINE
from rollcall.plans.ingest.loads import load_files
from rollcall.plans.star.funding import FUNDING_SUMMARY, funding_summary_refresh
from rollcall.plans.star.refresh import fact_claims_refresh
from rollcall.plans.star.tables import FACT_CLAIMS
from rollcall.sources.schemas import FACILITIES, OPERATORS
from rollcall.storage.warehouse import Snapshot
from tests.support.compare import (
    get_rewritten_partitions,
    collect_row_counts,
    values_of,
)
from tests.support.faults import stopped_at_commit
from tests.support.tables import (
    claim_line,
    facility_line,
    operator_line,
    upload,
    write_tables,
)


def test_pipeline_resumes_after_last_committed_layer_and_processes_new_files(
    spark, tmp_path, warehouse, out_dir
):
    claims = [
        claim_line(f"C{month}", 12, month=f"2026-0{month}") for month in (1, 2, 3)
    ]
    uploads = [
        upload(1, "operators.csv", operator_line("OP1", 10), feed=OPERATORS),
        upload(2, "facilities.csv.gz", facility_line("F1", "OP1"), feed=FACILITIES),
        upload(3, "claims.csv", *claims, "ragged"),
    ]
    source_dir = write_tables(tmp_path / "in", stage_files=uploads)
    with stopped_at_commit("BUILD star"):
        files_to_audit(spark, source_dir, out_dir)
    for _ in range(2):
        assert collect_row_counts(files_to_audit(spark, source_dir, out_dir)) == {
            ("OP1", "Oak House", "NORTH", 10, 3, 12, 6): 1
        }
    assert [commit.statement.split()[0] for commit in warehouse.history()] == [
        "EXPOSE",
        "BUILD",
        "LOAD",
    ]
    assert values_of(warehouse.read(QUARANTINE), "rejected_record") == ["ragged"]

    before = warehouse.snapshot()
    uploads.append(upload(5, "april.csv", claim_line("C4", 1, month="2026-04")))
    files_to_audit(spark, write_tables(tmp_path / "in", stage_files=uploads), out_dir)
    assert get_rewritten_partitions(FACT_CLAIMS, before, warehouse.snapshot()) == {
        202604
    }

    capacity_increase = upload(
        4, "operators.csv", operator_line("OP1", 12), feed=OPERATORS
    )
    assert files_to_audit(
        spark,
        write_tables(tmp_path / "in", stage_files=[*uploads, capacity_increase]),
        out_dir,
    ).isEmpty()


def test_claim_deletions_in_corrected_file_propagate_to_all_refreshed_tables(
    spark, tmp_path, warehouse, out_dir
):
    landing_dir = str(tmp_path / "landing")

    def load_and_refresh(*uploads: dict) -> Snapshot:
        load_files(
            spark, write_tables(tmp_path / "in", stage_files=uploads), landing_dir
        )
        for refresh in (
            monthly_audit_refresh,
            fact_claims_refresh,
            funding_summary_refresh,
        ):
            refresh(spark, landing_dir, out_dir)
        return warehouse.snapshot()

    before = load_and_refresh(
        upload(1, "operators.csv", operator_line("OP1", 10), feed=OPERATORS),
        upload(2, "facilities.csv", facility_line("F1", "OP1"), feed=FACILITIES),
        upload(
            3,
            "winter.csv",
            claim_line("C1", 90, month="2026-01"),
            claim_line("C2", 90, month="2026-02"),
        ),
        upload(4, "spring.csv", claim_line("C3", 7, month="2026-03")),
    )
    after = load_and_refresh(
        upload(5, "winter.csv", claim_line("C1", 9, month="2026-01"))
    )
    child_count_columns = {
        MONTHLY_TOTALS: "children_claimed",
        FACT_CLAIMS: "claimed_children",
        FUNDING_SUMMARY: "total_children_claimed",
    }
    for table, column in child_count_columns.items():
        assert collect_row_counts(after.read(table), "date_key", column) == Counter(
            [(202601, 9), (202603, 7)]
        )
        assert get_rewritten_partitions(table, before, after) == {202601, 202602}
