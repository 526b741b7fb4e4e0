"""Test the state of warehouse tables after repeated and interrupted loads."""

from collections import Counter

import pytest

from rollcall.operators.checks import IntegrityError
from rollcall.plans.ingest.corrections import claims_upsert, corrected_file_reload
from rollcall.plans.ingest.ledger import LEDGER
from rollcall.plans.ingest.loader import HISTORY, QUARANTINE, landing_rows
from rollcall.plans.ingest.loads import (
    claims_load_quarantine,
    landing_load,
    load_files,
    load_history,
    load_once_ledger,
    load_skip_file,
    run_load,
)
from rollcall.plans.ingest.policies import LoadOptions, OnError
from rollcall.plans.profiling.values import typed_claims_quarantine
from rollcall.plans.versions.maintenance import restore_version
from rollcall.sources.schemas import CLAIMS
from rollcall.storage.warehouse import Warehouse
from tests.support.compare import collect_row_counts, values_of
from tests.support.faults import stopped_at_commit
from tests.support.tables import claim, claim_line, upload, write_tables

# Synthetic claims, four deliberately corrupted: two have the wrong column count and two only fail type casting.
_BROKEN_FILE = (
    claim_line("C1"),
    "C2,F1,2026-01,many,100.00,2026-02-01,Approved",
    "C3,F1,2026-01,10,100.00,Approved",
    claim_line("C4") + ",surplus",
    "C5,F1,2026-01,10,100.00,some day,Approved",
    'C6,F1,2026-01,,"1,100.00",2026-02-01,Approved',
)


@pytest.fixture
def source(tmp_path):
    """Return a function that overwrites the input directory with the given uploads and tables."""
    return lambda *uploads, **tables: write_tables(
        tmp_path / "in", stage_files=uploads, **tables
    )


def _get_loaded_claim_ids(warehouse: Warehouse) -> list[str]:
    return values_of(warehouse.read(CLAIMS.table), "claim_id")


def test_quarantines_malformed_records_on_load_and_cast_failures_downstream(
    spark, source, warehouse, out_dir
):
    input_dir = source(upload(1, "broken.csv", *_BROKEN_FILE))
    first_run = collect_row_counts(claims_load_quarantine(spark, input_dir, out_dir))
    assert (
        collect_row_counts(claims_load_quarantine(spark, input_dir, out_dir))
        == first_run
    )
    assert collect_row_counts(
        warehouse.read(QUARANTINE).dropna(),
        "source_file",
        "line_number",
        "rejected_record",
    ) == Counter(
        [("broken.csv", 4, _BROKEN_FILE[2]), ("broken.csv", 5, _BROKEN_FILE[3])]
    )

    typed_claims_quarantine(spark, out_dir, out_dir)
    assert collect_row_counts(
        warehouse.read("typed_claims"), "claim_id", "claimed_children"
    ) == {("C1", 10): 1}
    quarantined = warehouse.read("typed_claims_quarantine")
    assert collect_row_counts(
        quarantined, "claim_id", "outcome", "failed_columns", "raw.claimed_children"
    ) == Counter(
        [
            ("C2", "uncastable", "claimed_children", "many"),
            ("C5", "uncastable", "submitted_date", "10"),
            ("C6", "incomplete", None, None),
        ]
    )


def test_load_is_atomic_and_idempotent(spark, source, warehouse, out_dir):
    valid = upload(1, "a.csv", claim_line("A"))
    malformed = upload(2, "broken.csv", *_BROKEN_FILE)
    landing_load(spark, source(valid, malformed), out_dir)
    input_dir = source(
        valid,
        malformed,
        upload(3, "a.csv", claim_line("A")),
        upload(4, "b.csv.gz", claim_line("B")),
    )
    with stopped_at_commit("LOAD"):
        landing_load(spark, input_dir, out_dir)
    assert _get_loaded_claim_ids(warehouse) == ["A"]

    landing_load(spark, input_dir, out_dir)
    version = warehouse.version
    landing_load(spark, input_dir, out_dir)
    assert (_get_loaded_claim_ids(warehouse), warehouse.version) == (
        ["A", "B"],
        version,
    )
    assert collect_row_counts(
        warehouse.read(HISTORY).filter("refused"), "file_name", "first_error_line"
    ) == {("broken.csv", 4): 1}


def test_backlog_is_committed_in_batches_of_whole_days(
    spark, source, warehouse, out_dir
):
    days = {"A": 0, "B": 1, "C": 2, "D": 2.5, "E": 2.9}
    uploads = [
        upload(n, f"{name}.csv", claim_line(name), day=day)
        for n, (name, day) in enumerate(days.items())
    ]
    duplicate = upload(9, "A.csv", claim_line("A"))
    run_load(
        spark,
        source(*uploads, duplicate),
        out_dir,
        LoadOptions(on_error="ABORT_DAY", commit_files=2),
    )
    ids_by_version = [
        "".join(values_of(snapshot.read(CLAIMS.table), "claim_id"))
        for snapshot in warehouse.history()
    ]
    assert ids_by_version == ["ABCDE", "ABCDE", "AB"]
    assert collect_row_counts(warehouse.read(LEDGER), "action") == {
        ("loaded",): 5,
        ("skipped",): 1,
    }


def test_load_can_be_rerun_after_rollback(spark, source, warehouse, out_dir):
    input_dir = source(upload(1, "a.csv", claim_line("A")))
    load_history(spark, input_dir, out_dir)
    restore_version(spark, out_dir, 0)
    assert not warehouse.has(CLAIMS.table)
    load_history(spark, input_dir, out_dir)
    assert _get_loaded_claim_ids(warehouse) == ["A"]


def test_aborted_statement_loads_nothing_until_error_policy_is_relaxed(
    spark, source, warehouse, out_dir
):
    input_dir = source(
        upload(1, "a.csv", claim_line("A")), upload(2, "broken.csv", *_BROKEN_FILE)
    )
    for _ in range(2):
        report = load_files(spark, input_dir, out_dir, on_error="ABORT_STATEMENT")
        assert collect_row_counts(report, "status", "files", "rows_refused") == {
            ("LOAD_FAILED", 2, 7): 1
        }
        assert _get_loaded_claim_ids(warehouse) == []
    load_files(spark, input_dir, out_dir, on_error="SKIP_FILE_3")
    assert _get_loaded_claim_ids(warehouse) == ["A", "C1", "C2", "C5", "C6"]


def test_skipped_duplicate_does_not_extend_ledger_retention_across_runs(
    spark, source, warehouse, out_dir
):
    copies = [
        upload(number, "a.csv", claim_line("A"), day=day)
        for number, day in enumerate([0, 64, 64.01, 100, 130])
    ]
    load_once_ledger(spark, source(*copies[:2]), out_dir)
    ledger = load_once_ledger(spark, source(*copies), out_dir)
    assert dict(ledger.select("file_id", "duplicate_of").collect()) == {
        0: None,
        1: 0,
        2: None,
        3: 2,
        4: None,
    }
    assert _get_loaded_claim_ids(warehouse) == ["A"] * 3


def test_corrected_file_replaces_only_its_rows_in_one_commit(
    either_join, source, warehouse, out_dir
):
    originals = [
        upload(1, "a.csv", claim_line("A1"), claim_line("A2")),
        upload(2, "b.csv", claim_line("A1")),
    ]
    corrected_file_reload(either_join, source(*originals), out_dir)
    version = warehouse.version
    reuploads = [
        upload(3, "a.csv", claim_line("A3"), "ragged"),
        upload(4, "b.csv", claim_line("outdated"), day=0),
    ]
    claims = corrected_file_reload(either_join, source(*originals, *reuploads), out_dir)
    assert collect_row_counts(claims, "source_file", "claim_id") == Counter(
        [("a.csv", "A3"), ("b.csv", "A1")]
    )
    assert warehouse.version == version + 1


def test_upsert_keeps_latest_upload_regardless_of_merge_order(
    spark, source, warehouse, out_dir
):
    existing = [
        claim("F1", "2025-01", 1, claim_id="kept"),
        claim("F1", "2025-02", 1, claim_id="restated"),
    ]
    newer = upload(
        5,
        "new.csv",
        claim_line("restated", 30),
        claim_line("new", 30),
        claim_line("NULL"),
    )
    older = upload(1, "old.csv", claim_line("restated", 20), claim_line("new", 20))
    claims_upsert(spark, source(newer, raw_subsidy_claims=existing), out_dir)
    merged = claims_upsert(
        spark, source(newer, older, raw_subsidy_claims=existing), out_dir
    )
    assert collect_row_counts(
        merged, "claim_id", "claimed_children", "action"
    ) == Counter(
        [
            ("kept", "1", "kept"),
            ("restated", "30", "replaced"),
            ("new", "30", "inserted"),
        ]
    )
    assert values_of(warehouse.read(QUARANTINE), "error_message") == [
        "the record has no id"
    ]


def test_load_with_row_count_mismatch_is_not_committed(
    spark, source, warehouse, out_dir, monkeypatch
):
    patch_target = "rollcall.plans.ingest.loader.landing_rows"
    monkeypatch.setattr(
        patch_target, lambda *args: landing_rows(*args).filter("claim_id <> 'C2'")
    )
    with pytest.raises(IntegrityError, match="'surplus_landed': -1"):
        claims_load_quarantine(
            spark, source(upload(1, "broken.csv", *_BROKEN_FILE)), out_dir
        )
    assert warehouse.version == 0


@pytest.mark.parametrize(
    "name", ["SKIP_FILE_0", "SKIP_FILE_%", "skip_file", "SKIP_FILE_1 OR true"]
)
def test_rejects_unknown_error_policies(name):
    with pytest.raises(ValueError, match="unknown error policy"):
        OnError.named(name)


@pytest.mark.parametrize("runs", [[3], [1, 3], [2, 3]])
def test_malformed_reupload_does_not_supersede_last_valid_file(
    spark, source, warehouse, out_dir, runs
):
    uploads = [
        upload(1, "a.csv", claim_line("old")),
        upload(2, "a.csv", claim_line("new")),
        upload(3, "a.csv", "ragged"),
    ]
    for staged_count in runs:
        load_files(
            spark, source(*uploads[:staged_count]), out_dir, feeds=(CLAIMS.name,)
        )
    assert _get_loaded_claim_ids(warehouse) == ["new"]
    statuses = dict(warehouse.read(HISTORY).select("file_id", "status").collect())
    assert statuses == {
        1: "LOADED" if runs[0] == 1 else "SUPERSEDED",
        2: "LOADED",
        3: "LOAD_FAILED",
    }


def test_corrected_file_rewrites_only_its_bucket(spark, source, warehouse, out_dir):
    uploads = [
        upload(number, f"{number}.csv", claim_line(f"C{number}"))
        for number in range(50)
    ]
    corrected_file_reload(spark, source(*uploads), out_dir)
    folders_before = set(warehouse.snapshot().tables[CLAIMS.table].folders)
    assert (
        corrected_file_reload(
            spark, source(upload(50, "7.csv", claim_line("new"))), out_dir
        ).count()
        == 50
    )
    assert len(folders_before) >= 8
    assert (
        len(folders_before - set(warehouse.snapshot().tables[CLAIMS.table].folders))
        == 1
    )


def test_each_skip_policy_writes_to_a_separate_warehouse(spark, source, out_dir):
    uploads = [
        upload(1, "a.csv", claim_line("A")),
        upload(2, "b.csv", claim_line("B"), "ragged"),
    ]
    load_skip_file(
        spark,
        source(*uploads, upload(3, "c.csv", *[claim_line("C")] * 9, "ragged")),
        out_dir,
    )
    expected = {
        "skip_file": "A",
        "skip_file_5": "AB" + "C" * 9,
        "skip_file_10_percent": "A" + "C" * 9,
    }
    assert {
        name: "".join(_get_loaded_claim_ids(Warehouse(spark, f"{out_dir}/{name}")))
        for name in expected
    } == expected
