"""Streams that are stopped on either side of a commit must end with the rows of an undisturbed run."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from rollcall.operators.checks import IntegrityError
from rollcall.parallel import run_concurrently
from rollcall.plans.ingest.loads import load_files, load_history
from rollcall.sources.schemas import CLAIMS, ENROLLMENT, FACILITIES, OPERATORS
from rollcall.streaming.file_ingest import stream_file_ingest
from rollcall.streaming.monitors import (
    BREACH_MONTHS,
    DUPLICATE_ALERTS,
    stream_breach_monitor,
    stream_duplicate_alerts,
    stream_license_history,
    stream_quality_monitor,
)
from tests.support.compare import diff_against_sql, collect_row_counts, values_of
from tests.support.faults import stopped_at_commit
from tests.support.tables import (
    make_arrow_table,
    claim,
    claim_line,
    csv_text,
    enrolled,
    facility,
    facility_line,
    license_change,
    operator,
    operator_line,
    upload,
    write_tables,
)


@pytest.mark.parametrize(
    ("run", "table"),
    [
        (stream_breach_monitor, CLAIMS.table),
        (stream_duplicate_alerts, CLAIMS.table),
        (stream_quality_monitor, ENROLLMENT.table),
        (stream_license_history, "license_changes"),
    ],
)
def test_a_monitor_loses_and_repeats_nothing(
    spark, awkward_dir, tmp_path, warehouse, out_dir, run, table
):
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def deliver_and_run(third: int) -> DataFrame:
        pq.write_table(rows[third::3], inbox / f"{third}.parquet")
        return run(spark, awkward_dir, out_dir, str(inbox))

    with stopped_at_commit("BATCH 0", after=True):
        deliver_and_run(2)
    with stopped_at_commit("BATCH 1"):
        deliver_and_run(0)
    result = deliver_and_run(1)
    assert diff_against_sql(result.toArrow(), run.__name__, awkward_dir) == ""
    assert [
        past.statement[-1] for past in warehouse.history() if "BATCH" in past.statement
    ] == ["2", "1", "0"]


def test_a_landed_folder_is_watched_in_place_and_a_correction_clears_a_breach(
    spark, tmp_path, out_dir
):
    tables = {
        "raw_operators": [operator("A", 10)],
        "raw_facilities": [facility("F1", "A")],
    }

    def land(table: str, part: int, rows: list[dict]) -> None:
        (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows),
            tmp_path / f"{table}.parquet" / f"{part}.parquet",
        )

    for table, rows in tables.items():
        land(table, 0, rows)
    land(CLAIMS.table, 0, [claim("F1", "2025-01", 12), claim("F1", "2025-02", 12)])
    assert values_of(
        stream_breach_monitor(spark, str(tmp_path), out_dir), "claim_month"
    ) == ["2025-01", "2025-02"]
    land(CLAIMS.table, 1, [claim("F1", "2025-01", -2)])
    assert values_of(
        stream_breach_monitor(spark, str(tmp_path), out_dir), "claim_month"
    ) == ["2025-02"]
    assert not Path(out_dir, "inbox").exists()


def test_a_stream_that_keeps_running_alerts_on_files_that_come_later(
    spark, empty_dir, tmp_path, warehouse, out_dir
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def deliver_and_wait(batch: int) -> DataFrame:
        pq.write_table(
            make_arrow_table(
                CLAIMS.table, [claim("F1", "2025-01", 5, claim_id=f"C{batch}")]
            ),
            inbox / ".draft",
        )
        (inbox / ".draft").rename(inbox / f"{batch}.parquet")
        deadline = time.monotonic() + 120
        while warehouse.snapshot().marks.get("duplicate_alerts_last_batch") != batch:
            assert time.monotonic() < deadline
            time.sleep(0.2)
        return warehouse.read(DUPLICATE_ALERTS)

    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            stream_duplicate_alerts,
            spark,
            empty_dir,
            out_dir,
            str(inbox),
            every="200 milliseconds",
        )
        try:
            assert deliver_and_wait(0).isEmpty()
            assert collect_row_counts(
                deliver_and_wait(1), "first_claim_id", "second_claim_id"
            ) == {("C0", "C1"): 1}
        finally:
            for query in spark.streams.active:
                query.stop()


def test_a_stream_does_not_go_on_past_batches_that_were_undone(
    spark, empty_dir, tmp_path, warehouse, out_dir
):
    (tmp_path / "inbox").mkdir()

    def deliver_and_run(name: str) -> None:
        pq.write_table(
            make_arrow_table(
                ENROLLMENT.table, [enrolled("F1", "2025-01", "Infant", 5)]
            ),
            tmp_path / name,
        )
        stream_quality_monitor(spark, empty_dir, out_dir, str(tmp_path / "inbox"))

    deliver_and_run("inbox/first.parquet")
    warehouse.rewind(1)
    with pytest.raises(Exception, match="lack batch 0"):
        deliver_and_run("inbox/second.parquet")


def test_each_file_lands_once_across_stops_and_batch_loads(
    spark, tmp_path, warehouse, out_dir
):
    uploads = [
        upload(n, f"{n}.csv" + ".gz" * (n % 2), claim_line(f"C{n}"), f"ragged {n}")
        for n in range(3)
    ]
    load_history(spark, write_tables(tmp_path / "in", stage_files=uploads[:1]), out_dir)
    source = write_tables(tmp_path / "in", stage_files=uploads)
    with stopped_at_commit("BATCH 1", after=True):
        stream_file_ingest(spark, source, out_dir)
    with stopped_at_commit("BATCH 2"):
        stream_file_ingest(spark, source, out_dir)
    stream_file_ingest(spark, source, out_dir)

    version = warehouse.version
    load_history(spark, source, out_dir)
    files = stream_file_ingest(spark, source, out_dir)
    assert collect_row_counts(
        files, "file_id", "rows_loaded", "rows_quarantined"
    ) == Counter((n, 1, 1) for n in range(3))
    assert warehouse.version == version


def test_files_dropped_into_subfolders_are_streamed_in(spark, tmp_path, out_dir):
    (tmp_path / "stage" / "march").mkdir(parents=True)
    for name in ("march/Subsidy_Claims.csv", "march/operators.csv"):
        (tmp_path / "stage" / name).write_text(
            csv_text(CLAIMS, claim_line("C1"), "ragged")
        )
    files = stream_file_ingest(spark, str(tmp_path / "stage"), out_dir)
    assert collect_row_counts(
        files, "source_file", "rows_loaded", "rows_quarantined"
    ) == {("march/Subsidy_Claims.csv", 1, 1): 1}


def test_a_stream_does_not_start_over_on_tables_whose_checkpoint_is_missing(
    spark, awkward_dir, warehouse, out_dir
):
    with warehouse.transaction("STREAM") as tx:
        tx.marks["quality_monitor_last_batch"] = 4
    with pytest.raises(IntegrityError, match="not its checkpoint"):
        stream_quality_monitor(spark, awkward_dir, out_dir)


_REGISTERS = (
    upload(1, "operators.csv", operator_line("OP1", 10), feed=OPERATORS),
    upload(2, "facilities.csv", facility_line("F1", "OP1"), feed=FACILITIES),
)


def test_monitors_follow_later_loads_and_corrected_files(spark, tmp_path):
    def load_and_monitor(*uploads: dict) -> tuple[list, list, list]:
        load_files(
            spark,
            write_tables(tmp_path / "in", stage_files=uploads),
            str(tmp_path / "landing"),
        )
        monitors = (
            stream_breach_monitor,
            stream_duplicate_alerts,
            stream_quality_monitor,
        )
        runs = (
            partial(run, spark, str(tmp_path / "landing"), str(tmp_path / run.__name__))
            for run in monitors
        )
        return tuple(
            map(
                values_of,
                run_concurrently(spark, *runs),
                ("children_claimed", "second_claim_id", "rows_landed"),
            )
        )

    def enrollment(file_id: int, rows: int) -> dict:
        return upload(
            file_id,
            "enrollment.csv",
            *["E1,F1,2026-01,Infant,5,5,2026-02-01"] * rows,
            feed=ENROLLMENT,
        )

    doubled = upload(3, "january.csv", claim_line("C1", 6), claim_line("C2", 6))
    assert load_and_monitor(*_REGISTERS, doubled, enrollment(4, 3)) == (
        [12],
        ["C2"],
        [3],
    )
    later = upload(5, "january.csv", claim_line("C1", 6)), upload(
        6, "february.csv", claim_line("C3", 50, month="2026-02")
    )
    assert load_and_monitor(*later, enrollment(7, 2)) == ([50], [], [2])


def test_a_running_monitor_takes_in_new_loads_and_late_facilities(
    spark, tmp_path, warehouse, out_dir
):
    def load(*uploads: dict) -> None:
        load_files(
            spark,
            write_tables(tmp_path / "in", stage_files=uploads),
            str(tmp_path / "landing"),
        )

    def wait_for(children: list[int]) -> None:
        deadline = time.monotonic() + 180
        while not (
            warehouse.has(BREACH_MONTHS)
            and values_of(warehouse.read(BREACH_MONTHS), "children_claimed") == children
        ):
            assert time.monotonic() < deadline
            assert not running.done(), running.result()
            time.sleep(1)

    load(
        *_REGISTERS, upload(3, "a.csv", claim_line("C1", 11), claim_line("C2", 5, "F2"))
    )
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            stream_breach_monitor,
            spark,
            str(tmp_path / "landing"),
            out_dir,
            every="1 second",
        )
        try:
            wait_for([11])
            load(upload(4, "b.csv", claim_line("C3", 1)))
            wait_for([12])
            load(upload(5, "annex.csv", facility_line("F2", "OP1"), feed=FACILITIES))
            wait_for([17])
        finally:
            while not running.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.2)


def test_licence_history_follows_a_rewritten_table_and_refuses_a_withdrawn_change(
    spark, tmp_path, out_dir
):
    def history(operators: str, *changes: dict) -> Counter:
        source = write_tables(
            tmp_path / "in",
            raw_operators=map(operator, operators),
            license_changes=changes,
        )
        return collect_row_counts(
            stream_license_history(spark, source, out_dir),
            "operator_id",
            "licensed_capacity",
        )

    early = license_change(1, "B", "2025-03-01", 30)
    late = license_change(2, "A", "2025-04-01", 40)
    assert history("A", early) == Counter([("A", 50)])
    assert history("AB", early, late) == Counter(
        [("A", 50), ("A", 40), ("B", 50), ("B", 30)]
    )
    with pytest.raises(Exception, match="withdrawn licence changes"):
        history("AB", late)
