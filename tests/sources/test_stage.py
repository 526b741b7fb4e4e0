import gzip
import os
from collections import Counter
from pathlib import Path

import pytest

from rollcall.plans.ingest.loader import HISTORY, QUARANTINE
from rollcall.plans.ingest.loads import landing_load, load_once_ledger
from rollcall.plans.ingest.paths import load_path
from rollcall.plans.ingest.preview import (
    header_drift_check,
    reject_inspection,
    stage_catalog,
    stage_peek,
)
from rollcall.session import clone_session
from rollcall.sources.schemas import CLAIMS, OPERATORS
from rollcall.sources.stage import WHOLE_FILE_BYTES, Stage
from tests.support.compare import collect_row_counts, values_of
from tests.support.faults import fail_first_task_attempt
from tests.support.tables import (
    make_arrow_table,
    claim_line,
    csv_text,
    upload,
    write_tables,
)
from tests.support.tasks import count_tasks_per_stage


def _read_staged_files(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.glob("*.csv*")}


def test_put_is_idempotent_with_unsafe_names_and_task_retries(spark, tmp_path):
    uploads = [
        upload(1, "../escape.csv", claim_line("C1")),
        upload(2, "_hidden [1].csv.gz", claim_line("É2")),
    ]
    uploads_df = spark.createDataFrame(make_arrow_table("stage_files", uploads))
    stage = Stage(spark, str(tmp_path / "my stage"))
    stage.put(fail_first_task_attempt(uploads_df))
    stage.put(uploads_df)

    plain, compressed = (
        data for _, data in sorted(_read_staged_files(tmp_path / "my stage").items())
    )
    assert [plain.decode(), gzip.decompress(compressed).decode()] == [
        row["content"] for row in uploads
    ]
    assert values_of(stage.uploads(), "file_name") == [
        row["file_name"] for row in uploads
    ]
    assert not _read_staged_files(tmp_path)


def test_feed_is_inferred_from_file_name_prefix(spark, tmp_path):
    (tmp_path / "subsidy_claims 50%+é.csv").write_text(
        csv_text(CLAIMS, claim_line("C1"))
    )
    (tmp_path / "operators.csv.gz").write_bytes(
        gzip.compress(csv_text(OPERATORS).encode())
    )
    (tmp_path / "enrollment.csv").touch()
    (tmp_path / "notes.txt").write_text("no feed")
    assert collect_row_counts(
        stage_catalog(spark, str(tmp_path)),
        "file_name",
        "feed",
        "is_empty",
        "is_compressed",
    ) == Counter(
        [
            ("subsidy_claims 50%+é.csv", "subsidy_claims", False, False),
            ("operators.csv.gz", "operators", False, True),
            ("enrollment.csv", "enrollment", True, False),
            ("notes.txt", None, False, False),
        ]
    )
    loaded_df = landing_load(spark, str(tmp_path))
    assert collect_row_counts(loaded_df, "source_file", "field_1") == {
        ("subsidy_claims 50%+é.csv", "C1"): 1
    }


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Denver"])
def test_incremental_load_skips_old_files_and_detects_unchanged_content(
    spark, tmp_path, out_dir, zone
):
    session = clone_session(spark, {"spark.sql.session.timeZone": zone})
    stage_dir = tmp_path / "stage"
    stage_dir.mkdir()

    def write_staged_file(name: str, data: bytes, mtime_offset: int) -> None:
        (stage_dir / f"subsidy_claims_{name}").write_bytes(data)
        os.utime(
            stage_dir / f"subsidy_claims_{name}", (1_770_000_000 + mtime_offset,) * 2
        )

    csv_a, csv_m, csv_z = (
        csv_text(CLAIMS, claim_line(claim_id)).encode() for claim_id in "AMZ"
    )
    write_staged_file("a.csv", csv_a, 0)
    write_staged_file("m.csv.gz", gzip.compress(csv_m), 0)
    landing_load(session, str(stage_dir), out_dir)

    # Corrupt the file but keep its size and mtime, so the load fails if it reopens the file.
    write_staged_file("m.csv.gz", b"x" * len(gzip.compress(csv_m)), 0)
    for name, data in {"a.csv": csv_a, "b.csv": csv_a, "z.csv": csv_z}.items():
        write_staged_file(name, data, 1)
    assert values_of(landing_load(session, str(stage_dir), out_dir), "field_1") == [
        "A",
        "A",
        "M",
        "Z",
    ]


def test_preview_jobs_accept_stage_directory(spark, tmp_path):
    text = csv_text(OPERATORS, 'OP1,"Oak\nHouse",Private', "OP2").replace(
        "region", "area"
    )
    (tmp_path / "operators.csv").write_text(text)
    preview_df = stage_peek(spark, str(tmp_path), records=1)
    assert collect_row_counts(
        preview_df, "record_number", "operator_name", "region"
    ) == {(1, "Oak\nHouse", None): 1}
    assert collect_row_counts(
        header_drift_check(spark, str(tmp_path)), "found_name", "drift"
    ) == {("area", "renamed"): 1}
    assert values_of(reject_inspection(spark, str(tmp_path)), "line_number") == [2, 4]
    assert [path.name for path in tmp_path.iterdir()] == ["operators.csv"]


def test_load_compacts_small_files(spark, tmp_path, warehouse):
    uploads = [
        upload(file_id, f"{file_id}.csv", claim_line(f"C{file_id}"))
        for file_id in range(200)
    ]
    assert (
        landing_load(
            spark,
            write_tables(tmp_path / "in", stage_files=uploads),
            warehouse.folder.path,
        ).count()
        == 200
    )
    assert len(warehouse.read(CLAIMS.table).inputFiles()) <= 4


def _write_files_in_subfolders(stage_dir: Path, indices: range) -> None:
    for i in indices:
        (stage_dir / CLAIMS.name / str(i)).mkdir(parents=True)
        (stage_dir / CLAIMS.name / str(i) / "a.csv").write_text(
            csv_text(CLAIMS, claim_line(f"C{i}"))
        )


def test_subfolders_are_listed_once_per_catalog_with_bounded_task_count(
    spark, tmp_path
):
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    _write_files_in_subfolders(tmp_path, range(max_tasks + 40))
    stage = Stage(spark, str(tmp_path))
    assert count_tasks_per_stage(spark, stage.listing) == [max_tasks]

    catalog_df = stage.catalog()
    assert count_tasks_per_stage(spark, stage.select(catalog_df).lines) == [max_tasks]
    assert (
        count_tasks_per_stage(
            spark, stage.select(catalog_df.filter("file_name NOT LIKE '%/7/%'")).lines
        )
        == []
    )

    _write_files_in_subfolders(tmp_path, range(max_tasks + 40, max_tasks + 41))
    assert (
        stage.select(stage.catalog()).lines().filter("line_number = 2").count()
        == max_tasks + 41
    )


def test_read_does_not_list_folders_of_other_feeds(spark, tmp_path):
    uploads = [
        upload(1, "a.csv", "A"),
        upload(2, "b.csv.gz", "B"),
        upload(3, "c.csv", "C", feed=OPERATORS),
    ]
    stage = Stage(spark, str(tmp_path))
    stage.put(
        spark.createDataFrame(make_arrow_table("stage_files", uploads)),
        in_subfolders=True,
    )
    lines_df = stage.select(stage.catalog([CLAIMS])).lines()
    assert collect_row_counts(
        lines_df.filter("line_number = 2"), "file_id", "record"
    ) == {(1, "A"): 1, (2, "B"): 1}
    assert not [
        path for path in lines_df.inputFiles() if f"/{OPERATORS.name}/3/" in path
    ]


@pytest.mark.parametrize(
    "folder", ["in/[q1] 50%", "in/month=03", "in/März", "streamed"]
)
def test_reads_subfolders_with_special_names_or_streaming_metadata(
    spark, tmp_path, folder
):
    (tmp_path / "streamed" / "_spark_metadata").mkdir(parents=True)
    (tmp_path / folder).mkdir(parents=True, exist_ok=True)
    (tmp_path / folder / "subsidy_claims.csv").write_text(csv_text(CLAIMS, "ragged"))
    assert values_of(reject_inspection(spark, str(tmp_path)), "file_name") == [
        f"{folder}/subsidy_claims.csv"
    ]


@pytest.mark.parametrize("run", [landing_load, load_once_ledger])
def test_large_file_is_reloaded_only_if_content_changed(
    spark, tmp_path, warehouse, out_dir, run
):
    stage_dir = tmp_path / "stage"
    claims = [claim_line(os.urandom(5000).hex()) for _ in range(900)]
    stage_dir.mkdir()

    def stage_and_load(mtime_offset: int, records: list[str]) -> int:
        csv_bytes = csv_text(CLAIMS, *records).encode()
        for name, data in {
            "subsidy_claims.csv": csv_bytes,
            "subsidy_claims.csv.gz": gzip.compress(csv_bytes, 1, mtime=mtime_offset),
        }.items():
            assert len(data) > WHOLE_FILE_BYTES
            (stage_dir / name).write_bytes(data)
            os.utime(stage_dir / name, (1_770_000_000 + mtime_offset,) * 2)
        run(spark, str(stage_dir), out_dir)
        return warehouse.read(CLAIMS.table).count()

    assert stage_and_load(0, claims) == stage_and_load(1, claims) == 1800
    assert stage_and_load(2, claims[::-1]) == 3600


def test_checksum_is_independent_of_input_splits_and_compression(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rollcall.sources.stage._MOST_TASK_BYTES", 2000)
    csv_bytes = csv_text(CLAIMS, *(claim_line(f"C{i}") for i in range(200))).encode()
    (tmp_path / "in_blocks.csv").write_bytes(csv_bytes)
    (tmp_path / "in_one.csv.gz").write_bytes(gzip.compress(csv_bytes))
    (checksum,) = set(values_of(Stage(spark, str(tmp_path)).uploads(), "checksum"))
    assert len(checksum) == 64


def test_line_numbering_across_splits_does_not_copy_file_to_scratch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rollcall.sources.stage._MOST_TASK_BYTES", 200_000)
    monkeypatch.setattr(
        "rollcall.storage.scratch._shared_root", lambda _: str(tmp_path / "scratch")
    )
    records = [
        "ragged" if i % 400 == 0 else claim_line(os.urandom(500).hex())
        for i in range(1000)
    ]
    (tmp_path / "stage").mkdir()
    (tmp_path / "stage" / "subsidy_claims.csv.txt").write_text(
        csv_text(CLAIMS, *records)
    )
    assert values_of(
        reject_inspection(spark, str(tmp_path / "stage")), "line_number"
    ) == [2, 402, 802]
    assert (
        sum(path.stat().st_size for path in (tmp_path / "scratch").rglob("*.parquet"))
        < 20_000
    )


def test_nested_files_are_loaded_or_reported_as_unmatched(
    spark, tmp_path, warehouse, out_dir
):
    names = [
        "subsidy_claims.csv",
        "mid March/subsidy_claims.csv",
        "Subsidy_Claims_c.csv",
        "subsidy_claims/2026/d.csv",
    ]
    for name in [*names, "march/notes.csv"]:
        (tmp_path / "my stage" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "my stage" / name).write_text(csv_text(CLAIMS, claim_line("C1")))
    for _ in range(2):
        assert values_of(
            landing_load(spark, str(tmp_path / "my stage"), out_dir), "source_file"
        ) == sorted(names)
    assert values_of(
        warehouse.read(HISTORY).filter("status = 'UNMATCHED'"), "file_name"
    ) == ["march/notes.csv"]


def test_load_path_supports_custom_target_table_and_csv_options(
    spark, tmp_path, warehouse, out_dir
):
    csv_bytes = "it's a title\nid|note|size\n1|'a|''b''\nc'|-\n2|NULL|7\n3|é|8|surplus\n4|short\n".encode()
    (tmp_path / "stage" / "rooms").mkdir(parents=True)
    for name, data in {
        "rooms/a_1.csv": csv_bytes,
        "rooms/a_2.csv.gz": gzip.compress(csv_bytes),
        "rooms/ab.csv": csv_bytes,
    }.items():
        (tmp_path / "stage" / name).write_bytes(data)
    csv_options = {
        "separator": "|",
        "quote": "'",
        "header_lines": 2,
        "null_tokens": ("-",),
        "multiline": True,
    }
    for _ in range(2):
        load_path(
            spark,
            str(tmp_path / "stage"),
            "rooms/a_*",
            out_dir,
            "rooms",
            ("size", "note"),
            (3, 2),
            **csv_options,
        )
    assert collect_row_counts(warehouse.read("rooms"), "size", "note") == {
        (None, "a|'b'\nc"): 2,
        ("7", "NULL"): 2,
    }
    assert collect_row_counts(
        warehouse.read(QUARANTINE), "line_number", "error_character"
    ) == {(6, 6): 2, (7, 8): 2}
    assert values_of(
        warehouse.read(HISTORY).filter("status = 'UNMATCHED'"), "file_name"
    ) == ["rooms/ab.csv"]


def test_preview_reads_only_file_head_and_selects_fields_by_position(spark, tmp_path):
    text = csv_text(CLAIMS, *(f"C{i};{os.urandom(50).hex()};x" for i in range(20_000)))
    (tmp_path / "odd dir").mkdir()
    # Truncate the gzip file so that a full read would fail.
    (tmp_path / "odd dir" / "subsidy_claims.csv.gz").write_bytes(
        gzip.compress(text.encode())[:-1000]
    )
    preview_df = stage_peek(
        spark, str(tmp_path), 2, CLAIMS.name, (3, 1, 9), path="odd dir", separator=";"
    )
    assert collect_row_counts(
        preview_df, "claim_month", "claim_id", "field_9"
    ) == Counter([("x", "C0", None), ("x", "C1", None)])
    assert header_drift_check(spark, str(tmp_path)).isEmpty()
