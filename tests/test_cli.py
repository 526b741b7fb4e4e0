import inspect
import re
from datetime import datetime
from pathlib import Path

import pytest

from rollcall.cli import build_parser, main
from rollcall.plans.ingest.policies import ResendPolicy
from rollcall.registry import get_all_jobs
from rollcall.sources.schemas import CLAIMS
from tests.support.tables import claim_line, csv_text, operator, write_tables


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(*args: object) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("name", [None, *get_all_jobs()])
def test_help_describes_every_job(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"] if name else ["--help"])
    assert (
        inspect.getdoc(get_all_jobs()[name]) if name else "capacity_audit"
    ) in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    load_args = build_parser().parse_args(
        "load_files in --feeds operators facilities --resent load_again --force".split()
    )
    assert (load_args.feeds, load_args.force, load_args.truncate) == (
        ["operators", "facilities"],
        True,
        False,
    )
    assert load_args.resent is ResendPolicy.LOAD_AGAIN
    recent_args = build_parser().parse_args(
        "recent_loads in --as-of 2025-03-01T12:00 --hours 0.5".split()
    )
    assert (recent_args.as_of, recent_args.hours) == (datetime(2025, 3, 1, 12), 0.5)


def test_saved_csv_preserves_whitespace(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", raw_operators=[operator("A", region=" north")]
    )
    run("region_spellings", data_dir, "--save", tmp_path / "report", "--format", "csv")
    lines = [
        line
        for part in (tmp_path / "report").glob("*.csv")
        for line in part.read_text().splitlines()
    ]
    assert sorted(lines) == [
        "level,region,operators",
        "mapped,NORTH,1",
        "normalized,NORTH,1",
        "raw, north,1",
    ]


def test_result_can_be_filtered_and_sorted(run, tmp_path):
    regions = ["north", "south", "south", "east", "east", "east"]
    data_dir = write_tables(
        tmp_path,
        raw_operators=[
            operator(f"OP{n}", region=name) for n, name in enumerate(regions)
        ],
    )
    output = run(
        "region_spellings",
        data_dir,
        "--where",
        "level = 'raw'",
        "--order-by",
        "operators:desc",
        "--show",
        2,
    )
    assert re.findall(r"raw\| *(\w+)", output) == ["east", "south"]


def test_job_without_out_dir_cleans_up_temp_files(spark, run, awkward_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("rollcall/*"))
    assert "orphan_facilities" in run("data_quality_report", awkward_dir)
    assert set(checkpoint_dir.glob("rollcall/*")) == paths_before


def test_unknown_table_or_version_error_reports_valid_options(
    spark, run, warehouse, out_dir
):
    warehouse.publish(report=spark.range(1))
    with pytest.raises(SystemExit, match="no table reprot; the tables are: report"):
        run("read_table", out_dir, "reprot")
    with pytest.raises(SystemExit, match="no version 7; .* is at version 1"):
        run("read_table", out_dir, "report", "--version", 7)


def test_delete_appears_in_version_history_and_can_be_rolled_back(
    run, tmp_path, out_dir
):
    (tmp_path / "stage").mkdir()
    (tmp_path / "stage" / "subsidy_claims.csv").write_text(
        csv_text(CLAIMS, claim_line("first"), claim_line("second"))
    )
    run("load_files", tmp_path / "stage", "--out-dir", out_dir)
    assert "subsidy_claims.csv" in run("recent_load_history", out_dir)
    assert "subsidy_claims.csv" not in run("recent_load_history", out_dir, "--hours", 0)

    run("delete_rows", out_dir, CLAIMS.table, "claim_id = 'first'")
    assert "first" not in run("read_table", out_dir, CLAIMS.table)
    assert re.search(
        r" 2\|.*DELETE FROM.*\[raw_subsidy_claims\]", run("version_history", out_dir)
    )
    assert "first" in run("read_table", out_dir, CLAIMS.table, "--version", 1)

    run("restore_table", out_dir, CLAIMS.table, 1)
    run("compact_table", out_dir, CLAIMS.table)
    run("clone_tables", out_dir, tmp_path / "development")
    assert "first" in run("read_table", tmp_path / "development", CLAIMS.table)
