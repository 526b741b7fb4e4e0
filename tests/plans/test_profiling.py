"""Test profiling job options. Results with the default options are cross-checked against SQL."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from rollcall.plans.profiling.shape import (
    column_profile,
    recent_loads,
    rolling_usage,
    table_statistics,
)
from rollcall.plans.profiling.values import region_alias_suggestions, value_domain_check
from rollcall.session import clone_session
from tests.support.compare import diff_against_sql, collect_row_counts, values_of
from tests.support.tables import claim, operator, write_tables
from tests.support.tasks import count_tasks_per_stage


def test_recent_loads_window_bounds_are_inclusive(spark, tmp_path):
    rows = [
        operator(
            str(hour), _loaded_at=datetime(2025, 5, 1, hour), _source_file=f"{hour}"
        )
        for hour in range(6)
    ]
    recent = recent_loads(
        spark,
        write_tables(tmp_path, raw_operators=rows),
        as_of=datetime(2025, 5, 1, 3),
        hours=2,
    )
    assert values_of(recent, "source_file") == ["1", "2", "3"]


def test_usage_is_priced_up_to_as_of_timestamp(spark, tmp_path):
    rows = [
        {"ts": datetime(2025, 5, day), "event_type": "load", "value": float(day)}
        for day in (1, 2, 8, 9, 10)
    ]
    usage = rolling_usage(
        spark,
        write_tables(tmp_path, events=rows),
        as_of=datetime(2025, 5, 9),
        price_per_credit=2.5,
    )
    assert collect_row_counts(usage) == {("load", 19.0, 17.0, 47.5): 1}


def test_larger_max_edit_distance_suggests_more_aliases(spark, tmp_path):
    aliases = [{"spelling": "NRTH", "region": "NORTH"}]
    data_dir = write_tables(
        tmp_path,
        raw_operators=[operator("A", region="northern")],
        region_aliases=aliases,
    )
    assert values_of(region_alias_suggestions(spark, data_dir), "suggestion") == [None]
    assert values_of(
        region_alias_suggestions(spark, data_dir, max_distance=3), "suggestion"
    ) == ["NORTH"]


def test_table_sizes_match_file_sizes(spark, awkward_dir):
    for row in table_statistics(spark, awkward_dir).collect():
        assert (
            row.bytes == Path(awkward_dir, f"{row.table_name}.parquet").stat().st_size
        )
        assert row.kb == (Decimal(row.bytes) / 1024).quantize(
            Decimal("0.1"), ROUND_HALF_UP
        )


@pytest.mark.parametrize(
    ("run", "columns", "stages"), [(column_profile, 7, 3), (value_domain_check, 1, 2)]
)
def test_value_count_parallelism_scales_with_input_size(
    spark, tmp_path, monkeypatch, run, columns, stages
):
    monkeypatch.setattr("rollcall.operators.profile._CELLS_PER_TASK", 10 * columns)
    conf = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.openCostInBytes": 1,
    }
    session = clone_session(spark, conf)
    task_threshold = 6 * spark.sparkContext.defaultParallelism
    claims = [
        claim(" F" * (n % 4), None, n, claim_status="é" * (n % 200))
        for n in range(10 * task_threshold)
    ]
    data_dir = write_tables(tmp_path, raw_subsidy_claims=claims)
    results = []

    def count_values() -> None:
        run(session, data_dir).createOrReplaceTempView("counted")
        results.append(session.table("counted").toArrow())

    assert (
        sum(
            task_count > task_threshold
            for task_count in count_tasks_per_stage(spark, count_values)
        )
        == stages
    )
    assert diff_against_sql(results[0], run.__name__, data_dir) == ""
