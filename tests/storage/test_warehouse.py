import shutil
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_now
from rollcall.operators.mutations import delete_where
from rollcall.storage.warehouse import Table, Warehouse
from tests.support.compare import collect_row_counts, values_of
from tests.support.faults import fail_first_task_attempt, stopped_at_commit


def _append(warehouse: Warehouse, *ids: int, at: datetime | None = None) -> None:
    df = warehouse.spark.range(1).selectExpr(
        f"explode(array({', '.join(map(str, ids))})) AS id"
    )
    with warehouse.transaction("APPEND", at) as tx:
        tx.append("rows", df.selectExpr("id", "nullif(id % 3, 0) AS part"), "part")


def test_multi_table_publish_is_atomic(spark, warehouse):
    _append(warehouse, 1)
    with stopped_at_commit("PUBLISH"):
        warehouse.publish(rows=spark.range(5), other=spark.range(2))
    assert values_of(warehouse.read("rows"), "id") == [1]
    assert not warehouse.has("other")


def test_write_conflict_fails_the_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction("SLOW") as tx:
        tx.replace("rows", spark.range(9))
        _append(warehouse, 1)
    assert values_of(warehouse.read("rows"), "id") == [1]


def test_task_retries_do_not_duplicate_rows(spark, warehouse):
    published_df = warehouse.publish(
        rows=fail_first_task_attempt(spark.range(100, numPartitions=2))
    )
    assert values_of(published_df, "id") == list(range(100))


def test_append_rejects_schema_mismatch(spark, warehouse):
    _append(warehouse, 1)
    with pytest.raises(ValueError, match="has the columns"), warehouse.transaction(
        "APPEND"
    ) as tx:
        tx.append("rows", spark.sql("SELECT 'one' AS id, 1 AS part"))


def test_as_of_returns_latest_commit_at_or_before_timestamp(warehouse):
    _append(warehouse, 1, at=datetime(2025, 1, 1))
    _append(warehouse, 2, at=datetime(2025, 2, 1))
    timestamps = [
        datetime(2024, 12, 31),
        datetime(2025, 1, 1),
        datetime(2025, 1, 31),
        datetime(2025, 2, 1),
    ]
    assert [warehouse.as_of(timestamp).version for timestamp in timestamps] == [
        0,
        1,
        1,
        2,
    ]
    assert values_of(warehouse.snapshot(1).read("rows"), "id") == [1]


def test_version_timestamp_is_commit_time_not_start_time(warehouse):
    with warehouse.transaction("SLOW"):
        pre_commit_time = utc_now()
    assert (
        warehouse.as_of(pre_commit_time).version,
        warehouse.as_of(utc_now()).version,
    ) == (0, 1)


def test_restore_and_clone_are_zero_copy(warehouse, tmp_path):
    _append(warehouse, 1, 2, 3)
    _append(warehouse, 4)
    files = set(tmp_path.rglob("*.parquet"))
    warehouse.restore("rows", 1)
    with warehouse.transaction("DROP") as tx:
        tx.drop("rows")
    warehouse.restore("rows", 3)
    clone = warehouse.clone(str(tmp_path / "clone"))
    assert values_of(clone.read("rows"), "id") == [1, 2, 3]
    assert set(tmp_path.rglob("*.parquet")) == files


def test_clone_and_source_writes_are_isolated(warehouse, tmp_path):
    _append(warehouse, 1, 2, 3)
    clone = warehouse.clone(str(tmp_path / "clone"))
    _append(warehouse, 4)
    _append(clone, 5)
    with clone.transaction("DELETE") as tx:
        delete_where(tx, "rows", "id = 2")
    assert values_of(warehouse.read("rows"), "id") == [1, 2, 3, 4]
    assert values_of(clone.read("rows"), "id") == [1, 3, 5]


def test_copied_warehouse_reads_its_own_files(spark, warehouse, out_dir, tmp_path):
    _append(warehouse, 1, 2, 3)
    shutil.copytree(out_dir, tmp_path / "backup")
    backup_df = Warehouse(spark, str(tmp_path / "backup")).read("rows")
    assert values_of(backup_df, "id") == [1, 2, 3]
    assert all("/backup/" in file for file in backup_df.inputFiles())


def test_commit_log_retains_all_versions_without_listing_every_folder_per_commit(
    warehouse, tmp_path
):
    folders_by_version = []
    for batch_id in range(100):
        with warehouse.transaction("APPEND") as tx:
            folders = [
                warehouse.folder / f"rows/_batch={n}"
                for n in range(batch_id + 1)
                if n != 40 or batch_id < 70
            ]
            tx.tables["rows"] = Table({"id": "int"}, folders=folders)
        folders_by_version.append(folders)
    assert [
        snapshot.tables["rows"].folders for snapshot in warehouse.history()
    ] == folders_by_version[::-1]
    assert (
        sum(
            commit.read_text().count("_batch=")
            for commit in tmp_path.rglob("_commits/*.json")
        )
        <= 7 * 100
    )


def test_compaction_preserves_rows_and_reduces_file_count(warehouse):
    for start_id in (0, 3, 6):
        _append(warehouse, start_id, start_id + 1)
    before_df = warehouse.read("rows")
    warehouse.compact("rows")
    assert collect_row_counts(warehouse.read("rows")) == collect_row_counts(before_df)
    assert (len(before_df.inputFiles()), len(warehouse.read("rows").inputFiles())) == (
        6,
        2,
    )


def test_replace_split_routes_rows_to_multiple_tables(spark, warehouse):
    df = spark.range(4).selectExpr("id", "string(id) AS text")
    with warehouse.transaction("SPLIT") as tx:
        tx.replace_split(
            df,
            F.expr("if(id < 1, 'low', 'high')"),
            {"low": ["id"], "high": ["text"], "none": ["id"]},
        )
    assert collect_row_counts(warehouse.read("low")) == Counter([(0,)])
    assert collect_row_counts(warehouse.read("high")) == Counter(
        [("1",), ("2",), ("3",)]
    )
    assert warehouse.read("none").isEmpty()


def test_catalog_view_reflects_new_commits_in_other_sessions(spark, warehouse):
    spark.sql("CREATE DATABASE IF NOT EXISTS shared")
    _append(warehouse, 1, 3)
    warehouse.expose({"shared.rows": "rows"})
    _append(warehouse, 2)
    assert collect_row_counts(spark.newSession().table("shared.rows")) == Counter(
        [(1, 1), (2, 2), (3, None)]
    )


def test_scan_sql_has_one_scan_per_partition(spark, warehouse):
    for start_id in (0, 3, 6):
        _append(warehouse, start_id, start_id + 1)
    sql = warehouse.snapshot().tables["rows"].scan_sql()
    assert sql.count("FROM parquet") == 2
    assert collect_row_counts(spark.sql(sql)) == collect_row_counts(
        warehouse.read("rows")
    )


def test_commit_succeeds_when_view_database_is_missing(warehouse, caplog):
    warehouse.expose({"elsewhere.rows": "rows"})
    _append(warehouse, 1)
    assert "elsewhere.rows is not updated" in caplog.text
