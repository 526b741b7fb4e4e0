from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollcall.operators.mutations import (
    delete_where,
    multiset_diff,
    replace_matching,
    update_where,
)
from rollcall.storage.warehouse import Warehouse
from tests.support.compare import collect_row_counts, values_of


@pytest.fixture
def stored(shuffling, out_dir) -> Warehouse:
    df = shuffling.sql(
        "VALUES (1, 'a', 1), (2, NULL, 1), (3, 'b', 2), (4, 'a', NULL) AS rows(id, text, month)"
    )
    warehouse = Warehouse(shuffling, out_dir)
    with warehouse.transaction("CREATE") as tx:
        tx.replace("rows", df, "month")
    return warehouse


def _months_not_rewritten(warehouse: Warehouse) -> set:
    initial_table = warehouse.snapshot(1).tables["rows"]
    latest_table = warehouse.snapshot().tables["rows"]
    return latest_table.with_folders(
        set(initial_table.folders) & set(latest_table.folders)
    ).partitions


def test_delete_keeps_rows_with_null_predicate_and_skips_unaffected_partitions(stored):
    with stored.transaction("DELETE") as tx:
        delete_where(tx, "rows", "text = 'a'")
    assert values_of(stored.read("rows"), "id") == [2, 3]
    assert _months_not_rewritten(stored) == {2}


def test_update_reads_original_values_and_can_move_rows_between_partitions(stored):
    with stored.transaction("UPDATE") as tx:
        update_where(
            tx, "rows", "text = 'b'", {"id": F.col("month"), "month": F.col("id")}
        )
    assert collect_row_counts(stored.snapshot().read("rows", [2, 3])) == Counter(
        [(2, "b", 3)]
    )
    assert _months_not_rewritten(stored) == {1, None}


def test_delete_without_matches_rewrites_no_partitions(stored):
    with stored.transaction("DELETE") as tx:
        delete_where(tx, "rows", "text = 'z'")
    assert _months_not_rewritten(stored) == {1, 2, None}


def test_replace_matching_upserts_and_deletes_by_key(stored, either_join):
    warehouse = Warehouse(either_join, stored.folder.path)
    keys_df = either_join.sql("VALUES (1), (2), (9) AS keys(id)")
    with warehouse.transaction("MERGE") as tx:
        replace_matching(
            tx,
            "rows",
            keys_df,
            either_join.sql("VALUES (1, 'c', 1), (9, 'd', 7) AS rows(id, text, month)"),
        )
    assert collect_row_counts(warehouse.read("rows"), "id", "text") == Counter(
        [(1, "c"), (3, "b"), (4, "a"), (9, "d")]
    )


def test_multiset_diff_counts_duplicates_and_treats_nulls_as_equal(spark):
    before_df = spark.sql("VALUES ('a'), ('a'), (NULL), ('b') AS rows(text)")
    after_df = spark.sql("VALUES ('a'), (NULL), ('c') AS rows(text)")
    assert collect_row_counts(multiset_diff(before_df, after_df, ["text"])) == Counter(
        [("a", 2, 1), ("b", 1, 0), ("c", 0, 1)]
    )
