import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollcall.operators.groups import (
    flag_repeats,
    latest_per_key,
    concat_sorted_per_key,
    split_hot_keys,
    top_per_group,
)
from rollcall.session import clone_session
from tests.support.compare import get_executed_plan, collect_row_counts


@pytest.fixture
def rows(either_join):
    return either_join.sql("""
        VALUES ('a', 1, 'x'), ('a', 2, NULL), ('a', 2, 'y'), ('b', NULL, 'z'), (NULL, 5, 'v'), (NULL, 5, 'v')
        AS rows(key, time, text)""")


def test_latest_per_key_breaks_ties_on_remaining_columns_with_nulls_first(rows):
    latest_df = latest_per_key(rows, ["key"], ["time"], F.count("*").alias("rows"))
    assert collect_row_counts(latest_df) == Counter(
        [("a", 2, "y", 3), ("b", None, "z", 1), (None, 5, "v", 2)]
    )


def test_duplicate_flagging_is_null_safe_and_preserves_all_rows(rows):
    flagged_df = flag_repeats(rows, ["key", "time"], "repeated")
    expected = {
        ("a", 1, False): 1,
        ("a", 2, True): 2,
        ("b", None, False): 1,
        (None, 5, True): 2,
    }
    assert collect_row_counts(flagged_df, "key", "time", "repeated") == expected


@pytest.mark.parametrize(("key", "hot_rows"), [("-1", 4000), ("NULL", 4000), ("id", 0)])
def test_splits_hot_keys_and_preserves_all_rows(shuffling, key, hot_rows):
    df = shuffling.range(12_000).selectExpr("id", f"if(id % 3 = 0, {key}, id) AS key")
    hot_df, remaining_df = split_hot_keys(df, ["key"])
    assert hot_df.count() == hot_rows
    assert collect_row_counts(hot_df) + collect_row_counts(
        remaining_df
    ) == collect_row_counts(df)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    top_df = top_per_group(df, ["key"], [F.desc("id")], 2, "place")
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(top_df))
    assert collect_row_counts(top_df) == Counter(
        [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)]
    )


def test_chunked_concatenation_is_complete_and_sorted(spark):
    no_coalesce_session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    df = no_coalesce_session.range(9000).selectExpr(
        "if(id % 3 = 0, NULL, id % 2) AS key", "string(id * 7919 % 4001) AS item"
    )
    items_by_key = defaultdict(list)
    for key, item in df.collect():
        items_by_key[key].append(item)
    expected = Counter(
        (key, len(items), len(set(items)), ", ".join(sorted(items)))
        for key, items in items_by_key.items()
    )
    assert collect_row_counts(concat_sorted_per_key(df, ["key"], "item")) == expected
