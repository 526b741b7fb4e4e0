import pytest
from pyspark.sql import functions as F

from rollcall.operators.joins import lookup_join
from rollcall.session import clone_session
from rollcall.storage.scratch import materialize
from tests.support.compare import get_executed_plan, collect_row_counts
from tests.support.faults import collect_with_shuffle_loss

ROWS = 24_000


def _make_skewed_df(spark, hot: str = "7"):
    return spark.range(ROWS, numPartitions=2).selectExpr(
        "id", f"if(id % 3 = 0, {hot}, id % 5000) AS key"
    )


def _table(spark):
    return spark.range(0, 5000, 7).selectExpr("nullif(id, 0) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_lookup_join_matches_standard_join(either_join, how, hot):
    skewed_df = _make_skewed_df(either_join, hot)
    lookup_df = _table(either_join)
    joined_df = lookup_join(skewed_df, lookup_df, "key", how)
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key", how), *joined_df.columns
    )


def test_null_safe_join_matches_null_keys(either_join):
    skewed_df = _make_skewed_df(either_join, "NULL")
    lookup_df = _table(either_join)
    assert (
        lookup_join(skewed_df, lookup_df, "key", null_safe=True)
        .filter("key IS NULL AND value = 0")
        .count()
        == ROWS // 3
    )


@pytest.mark.parametrize(
    "skewed",
    [
        pytest.param(_make_skewed_df, id="one key"),
        pytest.param(lambda spark: _make_skewed_df(spark, "NULL"), id="null key"),
        pytest.param(
            lambda spark: _make_skewed_df(spark).drop("id"), id="exact copies"
        ),
        pytest.param(
            lambda spark: _make_skewed_df(spark).repartition(2), id="shuffled before"
        ),
    ],
)
def test_hot_key_is_distributed_across_partitions(shuffling, skewed):
    spark = clone_session(
        shuffling,
        {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32},
    )
    joined_df = lookup_join(skewed(spark), _table(spark), "key", "left")
    assert (
        max(collect_row_counts(joined_df.select(F.spark_partition_id())).values())
        < ROWS / 12
    )


def test_positional_salt_requires_deterministic_row_order(shuffling):
    skewed_df = _make_skewed_df(shuffling)
    lookup_df = _table(shuffling)
    assert "monotonically_increasing_id" in get_executed_plan(
        lookup_join(materialize(skewed_df), lookup_df, "key")
    )
    assert "monotonically_increasing_id" not in get_executed_plan(
        lookup_join(skewed_df.distinct(), lookup_df, "key")
    )


def test_salted_join_recovers_from_shuffle_loss_only_with_deterministic_salt(
    shuffling, monkeypatch
):
    spark = clone_session(shuffling, {"spark.sql.adaptive.enabled": False})
    skewed_df = _make_skewed_df(spark)
    lookup_df = _table(spark)
    expected = collect_row_counts(
        skewed_df.join(lookup_df, "key", "left"), "id", "key", "value"
    )
    for source_df in (skewed_df, skewed_df.distinct()):
        assert (
            collect_with_shuffle_loss(lookup_join(source_df, lookup_df, "key", "left"))
            == expected
        )

    random_salt_expr = "bigint(1e6 * double(java_method('java.lang.Math', 'random')))"
    monkeypatch.setattr("rollcall.operators.joins._spread", lambda _: random_salt_expr)
    assert (
        collect_with_shuffle_loss(lookup_join(skewed_df, lookup_df, "key", "left"))
        != expected
    )


def test_broadcasts_lookup_table_only_within_size_threshold(spark):
    large_df = spark.range(10**8).selectExpr("id AS key")
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(large_df, _table(spark), "key", "left")
    )
    assert "Broadcast" not in get_executed_plan(
        lookup_join(_make_skewed_df(spark), large_df, "key", "left")
    )
