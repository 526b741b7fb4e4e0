import pytest

from rollcall.operators.keys import dense_keys, sparse_keys
from rollcall.session import clone_session
from tests.support.compare import get_executed_plan, collect_row_counts, values_of
from tests.support.faults import fail_first_task_attempt, collect_with_shuffle_loss


def _make_names_df(spark, num_partitions: int = 5):
    return spark.range(3000, numPartitions=num_partitions).selectExpr(
        "'site ' || id AS name"
    )


def test_dense_keys_are_consecutive_after_offset(spark):
    assert values_of(
        dense_keys(_make_names_df(spark), ["name"], "key", after=40), "key"
    ) == list(range(41, 3041))


def test_sparse_keys_are_unique_and_bounded(spark):
    keys = values_of(
        sparse_keys(_make_names_df(spark), ["name"], "key", after=40), "key"
    )
    assert len(set(keys)) == 3000
    assert keys[0] > 40
    assert keys[-1] < 2 * 3000


@pytest.mark.parametrize("assign", [dense_keys, sparse_keys])
def test_keys_are_deterministic_across_repartitioning_and_task_retries(spark, assign):
    baseline_df = assign(_make_names_df(spark), ["name"], "key")
    assert "SinglePartition" not in get_executed_plan(baseline_df)
    assert collect_row_counts(baseline_df) == collect_row_counts(
        fail_first_task_attempt(
            assign(_make_names_df(spark, 2).repartition(3), ["name"], "key")
        )
    )


def test_keys_remain_dense_after_shuffle_loss(spark):
    session = clone_session(spark, {"spark.sql.adaptive.enabled": False})
    row_counts = collect_with_shuffle_loss(
        dense_keys(_make_names_df(session).distinct(), ["name"], "key")
    )
    assert sorted(key for key, _ in row_counts.elements()) == list(range(1, 3001))
