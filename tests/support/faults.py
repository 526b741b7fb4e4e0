"""Fault injection helpers for jobs and Spark tasks."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rollcall.storage.warehouse import Transaction, Warehouse


@contextmanager
def stopped_at_commit(statement: str, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure once all rows are written, just before or ``after`` a matching statement commits."""
    original_commit = Warehouse._commit

    def failing_commit(warehouse: Warehouse, tx: Transaction) -> None:
        should_fail = statement in tx.statement
        if after or not should_fail:
            original_commit(warehouse, tx)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Warehouse, "_commit", failing_commit)
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def collect_with_shuffle_loss(df: DataFrame) -> Counter:
    """Collect rows as a multiset while periodically unregistering all shuffle outputs to simulate executor loss."""
    tracker = df.sparkSession.sparkContext._jsc.sc().env().mapOutputTracker()
    row_counts = Counter()
    for index, row in enumerate(df.toLocalIterator()):
        if index % 5000 == 1000:
            tracker.removeOutputsOnExecutor(
                df.sparkSession.conf.get("spark.executor.id")
            )
        row_counts[tuple(row)] += 1
    return row_counts
