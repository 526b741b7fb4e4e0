"""Run streaming queries that write to a warehouse with exactly-once semantics."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.functions.text import sql_literal
from rollcall.operators.checks import IntegrityError
from rollcall.storage.warehouse import Transaction, Warehouse

# Process a backlog in this many micro-batches, unless that would exceed MAX_FILES_PER_BATCH.
CATCH_UP_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

_MIN_PAUSE_SECONDS = 1


def get_files_per_batch(backlog_files: int, every: str | None) -> int:
    """Return the batch file limit. Long-running streams use the maximum, as the backlog does not predict new volume."""
    if every:
        return MAX_FILES_PER_BATCH
    return min(max(math.ceil(backlog_files / CATCH_UP_BATCHES), 1), MAX_FILES_PER_BATCH)


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    return (
        spark.sql(
            f"SELECT unix_millis(timestamp_millis(0) + INTERVAL {sql_literal(interval)})"
        ).first()[0]
        / 1000
    )


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
    should_continue: Callable[[], bool] = lambda: True,
) -> bool:
    """Run a streaming query, applying each micro-batch in its own transaction.

    The query stops once it has caught up, unless ``every`` sets a trigger interval such as '5 minutes'. The
    batch ID is committed with the data, so a batch that Spark replays after a restart is skipped.
    Aggregations run in update mode and emit only the rows that the batch changed.

    A long-running query polls ``should_continue`` at the trigger interval. If that returns False, the query
    processes all available data and stops, and this function returns False.
    """
    last_batch_key = f"{name}_last_batch"
    checkpoint_dir = f"checkpoints/{name}"
    if last_batch_key in warehouse.snapshot().marks and not warehouse.folder.has(
        checkpoint_dir
    ):
        raise IntegrityError(
            f"{warehouse.folder.path} holds rows of the stream {name}, but not its checkpoint"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        expected_id = warehouse.snapshot().marks.get(last_batch_key, -1) + 1
        if batch_id > expected_id:
            raise IntegrityError(
                f"the stream {name} is at batch {batch_id}, but its tables lack batch {expected_id}"
            )
        if batch_id < expected_id:
            # Spark saves a stateful operator's state only when its output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.transaction(f"STREAM {name} BATCH {batch_id}") as tx:
            apply_batch(tx, batch_df)
            tx.marks[last_batch_key] = batch_id

    query = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", warehouse.folder / checkpoint_dir)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    try:
        poll_seconds = (
            max(_interval_to_seconds(warehouse.spark, every), _MIN_PAUSE_SECONDS)
            if every
            else None
        )
        while query.awaitTermination(poll_seconds) is False:
            if not should_continue():
                query.processAllAvailable()
                return False
        return True
    finally:
        query.stop()
