"""Streaming ingestion of claims files from the stage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.numbers import sum_money
from rollcall.operators.groups import union_by_name
from rollcall.operators.joins import lookup_join
from rollcall.parallel import run_concurrently
from rollcall.plans.cleaning import typed_claims
from rollcall.plans.ingest.ledger import LEDGER
from rollcall.plans.ingest.loader import (
    QUARANTINE,
    create_landing_tables,
    landing_rows,
    quarantine_rows,
)
from rollcall.registry import job
from rollcall.sources.csv_format import IS_RECORD, number_lines, with_errors
from rollcall.sources.schemas import CLAIMS, Feed
from rollcall.sources.stage import Stage, filter_by_feeds, open_stage
from rollcall.storage.scratch import materialize
from rollcall.storage.warehouse import Transaction, Warehouse
from rollcall.streaming.runner import get_files_per_batch, run_stream


def _build_ledger_entries(validated_df: DataFrame) -> DataFrame:
    return (
        validated_df.groupBy(
            "file_id", "feed", "file_name", "checksum", "last_modified"
        )
        .agg(F.expr(f"count_if({IS_RECORD} AND error_message IS NULL) AS rows_loaded"))
        .selectExpr("*", "'loaded' AS action", "bigint(NULL) AS duplicate_of")
    )


def ingest_feed(
    stage: Stage, warehouse: Warehouse, feed: Feed, every: str | None = None
) -> None:
    """Append each new file's valid records to the feed's landing table and quarantine the malformed ones.

    The stream shares the load ledger with batch loads, so neither reloads a file that the other has loaded.
    """
    with warehouse.transaction(f"CREATE {feed.table}", only_if_changed=True) as tx:
        create_landing_tables(tx, (feed,))

    def ingest_batch(tx: Transaction, batch_df: DataFrame) -> None:
        ledger = tx.read(LEDGER).selectExpr("file_id", "true AS is_loaded").distinct()
        numbered_lines, catalog = run_concurrently(
            tx.spark,
            lambda: number_lines(batch_df, feed.multiline),
            lambda: materialize(stage.catalog([feed]).join(ledger, "file_id", "left")),
        )
        files = union_by_name(
            [
                catalog.filter("is_loaded"),
                stage.with_checksums(catalog.filter("is_loaded IS NULL")),
            ]
        )
        # A file can be discovered before its upload is logged. Fail so that the batch is retried on restart.
        is_new = "if(file_id IS NULL, raise_error(stored_name || ' is not in the upload log yet'), is_loaded IS NULL)"
        validated_df = with_errors(
            lookup_join(numbered_lines, files, "stored_name", "left").filter(is_new)
        )
        run_concurrently(
            tx.spark,
            partial(
                tx.append, feed.table, landing_rows(validated_df, feed, tx.started_at)
            ),
            partial(
                tx.append, QUARANTINE, quarantine_rows(validated_df, tx.started_at)
            ),
            partial(tx.append, LEDGER, _build_ledger_entries(validated_df)),
        )

    lines = stage.stream_lines(feed, get_files_per_batch(stage.file_count(), every))
    run_stream(lines, warehouse, f"ingest_{feed.name}", ingest_batch, every)


@job
def stream_file_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Watch the stage and load each new claims file exactly once, quarantining malformed records.

    Returns the loaded and quarantined row counts and the claim totals for each file.
    """
    warehouse = Warehouse(spark, out_dir)
    ingest_feed(
        open_stage(spark, source_dir, warehouse.folder.path, (CLAIMS,)),
        warehouse,
        CLAIMS,
        every,
    )
    current = warehouse.snapshot()
    loaded = typed_claims(current.read(CLAIMS.table)).selectExpr(
        "_file_id AS file_id",
        "_source_file AS source_file",
        "true AS loaded",
        "claimed_children",
        "claim_amount",
    )
    errors = filter_by_feeds(current.read(QUARANTINE), [CLAIMS]).selectExpr(
        "file_id", "source_file", "false AS loaded"
    )
    return (
        union_by_name([loaded, errors])
        .groupBy("file_id", "source_file")
        .agg(
            F.expr("count_if(loaded) AS rows_loaded"),
            F.expr("count_if(NOT loaded) AS rows_quarantined"),
            F.expr("sum(claimed_children) AS children_claimed"),
            sum_money("claim_amount").alias("amount_claimed"),
        )
    )
