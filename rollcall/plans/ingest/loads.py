"""Ingestion jobs.

Each job takes a source (a stage directory, or a directory with a ``stage_files`` table of uploads) and
an ``out_dir`` for the landing tables. Rerunning a job on the same ``out_dir`` loads incrementally.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.numbers import as_amount, sum_money
from rollcall.operators.groups import union_by_name, union_with_label
from rollcall.parallel import run_concurrently
from rollcall.plans.ingest.ledger import LEDGER, get_latest_uploads
from rollcall.plans.ingest.loader import HISTORY, QUARANTINE, load
from rollcall.plans.ingest.policies import (
    LEDGER_RETENTION_DAYS,
    LoadOptions,
    ResendPolicy,
)
from rollcall.registry import job
from rollcall.sources.schemas import CLAIMS, FEEDS, feed_named
from rollcall.sources.stage import open_stage
from rollcall.storage.warehouse import Warehouse

LOAD_ALL_OPTIONS = LoadOptions(on_error="CONTINUE", resent=ResendPolicy.LOAD_AGAIN)
LOAD_ALL_CLAIMS_OPTIONS = replace(LOAD_ALL_OPTIONS, feeds=(CLAIMS,))


def run_load(
    spark: SparkSession, source_dir: str, out_dir: str | None, options: LoadOptions
) -> Warehouse:
    """Stage the source if needed, load it, and return the warehouse containing the landing tables."""
    warehouse = Warehouse(spark, out_dir)
    load(
        open_stage(spark, source_dir, warehouse.folder.path, options.feeds),
        warehouse,
        options,
    )
    return warehouse


@job
def load_files(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    feeds: tuple[str, ...] = tuple(feed.name for feed in FEEDS),
    on_error: str = "SKIP_FILE_10%",
    resent: ResendPolicy = ResendPolicy.REPLACE,
    require_id: bool = True,
    force: bool = False,
    truncate: bool = False,
) -> DataFrame:
    """Run the loader with the given options and summarize the load history by table and status.

    ``on_error`` is CONTINUE, SKIP_FILE, SKIP_FILE_<n>, SKIP_FILE_<n>%, ABORT_STATEMENT or ABORT_DAY.
    ``resent`` controls how a re-uploaded file name is handled: skip_unchanged, load_again or replace.
    ``force`` ignores the ledger, and ``truncate`` truncates the feeds' tables first. Files replaced by
    a later upload are counted as SUPERSEDED, and files that match no feed as UNMATCHED.
    """
    options = LoadOptions(
        tuple(map(feed_named, feeds)),
        on_error,
        resent,
        force=force,
        truncate=truncate,
        require_id=require_id,
    )
    return (
        run_load(spark, source_dir, out_dir, options)
        .read(HISTORY)
        .groupBy("table_name", "status")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("sum(row_parsed) AS rows_parsed"),
            F.expr("sum(row_count) AS rows_loaded"),
            F.expr(
                "sum(if(refused OR status = 'SUPERSEDED', 0, error_count)) AS rows_quarantined"
            ),
            F.expr("sum(if(refused, row_parsed, 0)) AS rows_refused"),
        )
    )


@job
def landing_load(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    on_error: str = "SKIP_FILE",
) -> DataFrame:
    """Load all five feeds into their string-typed landing tables, each file atomically and only once.

    Unchanged re-uploads are skipped. A file with a malformed record is rejected and logged in ``load_history``
    with its first malformed line. Returns every loaded record, with fields named by position.
    """
    snapshot = run_load(
        spark, source_dir, out_dir, LoadOptions(on_error=on_error, memory_days=None)
    ).snapshot()
    records_by_feed = {
        feed.name: snapshot.read(feed.table).selectExpr(
            "_file_id AS file_id",
            "_source_file AS source_file",
            *(
                f"{name} AS field_{position}"
                for position, name in enumerate(feed.columns, 1)
            ),
        )
        for feed in FEEDS
    }
    return union_with_label("feed", records_by_feed)


@job
def claims_load_quarantine(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Truncate the claims table and reload every upload, quarantining malformed records so none are lost.

    Returns the union of loaded and quarantined claims: one row per record, with its outcome.
    """
    snapshot = run_load(
        spark,
        source_dir,
        out_dir,
        replace(LOAD_ALL_CLAIMS_OPTIONS, force=True, truncate=True),
    ).snapshot()
    loaded_df = snapshot.read(CLAIMS.table).selectExpr(
        "_file_id AS file_id",
        "_source_file AS source_file",
        "'loaded' AS outcome",
        *CLAIMS.columns,
    )
    claims_quarantine_df = snapshot.read(QUARANTINE).filter(f"feed = '{CLAIMS.name}'")
    quarantined_df = claims_quarantine_df.selectExpr(
        "file_id",
        "source_file",
        "'quarantined' AS outcome",
        "line_number",
        "rejected_record",
        "error_message",
    )
    return union_by_name([loaded_df, quarantined_df])


@job
def load_abort_on_error(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load files in one statement per feed and day, aborting the whole statement on any malformed record.

    Returns one row per statement, with the location of its first error.
    """
    history_df = run_load(
        spark, source_dir, out_dir, replace(LOAD_ALL_OPTIONS, on_error="ABORT_DAY")
    ).read(HISTORY)
    return (
        history_df.filter("on_error = 'ABORT_DAY'")
        .groupBy("feed", F.expr("date(last_modified) AS load_date"))
        .agg(
            F.expr("count(*) AS files"),
            F.expr("sum(row_parsed) AS rows_parsed"),
            F.expr("sum(error_count) AS error_count"),
            F.expr("if(bool_or(refused), 'LOAD_FAILED', 'LOADED') AS status"),
            F.expr("sum(row_count) AS rows_loaded"),
            F.expr(
                "min(struct(last_modified, file_id, first_error_line)) FILTER (WHERE error_count > 0) AS first"
            ),
        )
        .selectExpr(
            "* EXCEPT (first)",
            "first.file_id AS first_error_file_id",
            "first.first_error_line",
        )
    )


@job
def load_skip_file(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    policies: tuple[str, ...] = ("SKIP_FILE", "SKIP_FILE_5", "SKIP_FILE_10%"),
) -> DataFrame:
    """Load the claims files with per-file error thresholds, using separate tables for each policy.

    Returns one row per policy and file, for comparing the impact of stricter and looser thresholds.
    """
    root = Warehouse(spark, out_dir).folder
    stage = open_stage(spark, source_dir, root.path, (CLAIMS,))

    def load_with_policy(policy: str) -> DataFrame:
        warehouse = Warehouse(spark, root / policy.lower().replace("%", "_percent"))
        load(stage, warehouse, replace(LOAD_ALL_CLAIMS_OPTIONS, on_error=policy))
        return warehouse.read(HISTORY).filter(F.col("on_error") == policy)

    return union_by_name(
        run_concurrently(
            spark, *(partial(load_with_policy, policy) for policy in policies)
        )
    ).selectExpr(
        "on_error AS policy",
        "file_id",
        "file_name",
        "row_parsed AS rows_parsed",
        "error_count",
        "refused AS skipped",
        "row_count AS rows_loaded",
    )


@job
def load_history(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all uploads of all feeds, skipping malformed records, and return the per-file audit trail."""
    history_df = run_load(spark, source_dir, out_dir, LOAD_ALL_OPTIONS).read(HISTORY)
    return history_df.select(
        "file_id",
        "file_name",
        "table_name",
        "status",
        "row_parsed",
        "row_count",
        "error_count",
        "first_error_line",
        "first_error_message",
    )


@job
def load_once_ledger(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    memory_days: int = LEDGER_RETENTION_DAYS,
) -> DataFrame:
    """Load idempotently: retries and unchanged re-uploads add no rows, while corrected files still load.

    Uploads with the same name and content as a loaded file are skipped for ``memory_days``. Returns the ledger.
    """
    warehouse = run_load(
        spark,
        source_dir,
        out_dir,
        LoadOptions(on_error="CONTINUE", memory_days=memory_days),
    )
    return warehouse.read(LEDGER).select(
        "file_id", "file_name", "action", "duplicate_of", "rows_loaded"
    )


@job
def forced_reload(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare forced reloads of the latest claims files, with and without truncating the table first.

    Returns the table totals after each of four loads. A forced reload doubles the total amount
    unless the table is truncated first.
    """
    warehouse = Warehouse(spark, out_dir)
    stage = open_stage(spark, source_dir, warehouse.folder.path, (CLAIMS,))
    latest_uploads_df = get_latest_uploads(stage.catalog())
    steps = {
        "first": LOAD_ALL_CLAIMS_OPTIONS,
        "repeat": LOAD_ALL_CLAIMS_OPTIONS,
        "forced": replace(LOAD_ALL_CLAIMS_OPTIONS, force=True),
        "truncate_and_force": replace(
            LOAD_ALL_CLAIMS_OPTIONS, force=True, truncate=True
        ),
    }

    def load_and_summarize(options: LoadOptions) -> DataFrame:
        file_count = load(stage, warehouse, options, latest_uploads_df)
        return (
            warehouse.read(CLAIMS.table)
            .withColumn("amount", as_amount("claim_amount"))
            .agg(
                F.expr(f"{file_count}L AS files_processed"),
                F.expr("count(*) AS table_rows"),
                F.expr("count(DISTINCT claim_id) AS distinct_claims"),
                sum_money("amount").alias("total_amount"),
            )
        )

    return union_with_label(
        "load_step",
        {step: load_and_summarize(options) for step, options in steps.items()},
    )
