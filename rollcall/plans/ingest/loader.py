"""Load staged files into landing tables and reconcile the record counts.

A load reads its files twice and caches nothing. The first pass only counts records and keeps the
invalid ones, so each file's status is known before any of its rows are written. The second pass
writes the valid records of the accepted files. Landing rows, quarantine, history and ledger are
reconciled and then committed atomically as one version.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import timestamp_ntz_lit
from rollcall.operators.checks import require_none
from rollcall.operators.groups import union_by_name
from rollcall.operators.joins import lookup_join
from rollcall.operators.mutations import delete_matching, delete_where
from rollcall.parallel import run_concurrently
from rollcall.plans.ingest.ledger import (
    LEDGER,
    LEDGER_SCHEMA,
    assign_load_actions,
    split_into_batches,
    get_latest_uploads,
)
from rollcall.plans.ingest.policies import LoadOptions, OnError, ResendPolicy
from rollcall.sources.csv_format import FEED_FORMAT, CsvFormat, with_errors, with_fields
from rollcall.sources.registers import store_current_records
from rollcall.sources.schemas import RECORD_POSITION, Feed
from rollcall.sources.stage import UPLOADS, Stage, StagedFiles, filter_by_feeds
from rollcall.storage.columns import create_empty_df, text_columns
from rollcall.storage.scratch import materialize, scratch_scope
from rollcall.storage.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = {
    "feed": "string",
    "file_id": "bigint",
    "source_file": "string",
    "line_number": "bigint",
    "error_character": "int",
    **text_columns("record_id", "rejected_record", "error_message"),
    "quarantined_at": "timestamp_ntz",
    "latest_file_id": "bigint",
    "resolution": "string",
}

HISTORY = "load_history"
HISTORY_SCHEMA = {
    **UPLOADS,
    **text_columns("table_name", "on_error", "status"),
    "refused": "boolean",
    **dict.fromkeys(
        ("row_parsed", "row_count", "error_count", "first_error_line"), "bigint"
    ),
    "first_error_message": "string",
    "last_load_time": "timestamp_ntz",
}

# Under ResendPolicy.REPLACE, tables are bucketed by file name to limit how much data a correction rewrites.
_MIN_BUCKETS = 8
_BYTES_PER_BUCKET = 2**30


def load(
    stage: Stage,
    warehouse: Warehouse,
    options: LoadOptions,
    uploads: DataFrame | None = None,
) -> int:
    """Load new files from the stage, or from the given subset of its catalog, and return the number of files read.

    Rejected files are not added to the ledger, so a load with a different error policy retries them.
    Files that match no feed are recorded in the load history.
    """
    policy = OnError.named(options.on_error)
    files_read = 0
    statement = (
        f"LOAD {', '.join(feed.table for feed in options.feeds)} ON ERROR {policy.name}"
    )
    ledger, processed_ids = _get_ledger_state(warehouse.snapshot(), policy, options)
    with scratch_scope(warehouse.spark):
        staged = stage.catalog() if uploads is None else uploads
        new_uploads = stage.with_checksums(
            filter_by_feeds(staged, options.feeds).join(
                processed_ids, "file_id", "left_anti"
            )
        )
        batches = split_into_batches(
            assign_load_actions(new_uploads, ledger, options), options
        )
        for commit_group in (
            [batches]
            if options.force or options.truncate
            else [[batch] for batch in batches]
        ):
            with warehouse.transaction(statement, only_if_changed=True) as tx:
                _prepare_tables(tx, options)
                files_read += sum(
                    _load_batch(tx, stage, batch, policy, options)
                    for batch in commit_group
                )
        if not stage.is_logged:
            record_unmatched_uploads(warehouse, staged.filter("feed IS NULL"))
    return files_read


def record_unmatched_uploads(warehouse: Warehouse, uploads: DataFrame) -> None:
    """Record uploads that no load has processed as UNMATCHED in the load history, so they are not overlooked."""
    with warehouse.transaction("NOTE unmatched files", only_if_changed=True) as tx:
        processed_ids = (
            tx.read(HISTORY).select("file_id").union(tx.read(LEDGER).select("file_id"))
        )
        unmatched = uploads.join(processed_ids, "file_id", "left_anti")
        if unmatched_count := unmatched.count():
            log.warning(
                "%d staged files were taken by no load; %s lists them as UNMATCHED",
                unmatched_count,
                HISTORY,
            )
            tx.append(
                HISTORY,
                _unread_history_rows(
                    tx, unmatched.withColumn("status", F.lit("UNMATCHED"))
                ),
            )


def create_landing_tables(tx: Transaction, feeds: tuple[Feed, ...]) -> None:
    """Create the feed, quarantine and ledger tables if they do not exist."""
    for feed in feeds:
        tx.create(feed.table, feed.schema | RECORD_POSITION)
    tx.create(QUARANTINE, QUARANTINE_SCHEMA)
    tx.create(LEDGER, LEDGER_SCHEMA)


def landing_rows(
    checked_lines: DataFrame,
    feed: Feed,
    loaded_at: datetime,
    csv: CsvFormat = FEED_FORMAT,
) -> DataFrame:
    """Convert the valid records in the output of ``with_errors`` to rows of the feed's landing table."""
    valid = checked_lines.filter(f"{csv.is_record} AND error_message IS NULL")
    return with_fields(valid, feed.positions, csv).selectExpr(
        *feed.columns,
        f"TIMESTAMP_NTZ '{loaded_at}' AS _loaded_at",
        "file_name AS _source_file",
        "last_modified AS _uploaded_at",
        "file_id AS _file_id",
        "line_number AS _line_number",
    )


def quarantine_rows(
    checked_lines: DataFrame, quarantined_at: datetime, csv: CsvFormat = FEED_FORMAT
) -> DataFrame:
    """Convert the invalid records in the output of ``with_errors`` to open quarantine entries."""
    return with_fields(
        checked_lines.filter("error_message IS NOT NULL"), {"record_id": 1}, csv
    ).selectExpr(
        "feed",
        "file_id",
        "file_name AS source_file",
        "line_number",
        "error_character",
        "record_id",
        "record AS rejected_record",
        "error_message",
        f"TIMESTAMP_NTZ '{quarantined_at}' AS quarantined_at",
        "file_id AS latest_file_id",
        "'open' AS resolution",
    )


def _prepare_tables(tx: Transaction, options: LoadOptions) -> None:
    create_landing_tables(tx, options.feeds)
    tx.create(HISTORY, HISTORY_SCHEMA)
    if options.truncate:
        for feed in options.feeds:
            tx.truncate(feed.table)
        feed_predicate = " OR ".join(f"feed = '{feed.name}'" for feed in options.feeds)
        run_concurrently(
            tx.spark,
            *(
                partial(delete_where, tx, table, feed_predicate)
                for table in (QUARANTINE, LEDGER)
            ),
        )


def _get_refused_files(snapshot: Snapshot, policy: OnError) -> DataFrame:
    """Return the files that the load history shows were already rejected under this policy."""
    return (
        snapshot.read(HISTORY)
        .filter(F.col("on_error") == policy.name)
        .filter("refused")
        .select("file_id", "refused")
    )


def _get_ledger_state(
    snapshot: Snapshot, policy: OnError, options: LoadOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the ledger entries that apply to this load and the ids of the files it can skip."""
    is_full_load = options.force or options.truncate or LEDGER not in snapshot.tables
    ledger = (
        create_empty_df(snapshot.spark, LEDGER_SCHEMA)
        if is_full_load
        else snapshot.read(LEDGER)
    )
    processed_ids = ledger.select("file_id")
    # Under a per-file policy, a previously rejected file would just be rejected again.
    if HISTORY in snapshot.tables and not policy.statement and not is_full_load:
        processed_ids = processed_ids.union(
            _get_refused_files(snapshot, policy).select("file_id")
        )
    return ledger, processed_ids


def _table_name(feeds: tuple[Feed, ...]) -> Column:
    when_clauses = " ".join(f"WHEN '{feed.name}' THEN '{feed.table}'" for feed in feeds)
    return F.expr(f"CASE feed {when_clauses} END")


def _unread_history_rows(tx: Transaction, uploads: DataFrame) -> DataFrame:
    """Build history rows, without parse counts, for uploads that were assigned a status but never read."""
    history = uploads.selectExpr("*", "false AS refused", "0L AS row_count")
    timestamped = history.withColumn("last_load_time", timestamp_ntz_lit(tx.started_at))
    return union_by_name(
        [create_empty_df(tx.spark, HISTORY_SCHEMA), timestamped]
    ).select(*HISTORY_SCHEMA)


def _load_batch(
    tx: Transaction,
    stage: Stage,
    decisions: DataFrame,
    policy: OnError,
    options: LoadOptions,
) -> int:
    files = stage.select(
        decisions.filter("action = 'loaded'").select(*UPLOADS),
        options.feeds,
        options.csv,
    )
    skipped = decisions.filter("action <> 'loaded'").withColumn(
        "rows_loaded", F.expr("0L")
    )
    if files.count:
        _load_files(tx, files, policy, options, skipped)
    elif not skipped.isEmpty():
        tx.append(LEDGER, skipped.select(*LEDGER_SCHEMA))
    if options.resent is ResendPolicy.REPLACE and not skipped.isEmpty():
        superseded = skipped.withColumns(
            {"status": F.lit("SUPERSEDED"), "on_error": F.lit(policy.name)}
        )
        tx.append(
            HISTORY,
            _unread_history_rows(
                tx, superseded.withColumn("table_name", _table_name(options.feeds))
            ),
        )
    return files.count


def _load_files(
    tx: Transaction,
    files: StagedFiles,
    policy: OnError,
    options: LoadOptions,
    skipped: DataFrame,
) -> None:
    validate = partial(
        with_errors, require_id=options.require_id, feeds=options.feeds, csv=options.csv
    )
    record_counts = materialize(_count_records(validate(files.lines()), options.csv))
    history_rows = _build_history_rows(
        files.uploads, record_counts, policy, options, tx.started_at
    )
    appended_history = tx.append(
        HISTORY,
        history_rows.join(
            _get_refused_files(tx, policy), ["file_id", "refused"], "left_anti"
        ),
    )
    processed = appended_history.scan(tx.spark).filter("NOT refused")
    accepted = processed.filter("status <> 'SUPERSEDED'")

    def write_landing(feed: Feed) -> DataFrame:
        if options.resent is ResendPolicy.REPLACE:
            tx.bucket(
                feed.table,
                "_source_file",
                max(files.size(feed) // _BYTES_PER_BUCKET, _MIN_BUCKETS),
            )
            delete_matching(
                tx,
                feed.table,
                filter_by_feeds(accepted, [feed]).selectExpr(
                    "file_name AS _source_file"
                ),
            )
        checked_lines = validate(files.lines([feed], among=accepted))
        landed = tx.append(
            feed.table, landing_rows(checked_lines, feed, tx.started_at, options.csv)
        )
        return landed.scan(tx.spark).selectExpr("_file_id AS file_id", "1L AS landed")

    def write_quarantine() -> DataFrame:
        accepted_counts = lookup_join(
            record_counts, accepted.select("file_id", "file_name", "feed"), "file_id"
        )
        quarantined = tx.append(
            QUARANTINE, quarantine_rows(accepted_counts, tx.started_at, options.csv)
        )
        return quarantined.scan(tx.spark).selectExpr("file_id", "1L AS quarantined")

    def write_ledger() -> None:
        action = "if(status = 'SUPERSEDED', 'superseded', 'loaded') AS action"
        entries = processed.selectExpr("*", action, "row_count AS rows_loaded")
        tx.append(LEDGER, union_by_name([skipped, entries]).select(*LEDGER_SCHEMA))

    _, *written_counts = run_concurrently(
        tx.spark,
        write_ledger,
        write_quarantine,
        *(partial(write_landing, feed) for feed in files.feeds),
    )
    run_concurrently(
        tx.spark,
        partial(
            require_none,
            "files whose stored rows differ from their records",
            _find_row_count_mismatches(accepted, written_counts),
        ),
        *(
            partial(store_current_records, tx, feed)
            for feed in files.feeds
            if feed.register
        ),
    )


def _count_records(checked_lines: DataFrame, csv: CsvFormat) -> DataFrame:
    """Count records, returning one row per invalid record and one row per file for all its other lines."""
    error_cols = (
        f"if(error_message IS NULL, NULL, {name}) AS {name}"
        for name in ("line_number", "record")
    )
    return (
        checked_lines.selectExpr(
            "file_id",
            "error_message",
            "error_character",
            f"{csv.is_record} AS is_record",
            *error_cols,
        )
        .groupBy("file_id", "line_number", "record", "error_message", "error_character")
        .agg(F.expr("count_if(is_record) AS records"))
    )


def _build_history_rows(
    uploads: DataFrame,
    record_counts: DataFrame,
    policy: OnError,
    options: LoadOptions,
    loaded_at: datetime,
) -> DataFrame:
    """Build one load history row per file, with its status and record counts."""
    file_counts = record_counts.groupBy("file_id").agg(
        F.expr("sum(records) AS records"),
        F.expr("count(error_message) AS errors"),
        F.expr("min(line_number) AS first_error_line"),
        F.expr("min_by(error_message, line_number) AS first_error_message"),
    )
    missing_file_check = (
        "if(text_bytes > 0, raise_error(file_name || ' is missing from the stage'), 0)"
    )
    files = uploads.join(file_counts, "file_id", "left").selectExpr(
        "*",
        f"coalesce(records, {missing_file_check}) AS row_parsed",
        "coalesce(errors, 0) AS error_count",
        "date(last_modified) AS upload_date",
    )
    if policy.statement:
        failed = (
            files.filter(policy.too_broken)
            .selectExpr(*policy.statement, "true AS refused")
            .distinct()
        )
        files = lookup_join(
            files, failed, policy.statement, "left", skew_from=files
        ).fillna({"refused": False})
    else:
        files = files.withColumn("refused", F.expr(policy.too_broken))
    if options.resent is ResendPolicy.REPLACE and policy.name != "CONTINUE":
        latest_accepted = get_latest_uploads(
            files.filter("NOT refused").select(*UPLOADS)
        ).selectExpr("file_id", "true AS counts")
        files = files.join(latest_accepted, "file_id", "left").fillna({"counts": False})
    else:
        files = files.withColumn("counts", ~F.col("refused"))
    status = """
        CASE WHEN refused THEN 'LOAD_FAILED'
             WHEN NOT counts THEN 'SUPERSEDED'
             WHEN error_count = 0 THEN 'LOADED'
             WHEN error_count = row_parsed THEN 'LOAD_FAILED'
             ELSE 'PARTIALLY_LOADED' END"""
    return files.withColumns(
        {
            "table_name": _table_name(options.feeds),
            "on_error": F.lit(policy.name),
            "status": F.expr(status),
            "row_count": F.expr("if(counts, row_parsed - error_count, 0)"),
            "last_load_time": timestamp_ntz_lit(loaded_at),
        }
    ).select(*HISTORY_SCHEMA)


def _find_row_count_mismatches(
    accepted: DataFrame, written_counts: list[DataFrame]
) -> DataFrame:
    negated_expected = accepted.selectExpr(
        "file_id", "-row_count AS landed", "-error_count AS quarantined"
    )
    return (
        union_by_name([negated_expected, *written_counts])
        .groupBy("file_id")
        .agg(
            F.expr("sum(landed) AS surplus_landed"),
            F.expr("sum(quarantined) AS surplus_quarantined"),
        )
        .filter("surplus_landed <> 0 OR surplus_quarantined <> 0")
    )
