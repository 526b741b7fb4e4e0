"""Load ledger: track processed uploads and decide how to handle new ones."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.groups import latest_per_key, union_by_name
from rollcall.operators.joins import lookup_join
from rollcall.plans.ingest.policies import LoadOptions, ResendPolicy
from rollcall.storage.columns import text_columns
from rollcall.storage.scratch import materialize

LEDGER = "load_ledger"
LEDGER_SCHEMA = {
    "file_id": "bigint",
    **text_columns("feed", "file_name", "checksum"),
    "last_modified": "timestamp_ntz",
    "action": "string",
    "duplicate_of": "bigint",
    "rows_loaded": "bigint",
}
UPLOAD_ORDER = ("last_modified", "file_id")

_FILE_KEY = ("feed", "file_name")
_CONTENT_KEY = (*_FILE_KEY, "checksum")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each feed and file name."""
    return latest_per_key(uploads, _FILE_KEY, UPLOAD_ORDER)


def assign_load_actions(
    new_uploads: DataFrame, ledger: DataFrame, options: LoadOptions
) -> DataFrame:
    """Assign an action to each upload not yet in the ledger: 'loaded', 'skipped' or 'superseded'.

    For a skipped upload, duplicate_of is the file id of the upload it duplicates.
    """
    loaded = ledger.filter("action = 'loaded'").select(*_CONTENT_KEY, *UPLOAD_ORDER)
    if options.resent is ResendPolicy.SKIP_UNCHANGED:
        return _skip_unchanged(new_uploads, loaded, options.memory_days)
    if options.resent is ResendPolicy.REPLACE:
        return materialize(
            _supersede(new_uploads, loaded, all_accepted=options.on_error == "CONTINUE")
        )
    return new_uploads.selectExpr(
        "*", "'loaded' AS action", "bigint(NULL) AS duplicate_of"
    )


def split_into_batches(decisions: DataFrame, options: LoadOptions) -> list[DataFrame]:
    """Split the decisions into batches by upload date, oldest first. ABORT_STATEMENT requires a single batch."""
    if options.on_error == "ABORT_STATEMENT":
        return [decisions]
    date_col = F.col("last_modified").cast("date")
    start_dates = []
    batch_files = 0
    batch_bytes = 0
    # Safe to collect: there is only one row per upload date.
    daily_totals = (
        decisions.groupBy(date_col).agg(F.count("*"), F.sum("stored_bytes")).collect()
    )
    for upload_date, day_files, day_bytes in sorted(daily_totals):
        if (
            not start_dates
            or batch_files + day_files > options.commit_files
            or batch_bytes + day_bytes > options.commit_bytes
        ):
            start_dates.append(upload_date)
            batch_files = batch_bytes = 0
        batch_files = batch_files + day_files
        batch_bytes = batch_bytes + day_bytes
    batches = [
        decisions.filter((date_col >= start) & (date_col < end))
        for start, end in pairwise(start_dates)
    ]
    return [
        *batches,
        decisions.filter(date_col >= start_dates[-1]) if batches else decisions,
    ]


def _supersede(
    new_uploads: DataFrame, loaded: DataFrame, all_accepted: bool
) -> DataFrame:
    """Supersede uploads older than a known accepted upload of the same file. The rest must be read and validated."""
    accepted = (
        loaded.unionByName(new_uploads.select(*loaded.columns))
        if all_accepted
        else loaded
    )
    sort_key = f"struct({', '.join(UPLOAD_ORDER)})"
    latest_accepted = get_latest_uploads(accepted).selectExpr(
        *_FILE_KEY, f"{sort_key} AS winner"
    )
    return lookup_join(new_uploads, latest_accepted, _FILE_KEY, "left").selectExpr(
        "* EXCEPT (winner)",
        f"if({sort_key} < winner, 'superseded', 'loaded') AS action",
        "bigint(NULL) AS duplicate_of",
    )


def _skip_unchanged(
    new_uploads: DataFrame, loaded: DataFrame, retention_days: int | None
) -> DataFrame:
    """Deduplicate uploads by feed, file name and checksum within the retention window, marking duplicates as skipped.

    A skipped duplicate does not extend the window, so the same content is loaded again once it expires.
    Each iteration resolves the next window for all content keys at once, so the iteration count depends
    on how many windows the uploads span, not on the number of duplicates.
    """
    within_retention = (
        None
        if retention_days is None
        else f"last_modified <= loaded_on + INTERVAL {24 * retention_days:d} HOURS"
    )

    def match_to_loads(uploads: DataFrame, loads: DataFrame) -> DataFrame:
        loads = loads.selectExpr(
            *_CONTENT_KEY, "file_id AS loaded_as", "last_modified AS loaded_on"
        )
        return lookup_join(
            uploads, loads, _CONTENT_KEY, "left", where=within_retention
        ).drop("loaded_on")

    matched = match_to_loads(
        new_uploads, latest_per_key(loaded, _CONTENT_KEY, UPLOAD_ORDER)
    )
    while True:
        unmatched = matched.filter("loaded_as IS NULL").drop("loaded_as")
        earliest = unmatched.groupBy(*_CONTENT_KEY).agg(
            F.min(F.struct(*UPLOAD_ORDER)).alias("first")
        )
        rematched = match_to_loads(unmatched, earliest.select(*_CONTENT_KEY, "first.*"))
        matched = materialize(
            union_by_name([matched.filter("loaded_as IS NOT NULL"), rematched])
        )
        if retention_days is None or matched.filter("loaded_as IS NULL").isEmpty():
            return matched.selectExpr(
                "* EXCEPT (loaded_as)",
                "if(loaded_as = file_id, 'loaded', 'skipped') AS action",
                "nullif(loaded_as, file_id) AS duplicate_of",
            )
