"""Handle files and claims that a source resends with corrected values."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date_key, timestamp_ntz_lit
from rollcall.operators.checks import require_same_count
from rollcall.operators.groups import latest_per_key, union_by_name
from rollcall.operators.joins import lookup_join
from rollcall.operators.mutations import replace_matching
from rollcall.plans.cleaning import current_claims
from rollcall.plans.ingest.ledger import LEDGER, get_latest_uploads
from rollcall.plans.ingest.loader import QUARANTINE
from rollcall.plans.ingest.loads import LOAD_ALL_CLAIMS_OPTIONS, run_load
from rollcall.plans.ingest.policies import ResendPolicy
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import CLAIMS, RECORD_POSITION, Feed
from rollcall.sources.stage import filter_by_feeds
from rollcall.storage.scratch import materialize
from rollcall.storage.warehouse import Warehouse

CURRENT_CLAIMS = "current_claims"

_MERGE_WATERMARK = "current_claims_merged_through"


@job
def corrected_file_reload(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load claims files, atomically replacing rows previously loaded under the same file name.

    Returns the claims table. ``revision`` is the number of times a row's file has been uploaded.
    """
    snapshot = run_load(
        spark,
        source_dir,
        out_dir,
        replace(LOAD_ALL_CLAIMS_OPTIONS, resent=ResendPolicy.REPLACE),
    ).snapshot()
    revisions = (
        filter_by_feeds(snapshot.read(LEDGER), [CLAIMS])
        .groupBy(F.expr("file_name AS _source_file"))
        .agg(F.expr("int(count(DISTINCT file_id)) AS revision"))
    )
    return lookup_join(
        snapshot.read(CLAIMS.table), revisions, "_source_file"
    ).selectExpr(
        "_source_file AS source_file",
        "_file_id AS file_id",
        "revision",
        *CLAIMS.columns,
    )


def resolve_quarantine(warehouse: Warehouse, feed: Feed) -> None:
    """Update the resolution of the feed's quarantined records based on the latest upload of each file.

    Only entries whose file has been re-uploaded since they were last resolved are processed.
    """
    with warehouse.transaction(
        f"RESOLVE {QUARANTINE} OF {feed.table}", only_if_changed=True
    ) as tx:
        quarantine = tx.read(QUARANTINE)
        latest_uploads = get_latest_uploads(
            filter_by_feeds(tx.read(LEDGER), [feed])
        ).selectExpr(
            "file_name AS source_file",
            "file_id AS latest_file_id",
            "coalesce(duplicate_of, file_id) AS read_as",
        )
        last_resolved = filter_by_feeds(quarantine, [feed]).selectExpr(
            "feed", "source_file", "latest_file_id AS seen"
        )
        outdated = (
            last_resolved.distinct()
            .join(latest_uploads, "source_file")
            .filter("seen <> latest_file_id")
        )
        resent_files = materialize(outdated.drop("seen").distinct())
        min_file_id, max_file_id = resent_files.agg(
            F.min("read_as"), F.max("read_as")
        ).first()
        if min_file_id is None:
            return
        entries = lookup_join(
            quarantine.drop("latest_file_id", "resolution"),
            resent_files,
            ["feed", "source_file"],
        )

        # The file id range is pushed down to the scan, which skips the row groups of older uploads.
        landed = tx.read(feed.table).filter(
            F.col("_file_id").between(min_file_id, max_file_id)
        )
        valid = landed.selectExpr(
            "_file_id AS read_as", f"{feed.id_column} AS record_id", "true AS sound"
        )
        invalid = entries.selectExpr(
            "file_id AS read_as", "record_id", "false AS sound"
        )
        resent_records = (
            lookup_join(
                union_by_name([valid, invalid]),
                resent_files.select("read_as"),
                "read_as",
                "left_semi",
            )
            .groupBy("read_as", "record_id")
            .agg(F.expr("bool_or(sound) AS sound"))
        )
        resolution = """
            CASE WHEN read_as = file_id THEN 'open'
                 WHEN sound THEN 'fixed'
                 WHEN NOT sound THEN 'still_broken'
                 ELSE 'dropped' END"""
        joined = lookup_join(entries, resent_records, ["read_as", "record_id"], "left")
        resolved = joined.withColumn("resolution", F.expr(resolution))
        replace_matching(
            tx,
            QUARANTINE,
            resent_files.select("feed", "source_file"),
            resolved.select(*quarantine.columns),
        )
        require_same_count(QUARANTINE, quarantine, tx.read(QUARANTINE))


@job
def quarantine_resolution(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each quarantined claim record as open, fixed, still broken or silently dropped."""
    warehouse = run_load(spark, source_dir, out_dir, LOAD_ALL_CLAIMS_OPTIONS)
    resolve_quarantine(warehouse, CLAIMS)
    return filter_by_feeds(warehouse.read(QUARANTINE), [CLAIMS]).selectExpr(
        "file_id",
        "line_number",
        "source_file AS file_name",
        "record_id AS claim_id",
        "latest_file_id",
        "resolution",
    )


def seed_current_claims(warehouse: Warehouse, landed_claims: DataFrame) -> None:
    """Initialize the current-claims table with the latest landed row of each claim."""
    null_position_cols = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in RECORD_POSITION.items()
    )
    seed = current_claims(landed_claims).selectExpr(
        *CLAIMS.columns, "_source_file", *null_position_cols, "'kept' AS action"
    )
    with warehouse.transaction(f"CREATE {CURRENT_CLAIMS}") as tx:
        tx.replace(
            CURRENT_CLAIMS,
            seed.withColumn("date_key", as_date_key("claim_month")),
            "date_key",
        )


def merge_loaded_claims(warehouse: Warehouse) -> None:
    """Upsert the claim records loaded since the last merge into the current-claims table.

    The most recently uploaded record takes precedence, so the merge is idempotent and independent of
    merge order. Only month partitions containing a restated claim are rewritten, and their other rows
    are carried over unchanged.
    """
    with warehouse.transaction(f"MERGE {CLAIMS.table} INTO {CURRENT_CLAIMS}") as tx:
        staged = tx.read(CLAIMS.table).filter("claim_id IS NOT NULL")
        if _MERGE_WATERMARK in tx.marks:
            staged = staged.filter(
                F.col("_loaded_at") > timestamp_ntz_lit(tx.marks[_MERGE_WATERMARK])
            )
        claim_ids = materialize(staged.select("claim_id").distinct())
        affected = tx.take_out(
            CURRENT_CLAIMS,
            lambda df: lookup_join(df, claim_ids, "claim_id", "left_semi", even=True),
        )
        affected = tx.read(CURRENT_CLAIMS, ()) if affected is None else affected

        restated = lookup_join(
            affected, claim_ids, "claim_id", "left_semi", even=True
        ).drop("date_key")
        candidates = (
            staged.drop("_loaded_at")
            .withColumn("action", F.lit("inserted"))
            .unionByName(restated)
        )
        latest = latest_per_key(
            candidates,
            ["claim_id"],
            list(RECORD_POSITION),
            F.expr("bool_or(action <> 'inserted') AS was_landed"),
        )
        derived_cols = {
            "action": F.expr(
                "if(action = 'inserted' AND was_landed, 'replaced', action)"
            ),
            "date_key": as_date_key("claim_month"),
        }
        unchanged = lookup_join(affected, claim_ids, "claim_id", "left_anti", even=True)
        tx.append(
            CURRENT_CLAIMS,
            latest.withColumns(derived_cols).drop("was_landed").unionByName(unchanged),
        )
        tx.marks[_MERGE_WATERMARK] = str(tx.started_at)


@job
def claims_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Upsert newly staged and restated claims into a table with one row per claim.

    Uploads are read from ``stage_dir``, which defaults to ``data_dir``. Malformed records and records
    without a claim id are quarantined. ``action`` indicates whether an existing claim was kept or
    replaced, or a new one was inserted.
    """
    warehouse = Warehouse(spark, out_dir)
    if not warehouse.has(CURRENT_CLAIMS):
        seed_current_claims(warehouse, Landing(spark, data_dir).claims)
    run_load(
        spark,
        stage_dir or data_dir,
        warehouse.folder.path,
        replace(LOAD_ALL_CLAIMS_OPTIONS, require_id=True),
    )
    merge_loaded_claims(warehouse)
    return warehouse.read(CURRENT_CLAIMS).selectExpr(
        *CLAIMS.columns, "_source_file AS source_file", "action"
    )
