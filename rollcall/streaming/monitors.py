"""Streaming jobs that incrementally maintain monitoring tables.

Each job watches ``inbox_dir`` for Parquet files, or the landing table by default, and stores its
tables and checkpoint in ``out_dir``. There is no watermark, because an audit must not drop late data.
Rows that a corrected file deletes from a landing table are retracted, and reference data changes are picked up.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date_key, to_date_key, month_index
from rollcall.operators.checks import require_none
from rollcall.operators.groups import (
    fingerprint,
    find_duplicate_keys,
    union_by_name,
    top_per_group,
)
from rollcall.operators.joins import lookup_join
from rollcall.operators.mutations import replace_matching
from rollcall.plans.audit.months import with_excess_over_effective_terms
from rollcall.plans.cleaning import (
    clean_operators,
    typed_claims,
    typed_enrollment,
    with_operator_id,
    filter_within_history,
)
from rollcall.plans.licenses import license_history
from rollcall.plans.program import CLAIM_GRAIN, IS_IMPOSSIBLE, LICENSE_TERMS
from rollcall.plans.star.builds import dim_operator_initial
from rollcall.plans.star.dimensions import merge_operator_register
from rollcall.plans.star.model import apply_license_changes, facts_in_step
from rollcall.plans.star.tables import DIM_OPERATOR
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import CLAIMS, ENROLLMENT, FACILITIES, OPERATORS
from rollcall.storage.columns import Schema, text_columns
from rollcall.storage.scratch import materialize, scratch_scope
from rollcall.storage.warehouse import Transaction, Warehouse
from rollcall.streaming.inbox import Inbox, open_inbox
from rollcall.streaming.runner import run_stream

BREACH_MONTHS = "breach_months"
DUPLICATE_ALERTS = "duplicate_alerts"
CLAIM_SIGHTINGS = "claim_sightings"
ENROLLMENT_QUALITY = "enrollment_quality"

# An enrollment row is late if it is loaded at least this many calendar months after its reporting month.
_LATENESS_THRESHOLD_MONTHS = 2

_BREACH_SCHEMA = {
    **text_columns("operator_id", "claim_month"),
    "capacity_in_force": "int",
    **dict.fromkeys(("children_claimed", "excess_children", "claim_rows"), "bigint"),
    "amount_claimed": "decimal(22,2)",
    "date_key": "int",
}
_ALERT_SCHEMA = {
    **text_columns(*CLAIM_GRAIN),
    "distinct_claims": "bigint",
    **text_columns("first_claim_id", "second_claim_id"),
    "detected_at": "timestamp_ntz",
    "date_key": "int",
}


@dataclass(frozen=True)
class _Stream:
    name: str
    rows: DataFrame
    apply_batch: Callable[[Transaction, DataFrame], None]


def _prepare_stream(
    warehouse: Warehouse,
    stream_name: str,
    table: str,
    schema: Schema,
    *lookup_dfs: DataFrame,
) -> str:
    """Create the target table if needed and return the stream's checkpoint name.

    A stream's state is only valid for the ``lookup_dfs`` that its rows were joined to. If they have changed, the
    table is truncated and the stream gets a new name, forcing a full reprocess. A table with a date_key is
    partitioned by month, so that a batch rewrites only the affected partitions.
    """
    fingerprints = [fingerprint(df) for df in lookup_dfs]
    with warehouse.transaction(f"CREATE {table}", only_if_changed=True) as tx:
        tx.create(table, schema, "date_key" if "date_key" in schema else None)
        previous_fingerprints, restarts = tx.marks.get(
            f"{stream_name}_basis", (fingerprints, 0)
        )
        if previous_fingerprints != fingerprints:
            tx.truncate(table)
            restarts += 1
        tx.marks[f"{stream_name}_basis"] = [fingerprints, restarts]
    return f"{stream_name}_{restarts}" if restarts else stream_name


def _run_with_replanning(
    warehouse: Warehouse,
    data_dir: str,
    table: str,
    lookup_tables: Sequence[str],
    build_stream: Callable[[Landing, Inbox], _Stream],
    inbox_dir: str | None,
    every: str | None,
) -> None:
    """Build and run a stream over ``table``, rebuilding it whenever the files of a lookup table change."""
    spark, is_finished = warehouse.spark, False

    def get_lookup_states(landing: Landing) -> list:
        return [landing.state(name) for name in lookup_tables if every]

    def poll_sources() -> bool:
        current_landing = Landing(spark, data_dir)
        inbox.take_in(current_landing)
        return get_lookup_states(current_landing) == initial_states

    while not is_finished:
        landing = Landing(spark, data_dir)
        initial_states, inbox = get_lookup_states(landing), open_inbox(
            landing, table, warehouse, inbox_dir
        )
        with scratch_scope(spark):
            stream = build_stream(landing, inbox)
            is_finished = run_stream(
                stream.rows,
                warehouse,
                stream.name,
                stream.apply_batch,
                every,
                poll_sources,
            )


def _net_sum_sql(column: str) -> str:
    """Return SQL for a sum net of retractions. It is null once all non-null values have been retracted."""
    return f"if(sum(_copies) FILTER (WHERE {column} IS NOT NULL) > 0, sum(_copies * {column}), NULL)"


@job
def stream_breach_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the table of operator-months that exceed the effective capacity as claims stream in.

    Spark's state store holds one running total per operator and month. Each total that a batch updates is
    re-evaluated, so a correction that brings a month back within capacity removes its breach record.
    """
    warehouse = Warehouse(spark, out_dir)

    def build_stream(landing: Landing, inbox: Inbox) -> _Stream:
        operator_lookup = landing.facilities.select(
            "facility_id", "operator_id"
        ).filter("operator_id IS NOT NULL")
        licenses = materialize(license_history(landing))

        def merge_breaches(tx: Transaction, batch_df: DataFrame) -> None:
            updates = materialize(batch_df, spark)
            excess = with_excess_over_effective_terms(
                updates, licenses
            ).withColumnRenamed("excess", "excess_children")
            breaches = excess.filter("excess_children > 0").select(*_BREACH_SCHEMA)
            replace_matching(
                tx,
                BREACH_MONTHS,
                updates.select("operator_id", "claim_month"),
                breaches,
            )

        claims = typed_claims(filter_within_history(inbox.stream(every)))
        measures = claims.select(
            *CLAIM_GRAIN, "claimed_children", "claim_amount", "_copies"
        )
        totals = (
            with_operator_id(measures, operator_lookup, skew_from=inbox.backlog())
            .groupBy("operator_id", "claim_month")
            .agg(
                F.expr("sum(_copies) AS claim_rows"),
                F.expr(f"{_net_sum_sql('claimed_children')} AS children_claimed"),
                F.expr(
                    f"CAST({_net_sum_sql('claim_amount')} AS decimal(22,2)) AS amount_claimed"
                ),
            )
        )
        name = _prepare_stream(
            warehouse,
            "breach_monitor",
            BREACH_MONTHS,
            _BREACH_SCHEMA,
            operator_lookup,
            licenses,
        )
        return _Stream(name, totals, merge_breaches)

    lookup_tables = (FACILITIES.table, OPERATORS.table, "license_changes")
    _run_with_replanning(
        warehouse, data_dir, CLAIMS.table, lookup_tables, build_stream, inbox_dir, every
    )
    return warehouse.read(BREACH_MONTHS).drop("date_key")


def _build_duplicate_alerts(claim_counts: DataFrame) -> DataFrame:
    """Return the facility-months that have multiple claim IDs, with the first two IDs by load time."""
    active_claims = claim_counts.filter("copies > 0")
    claims = active_claims.groupBy(*CLAIM_GRAIN, "claim_id").agg(
        F.expr("min(landed_at) AS landed_at")
    )
    earliest_claims = top_per_group(
        claims, CLAIM_GRAIN, ["landed_at", "claim_id"], 2, "place"
    )
    return (
        union_by_name(
            [earliest_claims, claims.selectExpr(*CLAIM_GRAIN, "landed_at AS counted")]
        )
        .groupBy(*CLAIM_GRAIN)
        .agg(
            F.expr("count(counted) AS distinct_claims"),
            F.expr("max(claim_id) FILTER (WHERE place = 1) AS first_claim_id"),
            F.expr("max(claim_id) FILTER (WHERE place = 2) AS second_claim_id"),
            F.expr("max(landed_at) FILTER (WHERE place = 2) AS detected_at"),
        )
        .filter("distinct_claims > 1")
        .withColumn("date_key", as_date_key("claim_month"))
    )


@job
def stream_duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise an alert as soon as a second distinct claim arrives for the same facility and month.

    A redelivered claim does not trigger an alert. Each batch appends to ``claim_sightings``, and alerts for
    the affected facility-months are recomputed from that table, so arrival order does not matter.
    """
    warehouse = Warehouse(spark, out_dir)
    group_cols = (*CLAIM_GRAIN, "claim_id", "landed_at")

    def merge_alerts(tx: Transaction, batch_df: DataFrame) -> None:
        batch_counts = (
            batch_df.withColumnRenamed("_loaded_at", "landed_at")
            .groupBy(*group_cols)
            .agg(F.expr("sum(_copies) AS copies"))
            .withColumn("date_key", as_date_key("claim_month"))
            .dropna(subset=["facility_id", "date_key"])
        )
        appended = tx.append(CLAIM_SIGHTINGS, batch_counts, "date_key")
        affected_keys = appended.scan(spark).select(*CLAIM_GRAIN).distinct()
        history = lookup_join(
            tx.read(CLAIM_SIGHTINGS, appended.partitions),
            affected_keys,
            CLAIM_GRAIN,
            "left_semi",
        )
        claim_counts = materialize(
            history.groupBy(*group_cols).agg(F.expr("sum(copies) AS copies"))
        )
        duplicate_keys = materialize(find_duplicate_keys(claim_counts, CLAIM_GRAIN))
        alerts = _build_duplicate_alerts(
            lookup_join(claim_counts, duplicate_keys, CLAIM_GRAIN, "left_semi")
        )
        replace_matching(tx, DUPLICATE_ALERTS, duplicate_keys, alerts)

    def build_stream(_: Landing, inbox: Inbox) -> _Stream:
        name = _prepare_stream(
            warehouse, "duplicate_alerts", DUPLICATE_ALERTS, _ALERT_SCHEMA
        )
        return _Stream(name, inbox.stream(every), merge_alerts)

    _run_with_replanning(
        warehouse, data_dir, CLAIMS.table, (), build_stream, inbox_dir, every
    )
    return warehouse.read(DUPLICATE_ALERTS).drop("date_key")


@job
def stream_license_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the operator dimension from license changes that may be late, duplicated or out of order.

    Each micro-batch is merged and validated like a batch load, and re-keys any facts in ``out_dir``. A change can
    be superseded by a later one but not retracted; the stream fails if one is deleted from the source table.
    """
    warehouse = Warehouse(spark, out_dir)

    def merge_changes(tx: Transaction, batch_df: DataFrame) -> None:
        retracted_ids = batch_df.filter("_copies < 0").select("change_id")
        if not retracted_ids.isEmpty():
            source_changes = Landing(spark, data_dir).license_changes
            require_none(
                "withdrawn licence changes",
                retracted_ids.join(source_changes, "change_id", "left_anti"),
            )
        apply_license_changes(tx, batch_df.drop("_copies"))

    def build_stream(landing: Landing, inbox: Inbox) -> _Stream:
        if warehouse.has(DIM_OPERATOR):
            with warehouse.transaction(
                f"MERGE {OPERATORS.table} INTO {DIM_OPERATOR}"
            ) as tx, facts_in_step(tx):
                merge_operator_register(
                    tx, clean_operators(landing.operators, landing.region_aliases)
                )
        else:
            dim_operator_initial(spark, data_dir, warehouse.folder.path)
        return _Stream("license_history", inbox.stream(every), merge_changes)

    _run_with_replanning(
        warehouse,
        data_dir,
        "license_changes",
        [OPERATORS.table],
        build_stream,
        inbox_dir,
        every,
    )
    return warehouse.read(DIM_OPERATOR).select(
        "operator_id", "valid_from", "valid_to", *LICENSE_TERMS, "is_current"
    )


@job
def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count enrollment rows per load date that are orphaned, late, or have impossible values or an invalid month."""
    metrics = {
        "rows_landed": "true",
        "impossible_rows": IS_IMPOSSIBLE,
        "orphan_rows": "listed IS NULL",
        "invalid_month_rows": "date_key IS NULL",
        "late_rows": f"months_late >= {_LATENESS_THRESHOLD_MONTHS}",
    }
    schema = {"load_date": "date"} | dict.fromkeys(metrics, "bigint")
    warehouse = Warehouse(spark, out_dir)

    def merge(tx: Transaction, batch_df: DataFrame) -> None:
        updates = materialize(batch_df, spark)
        replace_matching(
            tx,
            ENROLLMENT_QUALITY,
            updates.select("load_date"),
            updates.filter("rows_landed > 0"),
        )

    def build_stream(landing: Landing, inbox: Inbox) -> _Stream:
        lookup = landing.facilities.selectExpr("facility_id", "true AS listed")
        unused_cols = ("enrollment_id", "age_band", "record_created", "_source_file")
        enrollment = typed_enrollment(inbox.stream(every)).drop(*unused_cols)
        counts = (
            lookup_join(
                enrollment, lookup, "facility_id", "left", skew_from=inbox.backlog()
            )
            .withColumn("landed_in", to_date_key("_loaded_at"))
            .withColumn("months_late", month_index("landed_in") - month_index())
            .groupBy(F.expr("date(_loaded_at) AS load_date"))
            .agg(
                *(
                    F.expr(f"sum(if({condition}, _copies, 0)) AS {name}")
                    for name, condition in metrics.items()
                )
            )
        )
        return _Stream(
            _prepare_stream(
                warehouse, "quality_monitor", ENROLLMENT_QUALITY, schema, lookup
            ),
            counts,
            merge,
        )

    _run_with_replanning(
        warehouse,
        data_dir,
        ENROLLMENT.table,
        [FACILITIES.table],
        build_stream,
        inbox_dir,
        every,
    )
    return warehouse.read(ENROLLMENT_QUALITY)
