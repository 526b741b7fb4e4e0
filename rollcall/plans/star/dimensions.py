"""Build dimension tables and merge changes into them. The caller commits the transaction."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date_key, to_date_key, month_start, month_label
from rollcall.operators.checks import require_none
from rollcall.operators.groups import (
    latest_per_key,
    find_duplicate_keys,
    union_by_name,
    union_with_label,
)
from rollcall.operators.history import (
    VALIDITY_COLUMNS,
    find_invalid_versions,
    build_initial_versions,
)
from rollcall.operators.joins import lookup_join
from rollcall.operators.keys import dense_keys, sparse_keys
from rollcall.operators.mutations import multiset_diff, replace_matching
from rollcall.parallel import run_concurrently
from rollcall.plans.cleaning import clean_facilities, clean_operators
from rollcall.plans.licenses import build_operator_versions
from rollcall.plans.program import HISTORY_START
from rollcall.plans.star.tables import (
    DIM_DATE,
    DIM_FACILITY,
    DIM_OPERATOR,
    FACTS,
    LICENSE_CHANGE_LOG,
    LICENSE_CHANGES_QUARANTINE,
)
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import INPUT_SCHEMAS
from rollcall.storage.scratch import materialize
from rollcall.storage.warehouse import Snapshot, Transaction

_VERSION_GRAIN = ["operator_id", "valid_from"]
_OPERATOR_BUCKETS = 16
_UNIQUE_COLUMNS = (
    (DIM_DATE, "date_key"),
    (DIM_OPERATOR, "operator_key"),
    (DIM_FACILITY, "facility_key"),
    (DIM_FACILITY, "facility_id"),
)


def count_month_values(rows: DataFrame, month: str) -> DataFrame:
    """Return each distinct value of a month column as claim_month, with its count and date_key (null if invalid)."""
    month_counts = rows.groupBy(F.col(month).alias("claim_month")).count()
    return month_counts.withColumn("date_key", as_date_key("claim_month"))


def fill_month_gaps(months: DataFrame) -> DataFrame:
    """Return every month from the earliest to the latest valid month in the output of ``count_month_values``."""
    bounds = months.agg(
        month_start("min(date_key)").alias("first"),
        month_start("max(date_key)").alias("last"),
    )
    month_starts = bounds.selectExpr(
        "explode(sequence(first, last, INTERVAL 1 MONTH)) AS day"
    )
    return month_starts.select(to_date_key("day").alias("date_key")).withColumn(
        "claim_month", month_label()
    )


def build_dim_date_rows(months: DataFrame) -> DataFrame:
    """Build date dimension rows for the valid months in the output of ``count_month_values``."""
    return months.filter("date_key IS NOT NULL").selectExpr(
        "date_key",
        "claim_month",
        "int(date_key DIV 100) AS year",
        "date_key % 100 AS month_num",
        "monthname(make_date(2000, date_key % 100, 1)) AS month_name",
        "'Q' || string((date_key % 100 + 2) DIV 3) AS quarter",
    )


def extend_dim_date(tx: Transaction, rows: DataFrame, month: str) -> None:
    """Append the valid months in the ``month`` column that are missing from the date dimension."""
    date_rows = build_dim_date_rows(count_month_values(rows, month))
    if DIM_DATE in tx.tables:
        date_rows = date_rows.join(tx.read(DIM_DATE), "date_key", "left_anti")
    tx.append(DIM_DATE, date_rows)


def _invalidate_facts(tx: Transaction) -> None:
    """Drop the fact tables, because rebuilding a dimension reassigns the surrogate keys they reference."""
    for fact in FACTS:
        tx.drop(fact)


def _get_max_surrogate_key(tx: Transaction, dimension: str, key_column: str) -> int:
    """Return the surrogate key high-water mark, persisting it so that the keys of deleted rows are not reused."""
    mark_name = f"last_{key_column}"
    tx.marks[mark_name] = max(
        tx.marks.get(mark_name, 0),
        tx.read(dimension).agg(F.max(key_column)).first()[0] or 0,
    )
    return tx.marks[mark_name]


def write_dim_operator(
    tx: Transaction, operators: DataFrame, changes: DataFrame | None = None
) -> None:
    """Rebuild the SCD Type 2 operator dimension from cleaned operators and optional licence changes."""
    _invalidate_facts(tx)
    for table in (LICENSE_CHANGE_LOG, LICENSE_CHANGES_QUARANTINE):
        tx.drop(table)
        tx.create(table, INPUT_SCHEMAS["license_changes"])
    if changes is None:
        initial_versions = dense_keys(
            build_initial_versions(operators, HISTORY_START),
            _VERSION_GRAIN,
            "operator_key",
        )
        tx.drop(DIM_OPERATOR)
        tx.create(DIM_OPERATOR, dict(initial_versions.dtypes))
        tx.bucket(DIM_OPERATOR, "operator_id", _OPERATOR_BUCKETS)
        tx.append(DIM_OPERATOR, initial_versions)
        return
    run_concurrently(
        tx.spark,
        lambda: tx.replace(
            DIM_OPERATOR,
            sparse_keys(
                build_operator_versions(operators, changes),
                _VERSION_GRAIN,
                "operator_key",
            ),
        ),
        lambda: tx.append(LICENSE_CHANGE_LOG, changes.distinct()),
        lambda: _quarantine_orphan_changes(tx, changes.distinct(), operators),
    )


def _quarantine_orphan_changes(
    tx: Transaction, changes: DataFrame, operators: DataFrame
) -> None:
    tx.append(
        LICENSE_CHANGES_QUARANTINE,
        lookup_join(
            changes, operators.select("operator_id"), "operator_id", "left_anti"
        ),
    )


def _replace_operator_versions(
    tx: Transaction, touched: DataFrame, versions: DataFrame
) -> None:
    """Replace and validate the version history of the ``touched`` operators, rewriting only their buckets.

    A version with an unchanged valid_from keeps its surrogate key.
    """
    existing_versions = lookup_join(
        tx.read(DIM_OPERATOR), touched, "operator_id", "left_semi", even=True
    )
    keyed_versions = materialize(
        sparse_keys(
            versions,
            _VERSION_GRAIN,
            "new_key",
            _get_max_surrogate_key(tx, DIM_OPERATOR, "operator_key"),
        )
        .join(
            existing_versions.select(*_VERSION_GRAIN, "operator_key"),
            _VERSION_GRAIN,
            "left",
        )
        .withColumn("operator_key", F.coalesce("operator_key", "new_key"))
        .drop("new_key")
    )
    tx.bucket(DIM_OPERATOR, "operator_id", _OPERATOR_BUCKETS)
    run_concurrently(
        tx.spark,
        partial(replace_matching, tx, DIM_OPERATOR, touched, keyed_versions),
        partial(
            require_none,
            "broken operator history",
            find_invalid_versions(keyed_versions, "operator_id", HISTORY_START),
        ),
    )


def log_license_changes(tx: Transaction, changes: DataFrame) -> DataFrame:
    """Append the changes that are not yet in the change log, and return them."""
    new_changes = changes.distinct().join(
        tx.read(LICENSE_CHANGE_LOG).select("change_id"), "change_id", "left_anti"
    )
    return tx.append(LICENSE_CHANGE_LOG, new_changes).scan(tx.spark)


def merge_operator_register(
    tx: Transaction, operators: DataFrame, unlogged_changes: DataFrame | None = None
) -> None:
    """Sync the operator dimension with the cleaned operators, the change log and any ``unlogged_changes``.

    Operators are inserted, updated or deleted to match the register. Those with an unchanged history are skipped.
    """
    change_log = tx.read(LICENSE_CHANGE_LOG)
    desired = materialize(
        build_operator_versions(
            operators,
            (
                change_log
                if unlogged_changes is None
                else union_by_name([change_log, unlogged_changes])
            ),
        )
    )
    touched = materialize(
        multiset_diff(tx.read(DIM_OPERATOR), desired, desired.columns)
        .select("operator_id")
        .distinct()
    )
    if not touched.isEmpty():
        _replace_operator_versions(
            tx,
            touched,
            lookup_join(desired, touched, "operator_id", "left_semi", even=True),
        )
    tx.truncate(LICENSE_CHANGES_QUARANTINE)
    _quarantine_orphan_changes(tx, change_log, operators)


def merge_license_changes(tx: Transaction, changes: DataFrame) -> None:
    """Merge licence changes into the operator dimension, handling late, duplicate and out-of-order records.

    For each operator with a new change, the history is rebuilt from its initial version and all its
    logged changes.
    """
    new_changes = log_license_changes(tx, changes)
    existing = tx.read(DIM_OPERATOR)
    if new_changes.isEmpty():
        return
    touched = new_changes.select("operator_id").distinct()
    # An initial version holds the register's licence terms, unless a logged change overrides them from HISTORY_START.
    initial_versions = existing.filter(f"valid_from = DATE '{HISTORY_START}'").drop(
        "operator_key", *VALIDITY_COLUMNS
    )
    operators = lookup_join(
        initial_versions, touched, "operator_id", "left_semi", even=True
    )
    versions = build_operator_versions(
        operators,
        lookup_join(tx.read(LICENSE_CHANGE_LOG), touched, "operator_id", "left_semi"),
    )
    run_concurrently(
        tx.spark,
        partial(_replace_operator_versions, tx, touched, versions),
        partial(_quarantine_orphan_changes, tx, new_changes, operators),
    )


def _prepare_register_facilities(facilities: DataFrame) -> DataFrame:
    return clean_facilities(facilities).selectExpr(
        "*", "bigint(NULL) AS change_id", "'kept' AS action"
    )


def write_dim_facility(tx: Transaction, facilities: DataFrame) -> None:
    """Rebuild the facility dimension. The change_id and action columns record each row's lineage."""
    _invalidate_facts(tx)
    tx.marks.pop("last_facility_key", None)
    tx.replace(
        DIM_FACILITY,
        dense_keys(
            _prepare_register_facilities(facilities), ["facility_id"], "facility_key"
        ),
    )


def _upsert_facilities(tx: Transaction, touched: DataFrame, rows: DataFrame) -> None:
    """Replace the ``touched`` facilities with ``rows``, assigning the next surrogate keys where facility_key is null."""
    new_rows = rows.filter("facility_key IS NULL").drop("facility_key")
    inserts = dense_keys(
        new_rows,
        ["facility_id"],
        "facility_key",
        _get_max_surrogate_key(tx, DIM_FACILITY, "facility_key"),
    )
    replace_matching(
        tx,
        DIM_FACILITY,
        touched,
        inserts.unionByName(rows.filter("facility_key IS NOT NULL")),
    )


def merge_facility_register(tx: Transaction, facilities: DataFrame) -> None:
    """Insert, update and delete facilities to match the landed register. Previously merged changes take precedence."""
    existing = tx.read(DIM_FACILITY)
    registered = _prepare_register_facilities(facilities)
    overrides = (
        existing.filter("change_id IS NOT NULL")
        .join(
            facilities.selectExpr("facility_id", "true AS listed"),
            "facility_id",
            "left",
        )
        .withColumn("action", F.expr("if(listed, 'overwritten', 'inserted')"))
        .select(*registered.columns)
    )
    desired = registered.join(overrides, "facility_id", "left_anti").unionByName(
        overrides
    )
    touched = materialize(
        multiset_diff(existing, desired, desired.columns)
        .select("facility_id")
        .distinct()
    )
    if not touched.isEmpty():
        upserts = desired.join(touched, "facility_id", "left_semi")
        keyed_upserts = upserts.join(
            existing.select("facility_id", "facility_key"), "facility_id", "left"
        )
        _upsert_facilities(tx, touched, materialize(keyed_upserts))


def merge_facility_changes(tx: Transaction, changes: DataFrame) -> None:
    """Upsert facility changes (SCD Type 1), preserving existing surrogate keys and ignoring stale changes."""
    latest_changes = clean_facilities(
        latest_per_key(changes, ["facility_id"], ["change_id"]), "change_id"
    )
    existing = tx.read(DIM_FACILITY).selectExpr(
        "facility_id", "facility_key", "change_id AS applied", "action"
    )
    upserts = materialize(
        latest_changes.join(existing, "facility_id", "left")
        .filter("applied IS NULL OR change_id > applied")
        .withColumn(
            "action", F.expr("if(action <> 'inserted', 'overwritten', 'inserted')")
        )
        .drop("applied")
    )
    if not upserts.isEmpty():
        _upsert_facilities(tx, upserts.select("facility_id"), upserts)


def write_entity_dimensions(tx: Transaction, landing: Landing) -> None:
    """Build the operator and facility dimensions concurrently, replacing any existing tables."""

    def write_operators() -> None:
        changes = landing.license_changes if landing.has("license_changes") else None
        write_dim_operator(
            tx, clean_operators(landing.operators, landing.region_aliases), changes
        )

    run_concurrently(
        tx.spark, write_operators, partial(write_dim_facility, tx, landing.facilities)
    )


def write_dimensions(tx: Transaction, landing: Landing) -> None:
    """Build the operator and facility dimensions, and a date dimension covering the claim months."""
    tx.drop(DIM_DATE)
    run_concurrently(
        tx.spark,
        partial(write_entity_dimensions, tx, landing),
        partial(extend_dim_date, tx, landing.claims, "claim_month"),
    )


def resolve_facility_operators(star: Snapshot) -> DataFrame:
    """Return each facility's key, ID and operator_id (null if the operator is not in the operator dimension)."""
    current_operators = (
        star.read(DIM_OPERATOR)
        .filter("is_current")
        .selectExpr("operator_id AS owner", "operator_id")
    )
    facilities = star.read(DIM_FACILITY).selectExpr(
        "facility_key", "facility_id", "operator_id AS owner"
    )
    return lookup_join(facilities, current_operators, "owner", "left").drop("owner")


def verify_dimensions(star: Snapshot) -> None:
    """Fail unless keys are unique and each operator has a contiguous history with one current version.

    Either violation would drop or duplicate fact rows in a join. Dimensions missing from the snapshot are skipped.
    """
    keys_by_check = {
        f"repeated {column} in {table}": star.read(table).selectExpr(
            f"string({column}) AS key"
        )
        for table, column in _UNIQUE_COLUMNS
        if table in star.tables
    }
    violations = [
        find_duplicate_keys(union_with_label("fault", keys_by_check), ["fault", "key"])
    ]
    if DIM_OPERATOR in star.tables:
        invalid_versions = find_invalid_versions(
            star.read(DIM_OPERATOR), "operator_id", HISTORY_START
        )
        violations.append(
            invalid_versions.selectExpr(
                "'broken operator history' AS fault", "operator_id AS key"
            )
        )
    require_none("faults in the dimensions", union_by_name(violations))
