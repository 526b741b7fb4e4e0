"""Write the fact tables. The caller commits the transaction.

Each fact table has exactly one row per source row. Unmatched dimension lookups produce null keys, and
duplicates are flagged but never merged. Fact tables are partitioned by month.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import month_start
from rollcall.operators.checks import require_none, require_same_count
from rollcall.operators.groups import flag_repeats
from rollcall.operators.history import filter_month_start_versions
from rollcall.operators.joins import lookup_join
from rollcall.operators.keys import dense_keys
from rollcall.operators.mutations import multiset_diff
from rollcall.parallel import run_concurrently
from rollcall.plans.arrivals import in_months
from rollcall.plans.cleaning import typed_claims, typed_enrollment
from rollcall.plans.program import (
    CLAIM_GRAIN,
    ENROLLMENT_GRAIN,
    HISTORY_START,
    IS_IMPOSSIBLE,
    RATE_CARD,
)
from rollcall.plans.star.dimensions import extend_dim_date
from rollcall.plans.star.tables import (
    DIM_AGE_BAND,
    DIM_DATE,
    DIM_FACILITY,
    DIM_OPERATOR,
    DIM_REGION,
    FACT_CLAIMS,
    FACT_ENROLLMENT,
)
from rollcall.storage.scratch import materialize
from rollcall.storage.warehouse import Snapshot, Transaction

_CLAIM_MEASURES = ("claimed_children", "claim_amount", "claim_status")
_VERSION_KEYS = ("operator_key", "region_key")


def _build_facility_key_ranges(star: Snapshot, fact: str) -> DataFrame:
    """Return each facility with the operator version keys used by ``fact`` and their validity ranges."""
    versions = star.read(DIM_OPERATOR).select(
        "operator_id", "operator_key", "region", "valid_from", "valid_to"
    )
    if fact == FACT_ENROLLMENT:
        versions = lookup_join(versions, star.read(DIM_REGION), "region", "left")
    facilities = star.read(DIM_FACILITY).select(
        "facility_id", "facility_key", "operator_id"
    )
    return lookup_join(
        facilities, filter_month_start_versions(versions), "operator_id", "left"
    ).drop("operator_id", "region")


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Coalesce small months and split large ones, to avoid one file per task and month after the facility join."""
    return df.hint("rebalance", "date_key")


def _with_dimension_keys(
    df: DataFrame, month_column: str, star: Snapshot, fact: str, skew_source: DataFrame
) -> DataFrame:
    """Add date_key, facility_key and the keys of the operator version in effect at the start of the month.

    Facilities are pre-joined to operator versions, so the large fact input needs only one join for both.
    """
    # The date dimension has one row per month, so it is small enough to broadcast.
    dates = F.broadcast(
        star.read(DIM_DATE).selectExpr(f"claim_month AS {month_column}", "date_key")
    )
    key_ranges = materialize(_build_facility_key_ranges(star, fact))

    # A row outside the version history still needs its facility key, so match it to the first range
    # and then set that range's version keys to null.
    range_condition = f"valid_from IS NULL OR greatest(month_start, DATE '{HISTORY_START}') BETWEEN valid_from AND valid_to"
    with_dates = df.join(dates, month_column, "left").withColumn(
        "month_start", month_start()
    )
    with_keys = lookup_join(
        with_dates,
        key_ranges,
        "facility_id",
        "left",
        where=range_condition,
        skew_from=skew_source,
    )
    version_keys = (key for key in _VERSION_KEYS if key in key_ranges.columns)
    return with_keys.withColumns(
        {
            key: F.expr(f"if(month_start >= valid_from, {key}, NULL)")
            for key in version_keys
        }
    )


def flagged_claims(claims: DataFrame) -> DataFrame:
    """Cast raw claims and add is_duplicate_grain. This step does not depend on any dimension."""
    typed = typed_claims(claims).select("claim_id", *CLAIM_GRAIN, *_CLAIM_MEASURES)
    return flag_repeats(typed, CLAIM_GRAIN, "is_duplicate_grain")


def _build_claims_fact_rows(
    claims: DataFrame, flagged: DataFrame, star: Snapshot
) -> DataFrame:
    with_keys = _with_dimension_keys(flagged, "claim_month", star, FACT_CLAIMS, claims)
    key_columns = ("operator_key", "facility_key", "date_key")
    return _rebalance_by_month(
        with_keys.select(
            "claim_id", *key_columns, *_CLAIM_MEASURES, "is_duplicate_grain"
        )
    )


def write_claims_fact(tx: Transaction, claims: DataFrame, flagged: DataFrame) -> None:
    """Overwrite the claims fact table using ``flagged_claims(claims)`` and the stored dimensions."""
    tx.replace(FACT_CLAIMS, _build_claims_fact_rows(claims, flagged, tx), "date_key")
    require_same_count(FACT_CLAIMS, claims, tx.read(FACT_CLAIMS))


def reload_claim_months(
    tx: Transaction, claims: DataFrame, months: Collection[int | None]
) -> None:
    """Overwrite the claims fact partitions for the stale ``months``. ``claims`` must be the full set of claims.

    Whole months are reloaded, since a new claim can turn an existing one into a duplicate.
    """
    claims_to_reload = claims.filter(in_months(months))
    extend_dim_date(tx, claims_to_reload, "claim_month")
    tx.replace_partitions(
        FACT_CLAIMS,
        _build_claims_fact_rows(claims_to_reload, flagged_claims(claims_to_reload), tx),
        months,
    )
    require_same_count(FACT_CLAIMS, claims, tx.read(FACT_CLAIMS))


def _write_dim_age_band(tx: Transaction) -> None:
    values_sql = ", ".join(
        f"({key}, '{band}', {rate})"
        for key, (band, rate) in enumerate(RATE_CARD.items(), 1)
    )
    tx.replace(
        DIM_AGE_BAND,
        tx.spark.sql(
            f"VALUES {values_sql} AS bands(age_band_key, age_band, monthly_rate)"
        ).coalesce(1),
    )


def _extend_dim_region(tx: Transaction) -> None:
    """Append the operator regions that are missing from the region dimension."""
    tx.create(DIM_REGION, {"region_key": "bigint", "region": "string"})
    existing = tx.read(DIM_REGION)
    new_regions = (
        tx.read(DIM_OPERATOR)
        .select("region")
        .dropna()
        .distinct()
        .join(existing, "region", "left_anti")
    )
    tx.append(
        DIM_REGION, dense_keys(new_regions, ["region"], "region_key", existing.count())
    )


def write_enrollment_fact(tx: Transaction, enrollment: DataFrame) -> None:
    """Build the age band and region dimensions, then the enrollment fact table using the stored dimensions."""
    measures = ("enrolled_count", "subsidized_count")
    typed = typed_enrollment(enrollment).select(
        "enrollment_id", *ENROLLMENT_GRAIN, *measures
    )
    tx.drop(DIM_REGION)
    flagged, *_ = run_concurrently(
        tx.spark,
        partial(flag_repeats, typed, ENROLLMENT_GRAIN, "is_duplicate_grain"),
        partial(_extend_dim_region, tx),
        partial(_write_dim_age_band, tx),
        partial(extend_dim_date, tx, enrollment, "enrollment_month"),
    )
    fact_rows = (
        _with_dimension_keys(
            flagged, "enrollment_month", tx, FACT_ENROLLMENT, enrollment
        )
        .join(F.broadcast(tx.read(DIM_AGE_BAND)), "age_band", "left")
        .selectExpr(
            "enrollment_id",
            "date_key",
            "facility_key",
            "operator_key",
            "age_band_key",
            "region_key",
            *measures,
            f"{IS_IMPOSSIBLE} AS is_impossible",
            "is_duplicate_grain",
        )
    )
    tx.replace(FACT_ENROLLMENT, _rebalance_by_month(fact_rows), "date_key")
    require_same_count(FACT_ENROLLMENT, enrollment, tx.read(FACT_ENROLLMENT))


def rekey_fact(tx: Transaction, fact: str, before: Snapshot) -> None:
    """Update a fact table's foreign keys after a dimension change, resolving them by facility and month.

    Only months with changed keys are rewritten. A null facility key cannot be resolved here, since fact rows
    do not store facility_id; reload the month to backfill it.
    """
    if fact == FACT_ENROLLMENT:
        _extend_dim_region(tx)
    versions = tx.read(DIM_OPERATOR)
    rows_before = tx.read(fact)
    key_ranges = materialize(_build_facility_key_ranges(tx, fact))
    version_keys = [key for key in _VERSION_KEYS if key in key_ranges.columns]
    key_columns = ["facility_key", *version_keys]
    join_keys = ["facility_key", "date_key"]
    changed_facilities = (
        multiset_diff(
            _build_facility_key_ranges(before, fact), key_ranges, key_ranges.columns
        )
        .select("facility_key")
        .distinct()
    )
    current_facilities = tx.read(DIM_FACILITY).selectExpr(
        "facility_key", "facility_key AS new_facility_key"
    )
    facility_months = (
        lookup_join(
            rows_before.select(*key_columns, "date_key"),
            materialize(changed_facilities),
            "facility_key",
            "left_semi",
        )
        .distinct()
        .join(current_facilities, "facility_key", "left")
        .withColumn("month_start", month_start())
    )
    new_key_ranges = key_ranges.drop("facility_id").withColumnsRenamed(
        {key: f"new_{key}" for key in version_keys}
    )
    range_condition = "month_start BETWEEN valid_from AND valid_to"
    resolved = lookup_join(
        facility_months,
        new_key_ranges,
        "facility_key",
        "left",
        where=range_condition,
        even=True,
    )
    changed = resolved.filter(
        " OR ".join(f"NOT {key} <=> new_{key}" for key in key_columns)
    )
    key_updates = materialize(
        changed.selectExpr(
            *join_keys,
            f"struct({', '.join(f'new_{key} AS {key}' for key in key_columns)}) AS new",
        )
    )

    affected_rows = tx.take_out(
        fact,
        lambda df: lookup_join(df, key_updates, join_keys, "left_semi", null_safe=True),
    )
    if affected_rows is not None:
        key_exprs = {
            key: F.expr(f"if(new IS NULL, {key}, new.{key})") for key in key_columns
        }
        rekeyed = lookup_join(
            affected_rows, key_updates, join_keys, "left", null_safe=True
        ).withColumns(key_exprs)
        tx.append(fact, _rebalance_by_month(rekeyed.drop("new")))

    orphan_keys = (
        tx.read(fact)
        .select("operator_key")
        .dropna()
        .distinct()
        .join(versions, "operator_key", "left_anti")
    )
    run_concurrently(
        tx.spark,
        partial(require_same_count, fact, rows_before, tx.read(fact)),
        partial(
            require_none, f"operator keys of {fact} without a version", orphan_keys
        ),
    )
