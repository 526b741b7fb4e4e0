"""Slowly changing dimension (SCD Type 2) history: one row per date range with unchanged tracked columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.groups import latest_per_key, union_by_name

OPEN_END = date(9999, 12, 31)
VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


def build_initial_versions(base: DataFrame, start: date) -> DataFrame:
    """Create one current version per base row, valid from ``start`` to ``OPEN_END``."""
    return base.selectExpr(
        "*",
        f"DATE '{start}' AS valid_from",
        f"DATE '{OPEN_END}' AS valid_to",
        "true AS is_current",
    )


def build_versions(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    start: date,
) -> DataFrame:
    """Build SCD Type 2 versions from ``start`` to ``OPEN_END``, given one base row per key and a change feed.

    Each change has the key, all tracked columns, an effective_date and a change_id. On any given day, the
    change with the latest effective date up to that day applies, with ties broken by highest change_id.
    Duplicate changes, no-op changes and changes for unknown keys create no version. The other columns
    of ``base`` are copied to each version, followed by valid_from, valid_to and is_current.

    Changes are first deduplicated to one per key and day, so window partition size is bounded by the
    number of calendar days. All windows share one shuffle.
    """
    tracked_struct = f"struct({', '.join(tracked_cols)}) AS terms"
    dated_changes = changes.filter(f"effective_date <= DATE '{OPEN_END}'").selectExpr(
        key,
        f"greatest(effective_date, DATE '{start}') AS valid_from",
        "effective_date",
        "change_id",
        tracked_struct,
    )
    daily_changes = latest_per_key(
        dated_changes, [key, "valid_from"], ["effective_date", "change_id"]
    )
    initial_versions = base.selectExpr(
        key, f"DATE '{start}' AS valid_from", tracked_struct, "struct(*) AS base"
    )

    window = f"OVER (PARTITION BY {key} ORDER BY valid_from, change_id NULLS FIRST)"
    columns = [
        col if col == key else f"terms.{col}" if col in tracked_cols else f"base.{col}"
        for col in base.columns
    ]
    return (
        union_by_name([initial_versions, daily_changes])
        .selectExpr(
            key,
            "valid_from",
            "change_id",
            "terms",
            f"first(base) {window} AS base",
            f"valid_from <=> lead(valid_from) {window} AS overruled",
        )
        .filter("base IS NOT NULL AND NOT overruled")
        .withColumn("unchanged", F.expr(f"terms <=> lag(terms) {window}"))
        .filter("NOT unchanged")
        .withColumn("next_from", F.expr(f"lead(valid_from) {window}"))
        .selectExpr(
            *columns,
            "valid_from",
            f"coalesce(date_sub(next_from, 1), DATE '{OPEN_END}') AS valid_to",
            "next_from IS NULL AS is_current",
        )
    )


def filter_month_start_versions(versions: DataFrame) -> DataFrame:
    """Keep versions in effect on the first day of a month, leaving at most one per key and month."""
    return versions.filter("trunc(valid_to, 'MM') >= valid_from")


def find_invalid_versions(versions: DataFrame, key: str, start: date) -> DataFrame:
    """Return versions with a validity gap, an overlap or an incorrect ``is_current`` flag."""
    window = f"OVER (PARTITION BY {key} ORDER BY valid_from, valid_to)"
    is_valid = f"""
        valid_from = coalesce(date_add(lag(valid_to) {window}, 1), DATE '{start}')
        AND valid_from <= valid_to
        AND is_current = (lead(valid_from) {window} IS NULL)
        AND is_current = (valid_to = DATE '{OPEN_END}')"""
    return (
        versions.selectExpr(key, *VALIDITY_COLUMNS, f"{is_valid} AS sound")
        .filter("sound IS NOT TRUE")
        .drop("sound")
    )
