"""Detect changes to the landed claims and the registers since a job's last run.

Each job stores a bookmark in its table metadata, containing a load-time high-water mark and the claim
count per month. Months are represented as date keys, so their number is bounded by the calendar. All
invalid months map to None.
"""

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date_key, to_date_key, timestamp_ntz_lit
from rollcall.operators.joins import lookup_join
from rollcall.operators.mutations import multiset_diff
from rollcall.parallel import run_concurrently
from rollcall.storage.scratch import materialize
from rollcall.storage.warehouse import Transaction

Bookmark = dict[str, Any]


@dataclass(frozen=True)
class Arrivals:
    """Summary of the claims loaded in ``[start, end)``, with the updated bookmark.

    ``thinned_months`` are months where previously processed claims have been removed, for example
    when a corrected file replaces the original rows.
    """

    start: str | None
    end: str | None
    claim_months: set[int | None]
    thinned_months: set[int | None]
    landing_months: list[int]
    bookmark: Bookmark

    @property
    def changed_months(self) -> set[int | None]:
        return self.claim_months | self.thinned_months


def filter_landed_between(
    df: DataFrame, start: datetime | str | None, before: datetime | str | None
) -> DataFrame:
    """Return rows with ``_loaded_at`` in ``[start, before)``. None leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col("_loaded_at") >= timestamp_ntz_lit(start))
    return (
        df
        if before is None
        else df.filter(F.col("_loaded_at") < timestamp_ntz_lit(before))
    )


def _count_earlier_rows_by_month(
    claims: DataFrame, start: str | None, expected: Counter
) -> Counter:
    """Count claims loaded before ``start`` by month. Skips the scan and returns ``expected`` if the total matches."""
    if (
        start is None
        or claims.count() - filter_landed_between(claims, start, None).count()
        == expected.total()
    ):
        return expected
    return Counter(
        dict(
            filter_landed_between(claims, None, start)
            .groupBy(as_date_key("claim_month"))
            .count()
            .collect()
        )
    )


def find_arrivals(
    claims: DataFrame, bookmark: Bookmark | None, before: datetime | None = None
) -> Arrivals:
    """Detect changes since the bookmark, deferring claims loaded at or after ``before`` to a later run."""
    start, saved_counts = (
        (bookmark["landed_before"], Counter(dict(bookmark["rows"])))
        if bookmark
        else (None, Counter())
    )
    load_stats = (
        filter_landed_between(claims, start, before)
        .groupBy(
            to_date_key("_loaded_at").alias("landed_in"),
            as_date_key("claim_month").alias("claimed_for"),
        )
        .agg(F.expr("count(*) AS claims"), F.expr("max(_loaded_at) AS last"))
    )
    new_loads, earlier_counts = run_concurrently(
        claims.sparkSession,
        load_stats.collect,
        partial(_count_earlier_rows_by_month, claims, start, saved_counts),
    )
    new_counts = Counter()
    for load in new_loads:
        new_counts[load.claimed_for] += load.claims
    end = (
        str(max(load.last for load in new_loads) + timedelta(microseconds=1))
        if new_loads
        else start
    )
    return Arrivals(
        start=start,
        end=end,
        claim_months=set(new_counts),
        thinned_months={
            month
            for month in saved_counts | earlier_counts
            if saved_counts[month] != earlier_counts[month]
        },
        landing_months=sorted({load.landed_in for load in new_loads}),
        bookmark={
            "landed_before": end,
            "rows": [list(entry) for entry in (earlier_counts + new_counts).items()],
        },
    )


def in_months(date_keys: Collection[int | None]) -> Column:
    """Build a predicate matching raw claims in the given months. Supports predicate pushdown for valid months."""
    predicate = F.col("claim_month").isin(
        [f"{key // 100:04d}-{key % 100:02d}" for key in date_keys if key is not None]
    )
    return (
        predicate | as_date_key("claim_month").isNull()
        if None in date_keys
        else predicate
    )


def get_claim_months(claims: DataFrame, facilities: DataFrame) -> set[int | None]:
    """Return the months for which the given facilities have raw claims."""
    facility_ids = facilities.select("facility_id").distinct()
    facility_claims = lookup_join(
        claims.select("facility_id", "claim_month"),
        facility_ids,
        "facility_id",
        "left_semi",
    )
    return {
        month
        for (month,) in facility_claims.select(as_date_key("claim_month"))
        .distinct()
        .collect()
    }


def capture_register_changes(
    tx: Transaction, table: str, register: DataFrame
) -> DataFrame | None:
    """Snapshot a job's register data to ``table`` and return the rows added or removed since the last snapshot.

    An updated row appears in both its old and new form. Returns None on the first run or if nothing has changed.
    """
    if table not in tx.tables:
        tx.replace(table, register)
        return None
    changes = materialize(multiset_diff(tx.read(table), register, register.columns))
    if changes.isEmpty():
        return None
    tx.replace(table, register)
    return changes
