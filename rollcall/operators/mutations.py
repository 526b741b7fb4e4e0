"""Copy-on-write delete, update and merge operations that rewrite only the folders containing affected rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.groups import union_by_name
from rollcall.operators.joins import lookup_join
from rollcall.storage.warehouse import Transaction


def delete_where(tx: Transaction, table: str, condition: str) -> None:
    """Delete rows matching the SQL condition. Rows where it evaluates to null are kept."""
    rows = tx.take_out(table, lambda df: df.filter(condition))
    if rows is not None:
        tx.append(table, rows.filter(f"({condition}) IS NOT TRUE"))


def update_where(
    tx: Transaction, table: str, condition: str, assignments: Mapping[str, Column]
) -> None:
    """Update rows matching the SQL condition. All assignments are evaluated against the pre-update values."""
    rows = tx.take_out(table, lambda df: df.filter(condition))
    if rows is not None:
        predicate = F.expr(condition)
        updates = {
            name: F.when(predicate, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
        tx.append(table, rows.withColumns(updates))


def _detach_folders_with_keys(
    tx: Transaction, table: str, keys: DataFrame
) -> DataFrame | None:
    """Detach the folders containing any of the keys and return their unmatched rows."""
    detached = tx.take_out(
        table, lambda df: lookup_join(df, keys, keys.columns, "left_semi")
    )
    return (
        None
        if detached is None
        else lookup_join(detached, keys, keys.columns, "left_anti")
    )


def delete_matching(tx: Transaction, table: str, keys: DataFrame) -> None:
    """Delete rows that match a row of ``keys`` on all of its columns."""
    unmatched = _detach_folders_with_keys(tx, table, keys)
    if unmatched is not None:
        tx.append(table, unmatched)


def replace_matching(
    tx: Transaction, table: str, keys: DataFrame, rows: DataFrame
) -> None:
    """Upsert by replacing the rows matching ``keys`` with ``rows``. Keys with no replacement row are deleted."""
    unmatched = _detach_folders_with_keys(tx, table, keys)
    tx.append(table, rows if unmatched is None else unmatched.unionByName(rows))


def restate(tx: Transaction, table: str, keys: DataFrame, rows: DataFrame) -> None:
    """Like ``replace_matching`` for a partitioned table, but rewrite only the partitions whose rows changed."""
    partition_col = tx.tables[table].partition_by
    existing = lookup_join(tx.read(table), keys, keys.columns, "left_semi")
    changed = {
        value
        for (value,) in multiset_diff(existing, rows, rows.columns)
        .select(partition_col)
        .distinct()
        .collect()
    }
    if changed:
        is_affected = F.when(F.isnull(partition_col), None in changed).otherwise(
            F.col(partition_col).isin(changed - {None})
        )
        unmatched = lookup_join(
            tx.read(table, changed), keys, keys.columns, "left_anti"
        )
        tx.replace_partitions(
            table, unmatched.unionByName(rows.filter(is_affected)), changed
        )


def multiset_diff(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the value combinations whose row counts differ, with the counts in rows_before and rows_after."""
    combined = union_by_name(
        [
            before.selectExpr(*columns, "true AS was"),
            after.selectExpr(*columns, "false AS was"),
        ]
    )
    return (
        combined.groupBy(*columns)
        .agg(
            F.expr("count_if(was) AS rows_before"),
            F.expr("count_if(NOT was) AS rows_after"),
        )
        .filter("rows_before <> rows_after")
    )
