"""Helpers for comparing results with each other and with DuckDB reference queries."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.crosscheck import crosschecks, with_ctes
from rollcall.sources.schemas import INPUT_SCHEMAS
from rollcall.storage.warehouse import Snapshot


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def select(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference the library's CTEs."""
    return run_sql(data_dir, with_ctes(sql))[1]


def collect_row_counts(frame: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, for order-independent comparisons that preserve duplicates."""
    return Counter(map(tuple, (frame.select(*columns) if columns else frame).collect()))


def values_of(frame: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return sorted(
        (row[0] for row in frame.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def get_rewritten_partitions(
    table: str, before: Snapshot, after: Snapshot
) -> set[int | None]:
    """Return the table partitions whose data files differ between two snapshots."""
    old = before.tables[table]
    new = after.tables[table]
    return new.with_folders(set(old.folders) ^ set(new.folders)).partitions


def get_executed_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _rows_approx_equal(found: tuple, expected: tuple) -> bool:
    """Return whether two rows are equal within floating-point tolerance."""
    return all(
        (
            math.isclose(left, right, rel_tol=1e-12)
            if type(left) is type(right) is float
            else left == right
        )
        for left, right in zip(found, expected, strict=True)
    )


def diff_against_sql(result: pa.Table, job_name: str, data_dir: str) -> str:
    """Describe how the result differs from the job's reference query, or return an empty string if they match."""
    check = crosschecks()[job_name]
    result = result.drop_columns(list(check.left_out))
    columns, expected_rows = run_sql(data_dir, check.sql)
    if columns != result.column_names:
        return f"columns {result.column_names} instead of {columns}"
    actual = Counter(zip(*result.to_pydict().values(), strict=True))
    expected = Counter(expected_rows)
    extra, missing = (
        sorted(diff.elements(), key=str)
        for diff in (actual - expected, expected - actual)
    )
    if len(extra) == len(missing) and all(map(_rows_approx_equal, extra, missing)):
        return ""
    return f"{len(extra)} surplus rows, such as {extra[:3]}; {len(missing)} missing rows, such as {missing[:3]}"
