"""Deduplicate, rank and flag rows within groups, without requiring a group to fit in a single task."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.joins import fits_broadcast, hot_key_hashes, lookup_join
from rollcall.storage.scratch import materialize


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a groupBy can replace a full outer join of aggregates and needs only one shuffle.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``union_by_name``, but prepend a ``label_col`` column naming each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into hot-key rows and remaining rows, treating null as a key. Each output rescans ``rows``.

    Once the hot-key rows are aggregated, both outputs can be shuffled by key without skew.
    """
    is_hot = F.xxhash64(*keys).isin(
        [] if fits_broadcast(rows) else hot_key_hashes(rows, keys)
    )
    return rows.filter(is_hot), rows.filter(~is_hot)


def fingerprint(rows: DataFrame) -> str:
    """Return an order-independent checksum of the rows. Collisions are possible but very unlikely."""
    return str(
        rows.selectExpr(
            "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(20,0)))"
        ).first()[0]
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any extra per-key aggregates.

    Nulls sort first, and the remaining columns break ties from left to right. Uses an aggregate
    rather than a window, so each task shuffles only one candidate per key.
    """
    sort_cols = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    latest = rows.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(sort_cols)})) AS _latest"), *extra_aggs
    )
    columns = (name if name in keys else f"_latest.{name}" for name in rows.columns)
    return latest.selectExpr(*columns, *latest.columns[len(keys) + 1 :])


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based rank in ``rank_col``.

    Spark applies the rank limit within each task before the shuffle (``WindowGroupLimit``, for
    limits up to 1,000), so only each task's top rows are shuffled, even for a skewed group.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {limit:d}"
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, treating null as a key."""
    return rows.groupBy(*keys).count().filter("count > 1").drop("count")


def find_duplicate_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows that share their key with another row.

    A window would send all rows for a key to one task. Instead, the duplicate keys are materialized first.
    If they are small enough to broadcast, the rows are not shuffled at all.
    """
    return lookup_join(
        rows,
        materialize(find_duplicate_keys(rows, keys)),
        keys,
        "left_semi",
        null_safe=True,
    )


def flag_repeats(rows: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Add a boolean column ``flag`` marking the rows that ``find_duplicate_rows`` would return."""
    duplicate_keys = materialize(find_duplicate_keys(rows, keys)).withColumn(
        flag, F.lit(True)
    )
    return lookup_join(rows, duplicate_keys, keys, "left", null_safe=True).fillna(
        {flag: False}
    )


def concat_sorted_per_key(
    rows: DataFrame, keys: Sequence[str], item_col: str, separator: str = ", "
) -> DataFrame:
    """Concatenate the sorted ``item_col`` values per key, returning item_count, distinct_items and items.

    Values are range-partitioned so that large groups are sorted and concatenated in parallel. The final
    aggregation only concatenates the partial results in partition order.
    """

    def listagg(value_sql: str, order_by: str) -> Column:
        return F.expr(
            f"listagg({value_sql}, '{separator}') WITHIN GROUP (ORDER BY {order_by}) AS items"
        )

    repeat_sql = f"{item_col} || repeat('{separator}' || {item_col}, int(count - 1))"
    return (
        rows.groupBy(*keys, item_col)
        .count()
        .repartitionByRange(*keys, item_col)
        .withColumn("piece", F.spark_partition_id())
        .groupBy(*keys, "piece")
        .agg(
            F.expr("sum(count) AS item_count"),
            F.expr("count(*) AS distinct_items"),
            listagg(repeat_sql, item_col),
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("item_count", "distinct_items")),
            listagg("items", "piece"),
        )
    )
