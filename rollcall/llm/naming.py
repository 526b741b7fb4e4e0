"""Sort-based assignment of integer ids: equal values get the same id, and distinct values never collide."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.storage.scratch import materialize

_MAX_FREQUENT_VALUES = 1000
_MIN_PROBE_HITS = 5


def with_ordered_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Add ids that increase, with gaps, in ``order_by`` order. Tied rows get adjacent ids in arbitrary order.

    Each task numbers one range partition. Range boundaries are fixed before the shuffle, so a retried task produces
    the same ids. Another query may sample different boundaries, so materialize the result before reusing it.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return ordered.withColumn(id_col, F.monotonically_increasing_id())


def _frequent_value_ids(sample: DataFrame) -> DataFrame:
    """Assign negative ids to the most frequent values in ``sample``, up to ``_MAX_FREQUENT_VALUES`` of them."""
    value_counts = (
        sample.groupBy("value").count().filter(F.col("count") >= _MIN_PROBE_HITS)
    )
    frequent = value_counts.orderBy(F.desc("count"), "value").limit(
        _MAX_FREQUENT_VALUES
    )
    return materialize(
        frequent.select(
            "value", (-1 - F.monotonically_increasing_id()).alias("frequent_name")
        )
    )


def assign_value_ids(df: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace the bounded-width ``value`` column with an integer id, ``name``. Each value is shuffled at most once.

    A value's id is the row id of its first occurrence in its sorted partition. To avoid skew, values that are frequent
    in ``sample``, a small sample of ``df``, get their ids from a broadcast table and their rows are distributed
    evenly. The sample affects partition balance, but never which rows share an id.
    """
    other_cols = [column for column in df.columns if column != "value"]
    is_frequent = F.isnotnull("frequent_name")
    salted = df.join(F.broadcast(_frequent_value_ids(sample)), "value", "left").select(
        *other_cols,
        "frequent_name",
        F.when(is_frequent, F.xxhash64(*other_cols))
        .otherwise(F.xxhash64("value"))
        .alias("lane"),
        F.when(~is_frequent, F.col("value")).alias("value"),
    )
    ordered = salted.repartition("lane").sortWithinPartitions("lane", "value")
    first_row_id = F.min("place").over(Window.partitionBy("lane", "value"))
    numbered = ordered.withColumn("place", F.monotonically_increasing_id())
    return numbered.select(
        *other_cols, F.coalesce("frequent_name", first_row_id).alias("name")
    )
