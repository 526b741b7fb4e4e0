"""Surrogate key generation without moving all rows to a single partition.

Rows are hashed into buckets by their unique business key and numbered within each bucket. The keys
are therefore independent of input order and deterministic across task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 4


def _bucket_count(rows: DataFrame) -> int:
    return _BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)


def _with_bucket_positions(rows: DataFrame, business_key: Sequence[str]) -> DataFrame:
    """Add ``_bucket`` (0-based hash bucket) and ``_position`` (1-based row number within the bucket)."""
    bucket = F.pmod(F.xxhash64(*business_key), F.lit(_bucket_count(rows))).cast("int")
    position = (
        F.row_number()
        .over(Window.partitionBy("_bucket").orderBy(*business_key))
        .cast("bigint")
    )
    return rows.withColumn("_bucket", bucket).withColumn("_position", position)


def dense_keys(
    rows: DataFrame, business_key: Sequence[str], key: str, after: int = 0
) -> DataFrame:
    """Prepend a ``key`` column of consecutive surrogate keys starting at ``after`` + 1.

    Each bucket is offset by the cumulative size of the preceding buckets. This takes an extra pass over
    the rows, but only the bucket sizes are collected to the driver.
    """
    bucketed = _with_bucket_positions(rows, business_key)
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(_bucket_count(rows))),
        initial=after,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_bucket]"
    return bucketed.selectExpr(f"{offset_sql} + _position AS {key}", *rows.columns)


def sparse_keys(
    rows: DataFrame, business_key: Sequence[str], key: str, after: int = 0
) -> DataFrame:
    """Like ``dense_keys``, but in a single pass. Keys are interleaved across buckets, so smaller buckets leave gaps."""
    key_sql = f"{after}L + (_position - 1) * {_bucket_count(rows)} + _bucket + 1"
    return _with_bucket_positions(rows, business_key).selectExpr(
        f"{key_sql} AS {key}", *rows.columns
    )
