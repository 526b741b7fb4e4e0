"""Many-to-one joins that handle key skew by broadcasting or salting."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import get_shuffle_partitions
from rollcall.storage.files import estimate_size_bytes

_PROBE_FRACTION = 0.01
_MIN_PROBE_HITS = 5
_MAX_HOT_KEYS = 1000
_SALTS_PER_TASK = 2

# Logical plan nodes that keep the row order within a partition deterministic across runs.
_ORDER_PRESERVING_NODES = {
    "Relation",
    "Range",
    "Project",
    "Filter",
    "Generate",
    "Union",
}


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate, based on the input files, is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast threshold; otherwise the join shuffles."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _salt_count(df: DataFrame) -> int:
    return _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)


def hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the most frequent keys, estimated from a small sample.

    The hashes only control partitioning, so a bad estimate affects performance but not correctness. Keys
    with fewer rows than there are salts, and keys outside the top 1,000, do not need salting.
    """
    min_count = max(_MIN_PROBE_HITS, _salt_count(df) * _PROBE_FRACTION)
    sample = df.select(*keys).sample(fraction=_PROBE_FRACTION, seed=0)
    key_counts = sample.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    hot_keys = (
        key_counts.filter(f"count >= {min_count}")
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return [row.key_hash for row in hot_keys.collect()]


def _spread(df: DataFrame) -> str:
    """Return a SQL expression for salting that varies within a key and is stable across task retries.

    With rand(), a retry would send rows to different partitions, dropping some and duplicating others. Rows
    read directly from files are salted by position, which reads no extra columns and separates even exact
    duplicates. Streaming or possibly shuffled rows have no stable order, so they use partition ID and content.
    """
    plan = df._jdf.queryExecution().analyzed().treeString()
    if set(re.findall(r"^\W*(\w+)", plan, re.MULTILINE)) <= _ORDER_PRESERVING_NODES:
        return "monotonically_increasing_id()"
    return "xxhash64(spark_partition_id(), struct(*))"


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_hashes: list[int]
) -> tuple[DataFrame, DataFrame]:
    num_salts = _salt_count(df)
    is_hot = f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
    return (
        df.selectExpr(
            "*", f"if({is_hot}, int(pmod({_spread(df)}, {num_salts})), 0) AS _salt"
        ),
        lookup.selectExpr(
            "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS _salt"
        ),
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    where: str | None = None,
    null_safe: bool = False,
    skew_from: DataFrame | None = None,
    even: bool = False,
    size_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has one or a few rows per join key.

    The lookup table is broadcast if it is within the broadcast threshold. Otherwise the join shuffles: hot
    keys, including null, are salted across all tasks, and only their lookup rows are replicated.

    ``how`` is inner, left, left_semi or left_anti, and ``where`` is an additional SQL join condition. With
    ``null_safe``, null keys match each other. Join key columns appear once in the result, and the two sides
    must not share any other column names.

    ``skew_from`` is sampled instead of ``df`` to detect hot keys; pass it when ``df`` is streaming or
    expensive to compute. ``even`` skips skew detection, for input already aggregated to a few rows per key.
    ``size_from`` is used instead of ``lookup`` for the size estimate and must be at least as large; pass it
    when ``lookup`` is the result of a join, which Spark estimates as a Cartesian product.
    """
    keys = [on] if isinstance(on, str) else list(on)
    skew_source = df if skew_from is None else skew_from
    if fits_broadcast(lookup if size_from is None else size_from):
        lookup = F.broadcast(lookup)
    elif not (even or fits_broadcast(skew_source)) and (
        hot_hashes := hot_key_hashes(skew_source, keys)
    ):
        df, lookup = _salt_hot_keys(df, lookup, keys, hot_hashes)
        keys.append("_salt")

    key_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [
        f"{key} {'<=>' if null_safe else '='} {key_aliases[key]}" for key in keys
    ]
    if where:
        conditions.append(f"({where})")
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop("_salt", *key_aliases.values())
