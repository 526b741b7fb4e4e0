"""Column and join cardinality profiling for arbitrary tables."""

from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.groups import union_by_name
from rollcall.session import get_shuffle_partitions, clone_session
from rollcall.storage.scratch import materialize

# Each task keeps all of its distinct values in memory, at about 100 bytes per short value.
_CELLS_PER_TASK = 2**23


def _counts_by_column_number(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count values by a global column index, which is a much smaller grouping key than table and column names."""
    offsets = accumulate((len(df.columns) for df in tables.values()), initial=0)
    unpivoted = (
        df.select(F.posexplode(F.array(*df.columns))).selectExpr(
            f"{offset} + pos AS number", "col AS value"
        )
        for offset, df in zip(offsets, tables.values(), strict=False)
    )
    return union_by_name(unpivoted).groupBy("number", "value").count()


def _with_column_names(
    indexed_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    names = {
        "table_name": [table for table, df in tables.items() for _ in df.columns],
        "column_name": [column for df in tables.values() for column in df.columns],
    }
    name_cols = (
        F.lit(values)[F.col("number")].alias(label) for label, values in names.items()
    )
    return indexed_df.select(*name_cols, "*").drop("number")


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each value, including null, per string column. Returns table_name, column_name, value and count."""
    return _with_column_names(_counts_by_column_number(tables), tables)


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts and min/max statistics per table and column, scanning each table once.

    All statistics are derived from the value counts, so even a column of unique IDs is distributed across all tasks.
    """
    counts = _counts_by_column_number(tables)
    # Zero-count placeholder rows keep the columns of empty tables in the profile.
    placeholders = counts.sparkSession.range(
        sum(len(df.columns) for df in tables.values()), numPartitions=1
    )
    profile = (
        union_by_name(
            [counts, placeholders.selectExpr("int(id) AS number", "0L AS count")]
        )
        .groupBy("number")
        .agg(
            F.expr("sum(count) AS total_rows"),
            F.expr("sum(if(value IS NULL, 0, count)) AS present"),
            F.expr("sum(if(value IS NULL, count, 0)) AS missing"),
            F.expr("count(value) AS distinct_values"),
            F.expr(
                "sum(if(startswith(value, ' ') OR endswith(value, ' '), count, 0)) AS padded"
            ),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            # Including collect_set lets Spark compute the string min/max without sorting the rows first.
            F.expr("array_max(collect_set(length(value))) AS max_length"),
        )
    )
    return _with_column_names(profile, tables)


def profile_in_bounded_tasks(
    spark: SparkSession,
    load_tables: Callable[[SparkSession], Mapping[str, DataFrame]],
    profile_fn: Callable[[Mapping[str, DataFrame]], DataFrame],
) -> DataFrame:
    """Run ``value_counts`` or ``profile_text_columns``, scaling the task count to keep task size bounded.

    By default Spark sizes tasks by compressed bytes, but an ID column is many times larger in memory.
    Tables too large for one task are therefore profiled eagerly, in a session that partitions by cell count,
    and the result is materialized to scratch storage. Scans cannot be split below the Parquet row group level.
    """
    tables = load_tables(spark)
    row_widths = union_by_name(
        df.select(F.lit(len(df.columns)).alias("cells")) for df in tables.values()
    )
    num_tasks = (row_widths.agg(F.sum("cells")).first()[0] or 0) // _CELLS_PER_TASK + 1
    if num_tasks == 1:
        return profile_fn(tables)
    partition_conf = {
        "spark.sql.files.minPartitionNum": max(
            num_tasks, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.shuffle.partitions": max(num_tasks, get_shuffle_partitions(spark)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return materialize(
        profile_fn(load_tables(clone_session(spark, partition_conf))), spark
    )


def join_size(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return one row of cardinality statistics for an inner join on all columns, without running the join."""
    keys = left_keys.columns
    combined = union_by_name(
        [
            left_keys.selectExpr("*", "true AS is_left"),
            right_keys.selectExpr("*", "false AS is_left"),
        ]
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return (
        combined.groupBy(*keys)
        .agg(
            F.expr("count_if(is_left) AS on_left"),
            F.expr("count_if(NOT is_left) AS on_right"),
        )
        .withColumn("pairs", F.expr(f"if({keys_not_null}, on_left * on_right, 0)"))
        .selectExpr(
            "sum(on_left) AS left_rows",
            "sum(on_right) AS right_rows",
            "sum(if(pairs > 0, on_left, 0)) AS matched_left_rows",
            "sum(pairs) AS joined_rows",
            "max(pairs) AS worst_key_rows",
        )
        .fillna(0)
        .withColumn("multiplies", F.expr("joined_rows > matched_left_rows"))
    )
