"""Test block-based exact deduplication against grouping by the full text in DuckDB."""

from collections import Counter
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rollcall.llm.exact_dedup import mark_exact_duplicates
from rollcall.llm.naming import assign_value_ids
from rollcall.llm.queries import exact_duplicates
from rollcall.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_text,
    query_duckdb,
    table,
    with_clashing_columns,
)
from tests.support.compare import collect_row_counts

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def deduplicate_with_sql(rows: list[tuple]) -> Counter:
    return query_duckdb(
        f"SELECT {', '.join(RESULT_COLUMNS)} FROM ({EXACT_DUPLICATES_SQL})", table(rows)
    )


def test_small_block_size_matches_sql_for_all_short_texts(session):
    rows = list(
        enumerate(
            "".join(chars)
            for length in range(7)
            for chars in product("aé ", repeat=length)
        )
    )
    assert collect_row_counts(
        mark_exact_duplicates(documents(session, rows), block_bytes=2), *RESULT_COLUMNS
    ) == deduplicate_with_sql(rows)


def test_edge_cases_and_ties_match_sql(session):
    long_text = make_text(3000, 1)
    rows = [
        *make_edge_case_rows(),
        (3, "a b"),
        (2, "a\tb"),
        (1, "ab"),
        (None, "ab "),
        (4, "a b"),
        (5, "c"),
        (None, " c"),
    ]
    rows += [
        (6, long_text),
        (7, long_text.replace(" ", "\r\n")),
        (8, long_text + "."),
        *[(9, make_text(3000, 2))] * 3,
    ]
    marked_df = mark_exact_duplicates(
        with_clashing_columns(documents(session, rows)), block_bytes=8192
    )
    assert collect_row_counts(marked_df, *RESULT_COLUMNS) == deduplicate_with_sql(rows)
    assert marked_df.columns.count("kept") == 1


def test_skewed_value_gets_one_id_and_is_spread_across_partitions(session):
    skewed_df = session.range(9000).withColumn(
        "value", F.when(F.col("id") % 3 > 0, F.col("id") % 100).otherwise(-1)
    )
    ids_df = assign_value_ids(
        skewed_df.withColumn("original", F.col("value")), skewed_df.sample(0.01, seed=0)
    )
    rows = ids_df.withColumn("task", F.spark_partition_id()).collect()
    assert (
        len({row.name for row in rows})
        == len({(row.name, row.original) for row in rows})
        == 101
    )
    assert max(Counter(row.task for row in rows if row.original == -1).values()) < 1200


def test_empty_input(session):
    assert mark_exact_duplicates(documents(session, [])).count() == 0


def test_report_matches_sql(spark, sample_dir):
    expected = query_duckdb(
        EXACT_DUPLICATES_SQL, pq.read_table(f"{sample_dir}/documents.parquet")
    )
    assert collect_row_counts(exact_duplicates(spark, sample_dir)) == expected
