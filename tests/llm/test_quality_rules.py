"""Test quality metrics against DuckDB, and filter results against injected outliers and labels."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rollcall.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality,
    compute_quality_metrics,
    sketch_signals,
)
from rollcall.llm.queries import quality_rules
from rollcall.llm.statements import TEXT_COUNTS_SQL
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_text,
    query_duckdb,
    table,
    with_clashing_columns,
)
from tests.support.compare import collect_row_counts


def make_tabular_text(seed: int) -> str:
    return make_text(100, seed).replace(" ", "| ")


def test_metrics_match_hand_computed_values(session):
    docs_df = documents(session, [(1, "a b c d e\n\n#1 <é>\n\na b c d e\n \n ")])
    assert collect_row_counts(
        compute_quality_metrics(docs_df), *COUNT_COLUMNS, "base_failed"
    ) == Counter([(12, 15, 3, 1, 10, True)])


def test_metrics_match_sql(session):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "\x0b",
        "😀 ",
        "#|",
        " ",
        "\x1c",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(150))))
        for doc_id in range(400)
    ]
    rows += [(400, None), (401, "x " * 5), (402, "x " * 6), (403, "x " * 3000)]
    actual = collect_row_counts(
        compute_quality_metrics(documents(session, rows)),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
    )
    assert actual == query_duckdb(TEXT_COUNTS_SQL, table(rows))


def test_outliers_are_detected_per_language_and_source(session):
    rows = [(doc_id, make_text(100, doc_id), "en", "news") for doc_id in range(200)]
    rows += [
        (doc_id, make_tabular_text(doc_id), "en", "tables")
        for doc_id in range(200, 240)
    ]
    rows += [(doc_id, make_text(100, doc_id), None, None) for doc_id in range(240, 280)]
    groups = [
        ("en", "news"),
        ("en", "tables"),
        ("en", "tiny"),
        (None, None),
        ("rare", "news"),
    ]
    rows += [(1000 + i, make_tabular_text(0), *group) for i, group in enumerate(groups)]
    rows += [
        (2000, make_text(100, 1).upper(), "en", "news"),
        (2001, " ".join(map(str, range(100))), "en", "news"),
    ]
    rejected = evaluate_quality(documents(session, rows)).filter("NOT kept").collect()
    assert {row.doc_id: row.outliers for row in rejected} == {
        **dict.fromkeys([1000, 1002, 1003, 1004], ["symbol_rate"]),
        2000: ["capital_share"],
        2001: ["word_length"],
    }


@pytest.mark.parametrize("n_common", [8, 60])
def test_rare_language_falls_back_to_global_thresholds_for_any_corpus_size(
    session, n_common
):
    rows = [(doc_id, make_text(100, doc_id), "en", "web") for doc_id in range(n_common)]
    rows += [
        (100, make_text(100, 100), "es", "web"),
        (101, make_tabular_text(101), "es", "web"),
        (102, make_tabular_text(102), None, None),
    ]
    rejected = evaluate_quality(documents(session, rows)).filter("NOT kept").collect()
    assert {row.doc_id: row.outliers for row in rejected} == {
        101: ["word_length", "symbol_rate"],
        102: ["symbol_rate"],
    }


def test_returns_results_when_all_documents_fail_base_rules(session):
    result_df = evaluate_quality(documents(session, [(1, "too short"), (2, None)]))
    assert collect_row_counts(result_df, "doc_id", "kept") == Counter(
        [(1, False), (2, False)]
    )


def test_thresholds_include_sketches_from_previous_batch(session):
    previous_sketches = sketch_signals(
        compute_quality_metrics(
            documents(
                session, [(doc_id, make_text(100, doc_id)) for doc_id in range(50)]
            )
        )
    )
    result_df = evaluate_quality(
        documents(session, [(1, make_tabular_text(1)), (2, make_text(100, 2))]),
        earlier_sketches=previous_sketches,
    )
    assert collect_row_counts(result_df, "doc_id", "kept") == Counter(
        [(1, False), (2, True)]
    )


def test_keeps_edge_case_rows_unless_too_short(session):
    rows = [*make_edge_case_rows(), (9006, "too short")]
    docs_df = with_clashing_columns(documents(session, rows))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(
        row[:2] for row in rows if len(row[1] or "") > 100
    )


def test_empty_input(session):
    assert evaluate_quality(documents(session, [])).count() == 0


def test_report_matches_sql_and_sample_labels(spark, sample_dir, sample_labels):
    report = quality_rules(spark, sample_dir).collect()
    assert Counter(row[:7] for row in report) == query_duckdb(
        TEXT_COUNTS_SQL, pq.read_table(f"{sample_dir}/documents.parquet")
    )
    eval_rows = [
        row for row in report if row.doc_id in sample_labels and not row.base_failed
    ]
    assert sum(
        row.kept == sample_labels[row.doc_id]["quality"] for row in eval_rows
    ) >= 0.97 * len(eval_rows)
