"""Test that the quality classifier recovers known model parameters and generalizes to unseen texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm.corpus import sample_graded_texts
from rollcall.llm.ordinal import fit_ordinal_model, sparse_rows
from rollcall.llm.quality_classifier import (
    grade_quality,
    hashed_features,
    train_quality_model,
)
from rollcall.llm.queries import quality_grades
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
    words,
)
from tests.support.compare import collect_row_counts

RATINGS = "doc_id bigint, grade int"
SPAM_SHARES = {1: 0.6, 2: 0.3, 4: 0.1, 5: 0.0}


def make_rated_text(grade: int, seed: int) -> str:
    rng = random.Random(-seed)
    return " ".join(
        "BUY!!!" if rng.random() < SPAM_SHARES[grade] else word
        for word in words(200, seed)
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds(session):
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(20_000, 2))
    grades = np.searchsorted(
        [-1.0, 0.5, 2.0], inputs @ [1.5, -0.7] + rng.logistic(size=len(inputs))
    )
    features = sparse_rows(
        np.arange(0, inputs.size + 1, 2), np.tile([0, 1], len(inputs)), inputs.ravel()
    )
    model = fit_ordinal_model(
        session.createDataFrame(pa.table({"features": features, "grade": grades})),
        2,
        0.1,
    )
    assert model.weights == pytest.approx([1.5, -0.7], abs=0.06)
    assert model.thresholds == pytest.approx([-1.0, 0.5, 2.0], abs=0.06)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["same", "same same", "", make_text(50, 1), " "]
    unbatched_features = [
        hashed_features(pa.array([text])).to_pylist()[0] for text in texts
    ]
    assert hashed_features(pa.array(texts)).to_pylist() == unbatched_features


def test_predicts_grades_for_unseen_texts_and_edge_cases(session):
    grades = {doc_id: list(SPAM_SHARES)[doc_id % 4] for doc_id in range(600)}
    rows = [
        *((doc_id, make_rated_text(grade, doc_id)) for doc_id, grade in grades.items()),
        *make_edge_case_rows(),
    ]
    docs_df = with_clashing_columns(documents(session, rows))
    ratings_df = session.createDataFrame(
        [*list(grades.items())[:400], (None, 3), (1, None), (777, 3), (9000, 1)],
        RATINGS,
    )
    predictions = grade_quality(
        docs_df, train_quality_model(docs_df, ratings_df), min_grade=4
    ).collect()
    held_out = [row for row in predictions if row.doc_id in range(400, 600)]
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in held_out])
        < 0.3
    )
    assert np.mean([row.kept == (grades[row.doc_id] >= 4) for row in held_out]) > 0.95
    assert len(predictions) == len(rows)
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        for row in predictions
    )
    assert len({row.expected_grade for row in predictions if not row.text}) == 1


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (0.0, 0.0, False)), ([(1, 3)], (3.0, 1.0, True))]
)
def test_prediction_is_constant_with_fewer_than_two_distinct_grades(
    session, ratings, expected
):
    docs_df = documents(session, [(1, "one"), (2, "two")])
    model = train_quality_model(docs_df, session.createDataFrame(ratings, RATINGS))
    assert collect_row_counts(
        grade_quality(docs_df, model, 2), "expected_grade", "tail_probability", "kept"
    ) == {expected: 2}
    assert grade_quality(documents(session, []), model, 2).count() == 0


def test_training_sample_is_bounded_and_deterministic(session):
    docs_df = documents(session, [(doc_id, "text") for doc_id in range(2000)])
    ratings_df = session.range(2000).selectExpr("id AS doc_id", "1 AS grade")
    sample = collect_row_counts(sample_graded_texts(docs_df, ratings_df, 300))
    assert sample.total() == 300
    assert sample == collect_row_counts(
        sample_graded_texts(docs_df, ratings_df.repartition(5), 300)
    )


def test_held_out_predictions_match_sample_labels(spark, sample_dir, sample_labels):
    held_out = [
        row
        for row in quality_grades(spark, sample_dir).collect()
        if row.held_out and row.doc_id in sample_labels
    ]
    assert (
        np.mean([row.kept == sample_labels[row.doc_id]["quality"] for row in held_out])
        >= 0.95
    )
