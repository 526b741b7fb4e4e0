"""Test approximate aggregates and models against exact results, brute-force references and holdout data."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollcall.plans.insights.anomalies import claim_anomaly_scores
from rollcall.plans.insights.clusters import operator_pattern_clusters
from rollcall.plans.insights.rates import implied_subsidy_rates, fit_least_squares
from rollcall.plans.insights.risk import capacity_finding_risk
from rollcall.plans.insights.sketches import (
    approx_claim_coverage,
    approx_funding_quantiles,
    frequent_facility_keys,
)
from rollcall.plans.program import RATE_CARD
from rollcall.session import clone_session
from rollcall.sources.schemas import CLAIMS, ENROLLMENT
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import collect_row_counts, select
from tests.support.tables import make_arrow_table, claim, enrolled, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    periods = (
        "[claim_month, left(claim_month, 5) || 'Q' || quarter(month_start), 'all']"
    )
    exact_counts = select(
        data_dir,
        f"""SELECT period, count(*), count(DISTINCT facility_id), count(DISTINCT claim_id)
            FROM read_claims, unnest({periods}) AS periods(period) WHERE month_start IS NOT NULL GROUP BY period""",
    )
    assert sorted(map(tuple, approx_claim_coverage(spark, data_dir).collect())) == [
        (
            period,
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for period, row_count, *distinct_counts in sorted(exact_counts)
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    per_child_sql = (
        "SELECT region, list_sort(list(amount::DOUBLE / children)) FROM funded_claims"
    )
    exact = dict(
        select(
            data_dir,
            f"{per_child_sql} WHERE children > 0 AND amount IS NOT NULL GROUP BY region",
        )
    )
    actual = approx_funding_quantiles(spark, data_dir).collect()
    assert {row.region: row.claim_rows for row in actual} == {
        region: len(values) for region, values in exact.items()
    }
    for region, count, *estimates in actual:
        for q, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(int((q - 0.005) * count), 1)
            max_rank = min(math.ceil((q + 0.005) * count) + 1, count)
            assert (
                exact[region][min_rank - 1] <= estimate <= exact[region][max_rank - 1]
            )


def test_frequent_facility_keys_include_all_heavy_hitters_and_no_rare_keys(
    spark, data_dir
):
    actual = frequent_facility_keys(spark, data_dir).collect()
    for table in (CLAIMS.table, ENROLLMENT.table):
        exact = dict(
            select(
                data_dir,
                f"SELECT facility_id, count(facility_id) FROM {table} GROUP BY ALL",
            )
        )
        total, reported = sum(exact.values()), {
            row.facility_id: row for row in actual if row.table_name == table
        }
        assert (
            reported.keys()
            >= {key for key, count in exact.items() if count >= 0.01 * total}
            != set()
        )
        for key, row in reported.items():
            assert exact[key] >= 0.005 * total
            assert (row.approx_rows, row.table_rows) == (
                pytest.approx(exact[key], abs=0.005 * total),
                total,
            )


def _exact_least_squares(observations: list[tuple]) -> list[float]:
    """Solve the normal equations by Gauss-Jordan elimination in rational arithmetic. The last column is the target."""
    matrix = np.array([[Fraction(value) for value in row] for row in observations])
    equations = matrix[:, :-1].T @ matrix
    for pivot in range(len(equations)):
        pivot_row = equations[pivot] / equations[pivot, pivot]
        equations -= np.outer(equations[:, pivot], pivot_row)
        equations[pivot] = pivot_row
    return [float(coefficient) for coefficient in equations[:, -1]]


def test_implied_rates_match_least_squares_fit_on_all_observations(spark, data_dir):
    features = ", ".join(
        f"coalesce(sum(subsidized) FILTER (age_band = '{band}'), 0)"
        for band in RATE_CARD
    )
    observations = select(
        data_dir,
        f"""SELECT {features}, amount FROM read_enrollment
            JOIN (SELECT facility_id, month_start, max(amount) AS amount FROM read_claims
                  GROUP BY ALL HAVING count(*) = 1) USING (facility_id, month_start)
            WHERE amount IS NOT NULL GROUP BY facility_id, month_start, amount""",
    )
    rates = implied_subsidy_rates(spark, data_dir).collect()
    assert [(row.age_band, row.card_rate) for row in rates] == list(RATE_CARD.items())
    assert [row.implied_rate for row in rates] == pytest.approx(
        _exact_least_squares(observations), rel=1e-9
    )
    assert {row.observations for row in rates} == {len(observations)}


def test_least_squares_handles_collinear_features(spark):
    df = spark.range(1, 9).selectExpr(
        "id AS a", "2 * id AS b", "0 AS c", "10 * id AS amount"
    )
    (a, b, _), count = fit_least_squares(df, ["a", "b", "c"], "amount")
    assert (a + 2 * b, count) == (pytest.approx(10), 8)


def test_clusters_are_locally_optimal_ordered_and_independent_of_partitioning(
    spark, data_dir
):
    clusters_df = operator_pattern_clusters(spark, data_dir)
    rows = np.array(clusters_df.select("mean_use", "breach_share", "cluster").collect())
    points, labels = rows[:, :2], rows[:, 2]
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert centroids[0, 0] < centroids[1, 0] < centroids[2, 0]
    assert np.array_equal(
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1), labels
    )
    other_session = clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    assert collect_row_counts(
        operator_pattern_clusters(other_session, data_dir)
    ) == collect_row_counts(clusters_df)


def _pairwise_auc(scored: list[tuple[bool, float]]) -> float:
    positive, negative = (
        np.array([score for label, score in scored if label is target])
        for target in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_risk_model_holdout_auc_is_comparable_to_baseline(
    spark, sample_dir, warehouse, out_dir
):
    holdout = select(
        sample_dir,
        """SELECT inspection_id, coalesce(children_claimed / nullif(capacity, 0), 0)
           FROM raw_inspections i JOIN raw_operators USING (operator_id) JOIN read_dates ON raw_value = inspection_date
           LEFT JOIN register_months m
             ON m.operator_id = i.operator_id AND month_start = date_trunc('month', parsed_date)
           WHERE parsed_date >= '2025-10-01'""",
    )
    baseline = dict(holdout)
    predictions = capacity_finding_risk(spark, sample_dir, out_dir).collect()
    assert sorted(row.inspection_id for row in predictions) == sorted(baseline)
    assert all(0 <= row.risk <= 1 for row in predictions)

    model_auc = _pairwise_auc([(row.label, row.risk) for row in predictions])
    baseline_auc = _pairwise_auc(
        [(row.label, baseline[row.inspection_id]) for row in predictions]
    )
    assert model_auc >= baseline_auc - 0.05
    assert warehouse.read("risk_model_quality").first()[1:] == pytest.approx(
        (model_auc, baseline_auc)
    )


def test_holdout_labels_do_not_leak_into_risk_model(spark, awkward_dir, tmp_path):
    modified_dir = write_edge_case_tables(tmp_path)
    risks = dict(
        capacity_finding_risk(spark, awkward_dir)
        .select("inspection_id", "risk")
        .collect()
    )
    inspections = pq.read_table(tmp_path / "raw_inspections.parquet").to_pylist()
    relabeled = [
        row | {"finding_summary": "Capacity exceeded"}
        for row in inspections
        if row["inspection_id"] in risks
    ]
    unscored = [row for row in inspections if row["inspection_id"] not in risks]
    pq.write_table(
        make_arrow_table("raw_inspections", relabeled + unscored),
        tmp_path / "raw_inspections.parquet",
    )
    assert (
        dict(
            capacity_finding_risk(spark, modified_dir)
            .select("inspection_id", "risk")
            .collect()
        )
        == risks
    )


def test_flags_only_injected_anomalies_with_expected_main_signal(spark, tmp_path):
    rng = random.Random(2)
    claims, enrollment = [], []
    for facility_id in (f"F{number}" for number in range(30)):
        baseline = rng.randrange(40, 90)
        for month in (f"2025-{number:02d}" for number in range(1, 13)):
            anomaly_key = facility_id if month == "2025-07" else None
            children = (baseline + rng.randrange(-2, 3)) * (
                3 if anomaly_key == "F1" else 1
            )
            claims.append(
                claim(
                    facility_id,
                    month,
                    children,
                    children * (2000 if anomaly_key == "F2" else 700),
                )
            )
            enrollment.append(
                enrolled(
                    facility_id,
                    month,
                    "Preschool",
                    5 if anomaly_key == "F3" else children,
                )
            )
    scores = claim_anomaly_scores(
        spark,
        write_tables(tmp_path, raw_subsidy_claims=claims, raw_enrollment=enrollment),
    )
    assert collect_row_counts(
        scores.filter("is_anomaly"), "facility_id", "claim_month", "main_signal"
    ) == Counter(
        [
            ("F1", "2025-07", "history"),
            ("F2", "2025-07", "peer"),
            ("F3", "2025-07", "enrollment"),
        ]
    )


def test_every_facility_month_is_scored_and_history_z_matches_brute_force(
    spark, awkward_dir
):
    query = "SELECT facility_id, claim_month, sum(children) FROM read_claims"
    totals = select(
        awkward_dir,
        f"{query} WHERE facility_id IS NOT NULL AND month_start IS NOT NULL GROUP BY ALL",
    )
    scores = {
        (row.facility_id, row.claim_month): row
        for row in claim_anomaly_scores(spark, awkward_dir).collect()
    }
    assert len(scores) == len(totals)
    for facility_id, month, children in totals:
        score_row = scores[facility_id, month]
        assert 0 <= score_row.score < math.inf
        history = [
            count
            for other_id, _, count in totals
            if other_id == facility_id and count is not None
        ]
        if children is None or len(history) < 4:
            assert score_row.history_z is None
            continue
        q1, median, q3 = np.quantile(history, [0.25, 0.5, 0.75])
        scale = max((q3 - q1) / 1.349, 0.05 * abs(median), 1)
        assert score_row.history_z == pytest.approx(
            (children - median) / scale, abs=1e-3
        )


@pytest.mark.parametrize(
    ("run", "rows"),
    [
        (approx_claim_coverage, 0),
        (approx_funding_quantiles, 0),
        (frequent_facility_keys, 0),
        (implied_subsidy_rates, len(RATE_CARD)),
        (capacity_finding_risk, 0),
        (claim_anomaly_scores, 0),
    ],
)
def test_handles_empty_tables(spark, empty_dir, run, rows):
    assert len(run(spark, empty_dir).collect()) == rows
