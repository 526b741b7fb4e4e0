"""Estimate the per-child subsidy rates implied by claims and compare them with the rate card."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.plans.audit.reconciliation import claims_and_enrollment
from rollcall.plans.program import RATE_CARD
from rollcall.registry import job
from rollcall.sources.landing import Landing


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> tuple[list[float], int]:
    """Fit ordinary least squares without an intercept and return the coefficients and observation count.

    A single aggregation builds the normal equations, so only a small square matrix is collected. All-zero
    or collinear features are allowed and yield one of several equally good solutions.
    """
    product_exprs = [
        f"coalesce(sum(double({left}) * double({right})), 0)"
        for left in feature_cols
        for right in (*feature_cols, target_col)
    ]
    count, *sums = df.selectExpr("count(*)", *product_exprs).first()
    equations = np.array(sums).reshape(len(feature_cols), -1)
    gram = equations[:, :-1]
    moments = equations[:, -1]
    # Scale columns to unit norm so that one very large count cannot reduce the other features to rounding noise.
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    solution = np.linalg.lstsq(
        gram / np.outer(scale, scale), moments / scale, rcond=1e-14
    )[0]
    return (solution / scale).tolist(), count


@job
def implied_subsidy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each age band's per-child rate from claims and enrollment, and report it with the rate card value.

    An observation is a facility-month with enrollment data and exactly one claim, whose amount is not null.
    """
    feature_exprs = {
        f"band_{index}": f"coalesce(sum(subsidized_count) FILTER (WHERE age_band = '{band}'), 0)"
        for index, band in enumerate(RATE_CARD)
    }
    observations_df = (
        claims_and_enrollment(Landing(spark, data_dir))
        .groupBy("facility_id", "month")
        .agg(
            F.expr("count_if(is_claim) AS claims"),
            F.expr("bool_or(NOT is_claim) AS has_enrollment"),
            F.expr("sum(claim_amount) AS amount"),
            *(F.expr(f"{expr} AS {name}") for name, expr in feature_exprs.items()),
        )
        .filter("claims = 1 AND amount IS NOT NULL AND has_enrollment")
    )
    rates, count = fit_least_squares(observations_df, list(feature_exprs), "amount")
    rows = [
        (band, rate, RATE_CARD[band], count)
        for band, rate in zip(RATE_CARD, rates, strict=True)
    ]
    return spark.createDataFrame(
        rows, "age_band string, implied_rate double, card_rate int, observations bigint"
    )
