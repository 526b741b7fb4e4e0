"""Ordinal regression with a cumulative logit link (McCullagh, 1980), fitted to a bounded sample of sparse rows.

Grades share one weight vector and are separated by ordered thresholds: P(grade > k) = sigmoid(w . x - threshold k).
With two grades this reduces to logistic regression.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES_TYPE = "struct<indices: array<int>, values: array<float>>"

_LBFGS_HISTORY_SIZE = 8
_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-5


def sparse_rows(
    offsets: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """Build ``FEATURES_TYPE`` rows from CSR arrays, where row i spans ``offsets[i]`` to ``offsets[i + 1]``."""
    columns = (np.asarray(indices, np.int32), np.asarray(values, np.float32))
    lists = [
        pa.ListArray.from_arrays(np.asarray(offsets, np.int32), column)
        for column in columns
    ]
    return pa.StructArray.from_arrays(lists, ["indices", "values"])


class _SparseMatrix:
    """Sparse matrix-vector products over rows of ``FEATURES_TYPE``."""

    def __init__(self, rows: pa.StructArray):
        self.sizes = pc.list_value_length(rows.field("indices")).to_numpy()
        self.indices, self.values = (
            rows.field(name).flatten().to_numpy() for name in ("indices", "values")
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        starts = np.cumsum(self.sizes) - self.sizes
        sums[is_nonempty] = np.add.reduceat(
            weights[self.indices] * self.values, starts[is_nonempty]
        )
        return sums

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            self.indices, np.repeat(vector, self.sizes) * self.values, width
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model. ``thresholds[k]`` separates ``grades[k]`` from the next higher grade."""

    weights: np.ndarray
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]

    def scores(self, rows: pa.StructArray) -> pa.Array:
        return pa.array(_SparseMatrix(rows).times(self.weights))

    def at_least(self, score: Column, grade: int) -> Column:
        """Return the probability of ``grade`` or higher."""
        num_lower_grades = sum(model_grade < grade for model_grade in self.grades)
        if not 0 < num_lower_grades < len(self.grades):
            return F.lit(float(num_lower_grades == 0))
        return 1 / (1 + F.exp(self.thresholds[num_lower_grades - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        increments = (
            (upper - lower) * self.at_least(score, upper)
            for lower, upper in zip(self.grades, self.grades[1:])
        )
        return sum(increments, F.lit(float(self.grades[0])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective``, which returns its value and gradient, using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(param_delta @ step / curvature)
            step -= alphas[-1] * grad_delta
        step *= (
            history[-1][2] / (history[-1][1] @ history[-1][1])
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for param_delta, grad_delta, curvature in history:
            step += (alphas.pop() - grad_delta @ step / curvature) * param_delta
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if loss - trial[0] <= _TOLERANCE * max(loss, 1):
            return params + step
        if (curvature := step @ (grad_delta := trial[1] - gradient)) > 0:
            history.append((step, grad_delta, curvature))
        params, (loss, gradient) = params + step, trial
    raise RuntimeError(f"the fit has not converged after {_MAX_ITERATIONS} steps")


def fit_ordinal_model(
    examples: DataFrame, width: int, l2_penalty: float
) -> OrdinalModel:
    """Fit ``grade`` to ``features`` by maximising log-likelihood minus ``l2_penalty / 2`` times the squared weights.

    Rows are collected to the driver, so the caller must bound their number. If there is only one grade, the model
    always predicts it; if there are no rows, it predicts grade 0.
    """
    table = examples.select("features", F.col("grade").cast("int")).toArrow()
    grades, labels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(np.zeros(width), tuple(grades.tolist()) or (0,), ())
    blocks = [_SparseMatrix(chunk) for chunk in table["features"].chunks if len(chunk)]
    block_ends = np.cumsum([len(block.sizes) for block in blocks])
    middle_counts = np.bincount(labels)[1:-1]

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return weights, thresholds and threshold gaps. Gaps are stored in log space to keep thresholds ordered."""
        gaps = np.exp(params[width + 1 :])
        return params[:width], np.cumsum([params[width], *gaps]), gaps

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the regularised negative log-likelihood and its gradient.

        Uses sigmoid(b) - sigmoid(a) = sigmoid(b) sigmoid(-a) (1 - exp(a - b)) for numerical stability in the tails.
        """
        weights, thresholds, gaps = unpack(params)
        scores = np.concatenate([block.times(weights) for block in blocks])
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        logit_above = scores - cutpoints[labels + 1]
        logit_below = cutpoints[labels] - scores
        loss = (
            np.logaddexp(0, logit_above).sum()
            + np.logaddexp(0, logit_below).sum()
            - middle_counts @ np.log(-np.expm1(-gaps))
        )
        prob_above = _sigmoid(logit_above)
        prob_below = _sigmoid(logit_below)
        weight_grad = l2_penalty * weights
        for block, errors in zip(blocks, np.split(prob_above - prob_below, block_ends)):
            weight_grad += block.transposed_times(errors, width)
        threshold_grad = (
            np.bincount(labels, prob_below)[1:] - np.bincount(labels, prob_above)[:-1]
        )
        grad_suffix_sums = np.cumsum(threshold_grad[::-1])[::-1]
        log_gap_grad = gaps * (grad_suffix_sums[1:] - middle_counts / np.expm1(gaps))
        return loss + l2_penalty / 2 * (weights @ weights), np.concatenate(
            (weight_grad, grad_suffix_sums[:1], log_gap_grad)
        )

    weights, thresholds, _ = unpack(
        _minimise(objective, np.zeros(width + len(grades) - 1))
    )
    return OrdinalModel(weights, tuple(grades.tolist()), tuple(thresholds.tolist()))
