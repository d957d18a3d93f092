"""Tune the age model's dimension weights on users with a known age band.

The loss is convex in the weights. Each Newton step computes the gradient and Hessian in one pass
over the users, then minimises the quadratic approximation over the probability simplex.
"""

from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from tagloom.functions.columns import typed_literal, create_literal_df, map_lookup
from tagloom.functions.demographics import AGE_BANDS
from tagloom.plans.age import select_known_adults, with_predicted_band
from tagloom.plans.age_model import PRODUCTION_WEIGHTS
from tagloom.session import materialize

# A band's probability is proportional to exp(SOFTMAX_SCALE * its weighted score).
SOFTMAX_SCALE = 10

# Tuning stops once the loss is provably within this tolerance of the minimum.
LOSS_TOLERANCE = 1e-4
MAX_ITERATIONS = 60

_DIMENSION_NAMES = tuple(PRODUCTION_WEIGHTS)
_BAND_INDICES = range(len(AGE_BANDS))
_DIMENSION_PAIRS = tuple(combinations_with_replacement(_DIMENSION_NAMES, 2))
_RESULT_TYPE = (
    "array<struct<dimension: string, weight: double, users: bigint,"
    " base_loss: double, tuned_loss: double>>"
)


@dataclass(frozen=True)
class _LossEvaluation:
    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray

    @property
    def most_to_gain(self) -> float:
        """The duality gap: by convexity, an upper bound on any further loss reduction."""
        return float(self.gradient @ self.weights - self.gradient.min())


def tune_weights(coefficients: DataFrame, users: DataFrame) -> DataFrame:
    """Return each dimension's optimal weight, with the baseline and tuned loss.

    The result is empty if there are no training examples.
    """
    examples = materialize(_build_training_examples(coefficients, users))
    num_examples = examples.count()
    rows = []
    if num_examples:
        baseline = _evaluate_loss(examples, np.array(list(PRODUCTION_WEIGHTS.values())))
        best = _minimize_loss(examples, baseline)
        metrics = {
            "users": num_examples,
            "base_loss": baseline.loss,
            "tuned_loss": best.loss,
        }
        rows = [
            {"dimension": name, "weight": float(weight), **metrics}
            for name, weight in zip(_DIMENSION_NAMES, best.weights, strict=True)
        ]
    return create_literal_df(users.sparkSession, typed_literal(rows, _RESULT_TYPE))


def _build_training_examples(coefficients: DataFrame, users: DataFrame) -> DataFrame:
    """Return, per training user, each band's scaled coefficients minus those of the true band."""
    label = map_lookup(
        "age_group", {band: i for i, band in enumerate(AGE_BANDS)}, "int"
    )
    labelled = (
        with_predicted_band(coefficients, PRODUCTION_WEIGHTS)
        .filter("dimensions > 0")
        .join(select_known_adults(users), "uid")
        .withColumn("label", label)
    )
    return labelled.selectExpr(
        *(
            f"coalesce({name}[{band}] - {name}[label], 0) * {SOFTMAX_SCALE} AS {name}_{band}"
            for name in _DIMENSION_NAMES
            for band in _BAND_INDICES
        )
    )


def _evaluate_loss(examples: DataFrame, weights: np.ndarray) -> _LossEvaluation:
    def expectation_sql(*names: str) -> str:
        terms = (
            " * ".join(f"{name}_{band}" for name in ("odds", *names))
            for band in _BAND_INDICES
        )
        return f"({' + '.join(terms)}) / all_odds"

    def logit_sql(band: int) -> str:
        return " + ".join(
            f"{name}_{band} * {w}D"
            for name, w in zip(_DIMENSION_NAMES, weights, strict=True)
        )

    loss, *moments = (
        examples.selectExpr(
            "*", *(f"exp({logit_sql(band)}) AS odds_{band}" for band in _BAND_INDICES)
        )
        .selectExpr(
            "*", f"{' + '.join(f'odds_{band}' for band in _BAND_INDICES)} AS all_odds"
        )
        .selectExpr(
            "*",
            *(f"{expectation_sql(name)} AS mean_{name}" for name in _DIMENSION_NAMES),
        )
        .selectExpr(
            "avg(ln(all_odds))",
            *(f"avg(mean_{name})" for name in _DIMENSION_NAMES),
            *(
                f"avg({expectation_sql(a, b)} - mean_{a} * mean_{b})"
                for a, b in _DIMENSION_PAIRS
            ),
        )
        .first()
    )
    num_dims = len(_DIMENSION_NAMES)
    upper = np.zeros((num_dims, num_dims))
    upper[np.triu_indices(num_dims)] = moments[num_dims:]
    return _LossEvaluation(
        weights, loss, np.array(moments[:num_dims]), upper + np.triu(upper, 1).T
    )


def _minimize_loss(examples: DataFrame, current: _LossEvaluation) -> _LossEvaluation:
    step_size = 1.0
    for _ in range(MAX_ITERATIONS):
        if current.most_to_gain <= LOSS_TOLERANCE:
            return current
        weights = (1 - step_size) * current.weights + step_size * _solve_simplex_qp(
            current
        )
        trial = _evaluate_loss(examples, weights)
        current, step_size = (
            (trial, 1.0) if trial.loss < current.loss else (current, step_size / 2)
        )
    raise ArithmeticError(f"the weights did not settle within {MAX_ITERATIONS} passes")


def _solve_simplex_qp(current: _LossEvaluation) -> np.ndarray:
    """Minimise the quadratic approximation at ``current`` over non-negative weights that sum to 1.

    With only six weights, it is simplest to solve the KKT system for every set of non-zero weights.
    """
    num_dims = len(current.weights)
    hessian = current.curvature + 1e-8 * np.eye(num_dims)
    linear_term = current.gradient - hessian @ current.weights
    candidates = []
    for num_free in range(1, num_dims + 1):
        for free in map(list, combinations(range(num_dims), num_free)):
            kkt_matrix = np.ones((num_free + 1, num_free + 1))
            kkt_matrix[:num_free, :num_free] = hessian[np.ix_(free, free)]
            kkt_matrix[num_free, num_free] = 0
            weights = np.zeros(num_dims)
            weights[free] = np.linalg.solve(
                kkt_matrix, np.append(-linear_term[free], 1)
            )[:num_free]
            if weights.min() >= 0:
                candidates.append(weights / weights.sum())
    return min(candidates, key=lambda w: w @ hessian @ w / 2 + linear_term @ w)
