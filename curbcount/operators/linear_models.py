"""Unregularized linear models with a convex loss, fitted by Newton's method.

Each iteration computes the loss, gradient and Hessian in one aggregation, and a few iterations
reach full precision. Unlike MLlib's solvers, this one handles collinear features without
regularization and reports when the loss has no minimum.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.numeric import weighted_sum
from curbcount.operators.moments import Moments, product_sums, to_matrix

# Maps a row's linear score to its loss and the loss's first and second derivatives.
Loss = Callable[[Column], tuple[Column, Column, Column]]

MAX_PASSES = 200


def poisson_loss(count_col: str, exposure_col: str) -> Loss:
    """Return the Poisson loss for a count with mean ``exposure * exp(score)``."""

    def loss(score: Column):
        mean = F.col(exposure_col) * F.exp(score)
        return mean - F.col(count_col) * score, mean - F.col(count_col), mean

    return loss


def logistic_loss(successes_col: str, trials_col: str) -> Loss:
    """Return the binomial logistic loss, where the score is the log-odds of success."""

    def loss(score: Column):
        successes = F.col(successes_col)
        trials = F.col(trials_col)
        exp_term = F.exp(-F.abs(score))
        misclassified = F.when(score > 0, trials - successes).otherwise(successes)
        prob = F.when(score > 0, 1.0).otherwise(exp_term) / (1 + exp_term)
        value = trials * F.log1p(exp_term) + misclassified * F.abs(score)
        return (
            value,
            trials * prob - successes,
            trials * exp_term / ((1 + exp_term) * (1 + exp_term)),
        )

    return loss


def absolute_loss(target_col: str, weight_col: str, smoothing: float) -> Loss:
    """Return the L1 loss, smoothed near 0, with the curvature of reweighted least squares."""

    def loss(score: Column):
        error = score - F.col(target_col)
        weight = F.col(weight_col)
        abs_error = F.sqrt(error * error + smoothing**2)
        return weight * abs_error, weight * error / abs_error, weight / abs_error

    return loss


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. If no minimum exists, the loss is within tolerance of its infimum."""

    features: Sequence[str]
    intercept: float
    slopes: np.ndarray
    loss: float
    has_minimum: bool

    def score(self) -> Column:
        """Return the linear score for each row."""
        return weighted_sum(self.features, self.slopes) + self.intercept


def fit_linear_model(
    df: DataFrame,
    features: Sequence[str],
    loss: Loss,
    initial_score: float,
    tolerance: float,
) -> LinearModel:
    """Minimize the total loss, starting from the constant ``initial_score``.

    Stops when the next step would improve the loss by less than ``tolerance``. ``df`` should be
    materialized.
    """
    moments = Moments.of(df, features)
    centred = df.withColumns(
        {name: F.col(name) - m for name, m in zip(features, moments.mean)}
    )
    whitening = moments.whitening()
    basis = np.zeros(np.add(whitening.shape, 1))
    basis[0, 0], basis[1:, 1:] = 1, whitening
    terms = ["1D", *features]
    gradient_sums = F.array(*(F.expr(f"sum(_slope * {term})") for term in terms))
    loss_cols = dict(zip(("_loss", "_slope", "_curvature"), loss(F.col("_score"))))

    def evaluate_loss(params: np.ndarray) -> tuple[float, list[float], list[float]]:
        scored = centred.withColumn(
            "_score", weighted_sum(features, params[1:]) + params[0]
        )
        agg_exprs = F.sum("_loss"), gradient_sums, product_sums(terms, "_curvature")
        return scored.withColumns(loss_cols).agg(*agg_exprs).first()

    params, step = np.append(initial_score, np.zeros(len(features))), np.zeros(
        basis.shape[1]
    )
    best_loss = np.inf
    for _ in range(MAX_PASSES):
        candidate_loss, gradient, hessian = evaluate_loss(params + basis @ step)
        if not candidate_loss <= best_loss + tolerance:
            step /= 2
            continue
        params, best_loss = params + basis @ step, candidate_loss
        neg_gradient = -basis.T @ gradient
        step = np.linalg.lstsq(
            basis.T @ to_matrix(hessian) @ basis, neg_gradient, rcond=1e-15
        )[0]
        if neg_gradient @ step <= tolerance:
            params += basis @ step
            # A step that changes scores without improving the loss indicates an asymptote.
            has_minimum = bool(moments.count * (step @ step) < 0.01)
            intercept = params[0] - params[1:] @ moments.mean
            return LinearModel(
                features, float(intercept), params[1:], best_loss, has_minimum
            )
    raise RuntimeError(f"the model didn't converge in {MAX_PASSES} passes")
