"""Robust linear regression with Huber loss (Huber, 1964), for a few groups of any size.

All groups are fitted in the same passes over the data. Each pass evaluates several candidate steps
per group, ranging from the iteratively reweighted least squares (IRLS) step, which always reduces
the loss, to the Newton step, which reaches the optimum once the set of outliers is stable.
"""

import json
import math

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbcount.operators.columns import create_literal_df
from curbcount.operators.joins import with_aggregates
from curbcount.operators.moments import product_sums, to_matrix
from curbcount.operators.quantiles import exact_quantiles
from curbcount.operators.trends import line_fit
from curbcount.sources.workspace import checkpoint

MAX_PASSES = 200

# Weight of the outliers in the Hessian, from IRLS (1) to Newton's method (0).
_BLEND_FACTORS = (1, 0.3, 0.1, 0.01, 0.001, 0)

# Relative tolerance below which residuals and steps are treated as floating-point noise.
_EPSILON = 1e-12

_TRIALS_SCHEMA = (
    "map<string, array<struct<threshold: double, lift: double, tilt: double>>>"
)


def _evaluate_shifts(residuals: DataFrame, trials: dict[str, list[dict]]) -> list[Row]:
    """Compute the loss, negative gradient and Hessian terms for each group's trial shifts."""
    exploded_trials = F.inline(
        F.from_json(F.lit(json.dumps(trials)), _TRIALS_SCHEMA)[F.col("group")]
    )
    results = (
        residuals.dropna(subset="residual")
        .select("group", "z", "residual", exploded_trials)
        .withColumn("error", F.expr("residual - lift - tilt * z"))
        .withColumn("pull", F.expr("greatest(-threshold, least(threshold, error))"))
        .groupBy("group", "lift", "tilt")
        .agg(
            F.expr("sum(pull * (error - pull / 2))").alias("loss"),
            F.expr("array(sum(pull), sum(pull * z))").alias("downhill"),
            product_sums(["1D", "z"], "if(pull = error, 1D, 0D)").alias("inliers"),
            product_sums(["1D", "z"], "if(pull = error, 0D, pull / error)").alias(
                "outliers"
            ),
        )
    )
    return results.collect()


def _select_best_trial(trials: list[Row]) -> Row:
    """Return the trial with the lowest loss, breaking ties near the optimum by gradient norm."""
    min_loss = min(trial.loss for trial in trials)
    tied_trials = (trial for trial in trials if trial.loss <= min_loss * (1 + _EPSILON))
    return min(tied_trials, key=lambda trial: math.hypot(*trial.downhill))


def _find_best_shifts(
    residuals: DataFrame, thresholds: dict[str, float]
) -> dict[str, Row]:
    """Find the coefficient shifts from each group's least-squares fit to its Huber fit.

    ``lift`` shifts the intercept and ``tilt`` shifts the slope, both in terms of standardised x.
    """
    trials = {
        group: [{"threshold": t, "lift": 0, "tilt": 0}]
        for group, t in thresholds.items()
    }
    best_by_group: dict[str, Row] = {}
    for _ in range(MAX_PASSES):
        if not trials:
            return best_by_group
        results, trials = _evaluate_shifts(residuals, trials), {}
        for group in {result.group for result in results}:
            previous_best = [best_by_group[group]] if group in best_by_group else []
            best = _select_best_trial(
                previous_best + [result for result in results if result.group == group]
            )
            if best in previous_best:
                continue
            best_by_group[group], threshold = best, thresholds[group]
            hessians = [
                to_matrix(best.inliers) + blend * to_matrix(best.outliers)
                for blend in _BLEND_FACTORS
            ]
            steps = [
                np.linalg.lstsq(hessian, best.downhill, rcond=None)[0]
                for hessian in hessians
            ]
            if np.abs(steps).max() > _EPSILON * threshold:
                shifts = {
                    (best.lift + d_intercept, best.tilt + d_slope)
                    for d_intercept, d_slope in steps
                }
                trials[group] = [
                    {"threshold": threshold, "lift": a, "tilt": b} for a, b in shifts
                ]
    raise RuntimeError(f"the robust lines didn't converge in {MAX_PASSES} passes")


def fit_huber_lines(points: DataFrame, group_col: str) -> DataFrame:
    """Fit a Huber regression of ``y`` on ``x`` for each value of the string column ``group_col``.

    Returns ``points``, the least-squares ``plain_slope``, the Huber ``threshold`` (the median
    absolute least-squares residual), ``slope`` and ``intercept``. Falls back to the least-squares
    fit when the threshold is 0. The input is read twice, so materialise it first.
    """
    initial_fit = F.struct(
        line_fit("x", "y").alias("line"),
        F.regr_avgx("y", "x").alias("centre"),
        F.stddev_pop("x").alias("spread"),
        F.max(F.abs("y")).alias("magnitude"),
    )
    residuals = checkpoint(
        with_aggregates(points, [group_col], start=initial_fit).selectExpr(
            f"{group_col} AS group",
            "start",
            "try_divide(x - start.centre, start.spread) AS z",
            "y - start.line.intercept - start.line.slope * x AS residual",
            "abs(residual) AS size",
        )
    )
    initial_fits = dict(residuals.select("group", "start").distinct().collect())
    medians = exact_quantiles(residuals, "size", {"median": 0.5}, ["group"]).collect()
    thresholds = {
        group: median
        for group, median in medians
        if median > _EPSILON * initial_fits[group].magnitude
    }
    shifts = _find_best_shifts(residuals, thresholds)

    def build_result_row(group: str) -> dict[str, object]:
        ols_fit, mean_x, stddev_x, _ = initial_fits[group]
        slope = ols_fit.slope
        intercept = ols_fit.intercept
        if group in shifts:
            slope_shift = shifts[group].tilt / stddev_x
            slope = slope + slope_shift
            intercept = intercept + shifts[group].lift - slope_shift * mean_x
        return {
            group_col: group,
            "points": ols_fit.points,
            "plain_slope": ols_fit.slope,
            "threshold": None if slope is None else thresholds.get(group, 0.0),
            "slope": slope,
            "intercept": intercept,
        }

    double_fields = (
        "plain_slope double, threshold double, slope double, intercept double"
    )
    schema = f"{group_col} string, points bigint, {double_fields}"
    return create_literal_df(
        points.sparkSession, map(build_result_row, sorted(initial_fits)), schema
    )
