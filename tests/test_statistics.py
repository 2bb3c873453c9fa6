"""Test ranking and fitting operators against window functions, NumPy and hand-computed values."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curbcount.operators.clustering import segment
from curbcount.operators.linear_models import (
    fit_linear_model,
    logistic_loss,
    poisson_loss,
)
from curbcount.operators.moments import Moments, fit_least_squares
from curbcount.operators.quantiles import box_stats, discrete_box_stats, exact_quantiles
from curbcount.operators.ranking import running_totals, with_mean_rank
from curbcount.operators.robust_lines import fit_huber_lines
from curbcount.operators.trends import fit_linear_trend
from tests.rows import values
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    groups = rng.choices(["hot", "warm", None], [6, 2, 1], k=900) + ["alone"]
    rows = [
        (group, row_id, rng.choice([0.0, None, rng.random(), rng.random()]))
        for row_id, group in enumerate(groups)
    ]
    return values(
        spark, "group string, id int, value double", [*rows, ("alone", -1, 5.0)]
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals_match_window_function(skewed, spread_out, by):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*by)
    expected_df = skewed.select(
        "*",
        F.sum("id").over(window.orderBy(*order_by)) - F.col("id"),
        F.sum("id").over(window),
    )
    assert_same_rows(running_totals(skewed, order_by, ["id"], by), expected_df)


def test_quantiles_and_mean_ranks_across_partitions(skewed, spread_out):
    probabilities = {"least": 0.0, "low": 0.137, "median": 0.5, "greatest": 1.0}
    pandas_df = skewed.toPandas().dropna(subset="value").fillna({"group": "none"})
    for row in exact_quantiles(skewed, "value", probabilities, ["group"]).collect():
        group_values = pandas_df.value[pandas_df.group == (row.group or "none")]
        assert list(row[1:]) == pytest.approx(
            np.quantile(group_values, list(probabilities.values()))
        )
    ranks = dict(
        with_mean_rank(skewed, "value", ["group"]).select("id", "rank").collect()
    )
    assert ranks == dict(zip(pandas_df.id, pandas_df.groupby("group").value.rank()))


@pytest.mark.parametrize("boxes", [box_stats, discrete_box_stats])
def test_box_stats_match_hand_computed_values(spark, spread_out, boxes):
    groups = {
        "tail": [1, 2, 3, 4, 5, 100],
        "fence": [0, 3, 4, 5, 8],
        "one": [7, None],
        "none": [None],
    }
    rows = [
        (group, value)
        for group, group_values in groups.items()
        for value in group_values
    ]
    assert_same_rows(
        boxes(values(spark, "group string, value double", rows), "value", ["group"]),
        [
            ("tail", 6, 115 / 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1),
            ("fence", 5, 4.0, 3.0, 4.0, 5.0, 0.0, 8.0, 0),
            ("one", 1, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
        ],
    )


def test_linear_trend_handles_nulls_and_constant_columns(spark):
    rows = [("exact", x, y) for x, y in [(1, 3), (2, 5), (3, 7), (4, None), (None, 1)]]
    rows += [("upright", 0.1, y) for y in range(21)] + [("upright", 9, None)]
    rows += [("level", x, 0.1) for x in range(21)]
    assert_same_rows(
        fit_linear_trend(
            values(spark, "line string, x double, y double", rows), "x", "y", ["line"]
        ),
        [
            ("exact", 3, 2.0, 1.0, 1.0),
            ("upright", 21, None, None, None),
            ("level", 21, 0.0, 0.1, 1.0),
        ],
    )


def test_robust_lines_ignore_an_outlier_and_handle_exact_fits(spark):
    rows = [
        ("spoilt", x, 1 + 2 * x + (500 if x == 30 else (-1) ** x / 10))
        for x in range(41)
    ]
    rows += [
        ("pair", 0.1, 0.3),
        ("pair", 0.7, 0.9),
        ("upright", 1, 1),
        ("upright", 1, 2),
    ]
    points_df = values(spark, "line string, x double, y double", rows)
    exact_fit, outlier_fit, vertical_fit = fit_huber_lines(points_df, "line").collect()
    assert exact_fit[1:] == pytest.approx((2, 1, 0, 1, 0.2))
    assert abs(outlier_fit.slope - 2) < 0.05 < abs(outlier_fit.plain_slope - 2)
    assert vertical_fit[1:] == (2, None, None, None, None)


def test_least_squares_returns_none_for_degenerate_inputs(spark):
    rows = [(a, a * a % 7, 2 * a + 1, 0.1, math.sin(a)) for a in range(12)]
    df = values(
        spark, "a double, b double, twice double, constant double, y double", rows
    )
    assert fit_least_squares(df, ["a", "b"], "y").count == 12
    assert fit_least_squares(df, ["a", "twice"], "y") is None
    assert fit_least_squares(df, ["a", "constant"], "y") is None
    assert fit_least_squares(df, ["a", "b"], "constant") is None
    assert fit_least_squares(df.limit(3), ["a", "b"], "y") is None
    assert df.select(Moments.of(df, ["constant"]).z_scores()).distinct().collect() == [
        (0,)
    ]


def test_poisson_fit_handles_collinearity_and_separation(spark):
    def fit_and_predict(counts):
        rows = [(count, 10.0, x, 3 * x) for count, x in zip(counts, [0, 0, 1, 1])]
        df = values(spark, "count long, exposure double, x double, thrice double", rows)
        loss = poisson_loss("count", "exposure")
        model = fit_linear_model(df, ["x", "thrice"], loss, -3, 1e-9)
        return model, [row[0] for row in df.select(10 * F.exp(model.score())).collect()]

    model, means = fit_and_predict([0, 4, 90, 110])
    assert model.has_minimum and means == pytest.approx([2, 2, 100, 100])
    assert not fit_and_predict([0, 0, 90, 110])[0].has_minimum


def test_logistic_loss_approaches_infimum_on_separable_data(spark):
    df = values(
        spark, "hits long, trials long, x double", [(0, 3, 1), (1, 2, 2), (4, 4, 3)]
    )
    model = fit_linear_model(df, ["x"], logistic_loss("hits", "trials"), 0.0, 1e-8)
    assert not model.has_minimum and model.loss == pytest.approx(2 * math.log(2))


def test_segments_ignore_row_order_and_rounding_noise(spark):
    def assign_segments(rows):
        df = values(spark, "key int, a double, b double", rows)
        return segment(df, "key", ["a", "b"], 5).members.select("key", "segment")

    rng = random.Random(3)
    points = [(key, rng.random(), rng.random()) for key in range(200)]
    perturbed_points = [
        (key, math.nextafter(a, 1), b) for key, a, b in reversed(points)
    ]
    assert_same_rows(assign_segments(perturbed_points), assign_segments(points))


@pytest.mark.parametrize("positions", [1, 3, 5])
def test_up_to_k_distinct_points_each_form_a_segment(spark, positions):
    rows = [(f"{key:02d}", 10.0 ** -(key % positions), 0.1) for key in range(30)]
    result = segment(
        values(spark, "key string, a double, b double", rows), "key", ["a", "b"], 5
    )
    expected = [
        (f"{key:02d}", key % positions + 1, 30 // positions, 0.0) for key in range(30)
    ]
    assert_same_rows(result.members, expected)
