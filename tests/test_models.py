"""Test models against NumPy references, optimality conditions and holdout accuracy baselines."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbcount.plans.batch.census import SHARE_DEFINITIONS, prepare_census
from curbcount.plans.batch.trips import accepted_trips
from curbcount.plans.models import queries
from curbcount.plans.models.anomalies import score_anomalies
from curbcount.plans.models.fares import TIP_FEATURES, score_fares, fit_tip_model
from curbcount.plans.models.forecast import forecast_december
from curbcount.plans.models.residents import impute_income
from curbcount.plans.models.tract_demand import FEATURES
from curbcount.plans.reports.tracts import monthly_grid
from curbcount.plans.study import StudyTables
from curbcount.sources.dataset import Dataset
from tests.awkward import TRACTS
from tests.rows import make_census_row, make_df, in_month, make_trip
from tests.support import get_sql_accepted_trips, assert_same_rows, run_reference_sql


def _build_design_matrix(df: pd.DataFrame, features) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(features)].to_numpy(float)])


def _fit_least_squares(df: pd.DataFrame, features, target) -> np.ndarray:
    return np.linalg.lstsq(_build_design_matrix(df, features), target, rcond=None)[0]


def _load_tract_features(data_dir: str) -> pd.DataFrame:
    tracts = (
        run_reference_sql(data_dir, "annual_tract_demand")
        .df()
        .sort_values("tract_id", ignore_index=True)
    )
    return tracts.assign(log_income=np.log10(tracts.median_income))


def _collect_sorted_by_tract(df) -> pd.DataFrame:
    return df.toPandas().sort_values("tract_id", ignore_index=True)


def _get_trend_points_by_fit(data_dir: str):
    return (
        run_reference_sql(data_dir, "trend_points")
        .df()
        .query("month == 0")
        .groupby("fit")
    )


def test_regression_matches_closed_form_ols(spark, data):
    tracts = _load_tract_features(data).dropna(
        subset=["median_income", "trips_per_capita"]
    )
    design = _build_design_matrix(tracts, FEATURES)
    target = np.log10(tracts.trips_per_capita + 0.01)
    coefficients = _fit_least_squares(tracts, FEATURES, target)
    sse = ((target - design @ coefficients) ** 2).sum()
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * sse / (len(tracts) - 6)
    )
    result = queries.demand_regression(spark, data).toPandas()
    assert list(result.term) == ["intercept", *FEATURES] and set(result.tracts) == {
        len(tracts)
    }
    assert list(result.coefficient) == pytest.approx(coefficients, rel=1e-8)
    assert list(result.std_error) == pytest.approx(std_errors, rel=1e-8)
    assert result.r_squared[0] == pytest.approx(
        1 - sse / target.var(ddof=0) / len(tracts)
    )


def test_expected_trips_maximize_likelihood(spark, data):
    tracts = _load_tract_features(data).dropna(
        subset=["median_income", "trips_per_capita"], ignore_index=True
    )
    result = _collect_sorted_by_tract(queries.expected_tract_trips(spark, data))
    assert list(result.tract_id) == list(tracts.tract_id)
    design = _build_design_matrix(tracts, FEATURES)
    log_rates = np.log(result.expected_trips / tracts.total_pop)
    assert list(
        design @ _fit_least_squares(tracts, FEATURES, log_rates)
    ) == pytest.approx(list(log_rates))
    assert design.T @ result.expected_trips == pytest.approx(
        design.T @ tracts.trip_count, rel=1e-9
    )
    ratios = tracts.trip_count / result.expected_trips
    assert list(result.service_ratio) == pytest.approx(list(ratios))


def test_tipping_model_minimizes_log_loss(spark, data):
    trips = get_sql_accepted_trips(data).dropna(subset="tips")
    trips = trips.merge(
        _load_tract_features(data).dropna(subset="median_income"), on="tract_id"
    )
    result = queries.tipping_model(spark, data).toPandas()
    design = _build_design_matrix(trips, TIP_FEATURES)
    tipped = (trips.tips > 0).to_numpy()
    probability = 1 / (1 + np.exp(-design @ result.coefficient))
    assert np.abs(design.T @ (probability - tipped)).max() < 1e-8 * len(trips)
    assert result.log_loss[0] == pytest.approx(
        -np.log(np.where(tipped, probability, 1 - probability)).mean()
    )
    assert (result.trips[0], result.tipped_trips[0]) == (len(trips), tipped.sum())


def test_tipping_model_is_empty_when_all_trips_are_tipped(spark):
    trips_df = accepted_trips(
        make_df(spark, "taxi_trips", [make_trip(), make_trip(trip_miles=3.0)])
    )
    assert fit_tip_model(
        trips_df, prepare_census(make_df(spark, "census_tracts", [make_census_row()]))
    ).isEmpty()


def test_robust_lines_minimize_huber_loss(spark, data):
    lines_by_fit = {
        row.fit: row for row in queries.robust_trend_lines(spark, data).collect()
    }
    assert len(lines_by_fit) == 6
    for fit, points in _get_trend_points_by_fit(data):
        line = lines_by_fit[fit]
        ols_coefficients = np.polyfit(points.x, points.y, 1)
        threshold = np.median(np.abs(points.y - np.polyval(ols_coefficients, points.x)))
        assert line[1:4] == pytest.approx((len(points), ols_coefficients[0], threshold))
        clipped_residuals = np.clip(
            (points.y - line.intercept - line.slope * points.x) / threshold, -1, 1
        )
        assert (
            abs(clipped_residuals.mean()) < 1e-8
            and abs((clipped_residuals * points.x).mean()) < 1e-8 * points.x.std()
        )


def test_bootstrap_intervals_match_reference_with_more_resamples(spark, data):
    intervals = {
        row.fit: row for row in queries.bootstrap_trend_intervals(spark, data).collect()
    }
    assert len(intervals) == 6
    for fit, points in _get_trend_points_by_fit(data):
        x = (points.x - points.x.mean()).to_numpy()
        y = points.y.to_numpy()
        weights = np.random.default_rng(0).poisson(1, (20_000, len(x)))
        n, sum_x = weights.sum(axis=1), weights @ x
        slopes = (n * (weights @ (x * y)) - sum_x * (weights @ y)) / (
            n * (weights @ x**2) - sum_x**2
        )
        assert intervals[fit].slope == pytest.approx(np.polyfit(x, y, 1)[0])
        assert 0.008 <= (slopes < intervals[fit].slope_low).mean() <= 0.055
        assert 0.945 <= (slopes < intervals[fit].slope_high).mean() <= 0.992


def test_principal_components_match_numpy_svd(spark, data, tmp_path):
    shares = _load_tract_features(data)[list(SHARE_DEFINITIONS)]
    z_scores = ((shares - shares.mean()) / shares.std(ddof=0)).to_numpy()
    _, singular_values, axes = np.linalg.svd(z_scores, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:3]])
    result = _collect_sorted_by_tract(
        queries.census_principal_components(spark, data, str(tmp_path))
    )
    assert result.iloc[:, 1:].to_numpy() == pytest.approx(z_scores @ axes.T)
    saved_axes = pd.read_parquet(tmp_path / "index_axes")
    assert list(saved_axes.loading) == pytest.approx(axes.ravel())
    assert list(saved_axes.variance_share[::8]) == pytest.approx(
        (singular_values**2 / (singular_values**2).sum())[:3]
    )


def _search_min_inertia(points: np.ndarray) -> float:
    """Return the lowest k-means inertia found by Lloyd's algorithm with random restarts."""
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(200):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(15):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        min_inertia = min(min_inertia, squared_distances.min(axis=1).sum())
    return min_inertia


def test_segments_have_low_inertia_and_sequential_ids(spark, data, tmp_path):
    features = (
        run_reference_sql(data, "tract_segment_features").df().sort_values("tract_id")
    )
    points = features.iloc[:, 1:].to_numpy()
    result = _collect_sorted_by_tract(
        queries.segment_tracts(spark, data, str(tmp_path))
    )
    assert list(result.segment.unique()) == [1, 2, 3, 4, 5]
    assert (
        result.groupby("segment").tract_id.transform("size") == result.segment_size
    ).all()
    centroids = np.array(
        [points[result.segment == k].mean(axis=0) for k in range(1, 6)]
    )
    saved_centroids = pd.read_parquet(tmp_path / "segment_centres").sort_values(
        "segment"
    )
    assert saved_centroids.iloc[:, 2:].to_numpy() == pytest.approx(centroids)
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(result.distance) == pytest.approx(distances.min(axis=1))
    assert (result.distance**2).sum() <= 1.15 * _search_min_inertia(points)


def _beats_november_baseline(forecasts: pd.DataFrame) -> bool:
    msle = (
        np.log1p(forecasts).sub(np.log1p(forecasts.december_trips), axis=0) ** 2
    ).mean()
    return msle.forecast_trips < msle.november_trips


def test_forecast_beats_november_baseline(spark, data):
    result = queries.forecast_tract_demand(spark, data).toPandas().set_index("tract_id")
    counts = (
        run_reference_sql(data, "monthly_grid")
        .df()
        .set_index(["month", "tract_id"])
        .trip_count
    )
    assert (dict(result.november_trips), dict(result.december_trips)) == (
        dict(counts[11]),
        dict(counts[12]),
    )
    assert (result.forecast_trips >= 0).all() and _beats_november_baseline(result)


def test_forecasts_are_robust_to_outlier_in_another_tract(spark, awkward_data):
    grid_df = monthly_grid(*StudyTables(spark, awkward_data).clean_layers())
    count_with_outlier = F.expr(
        f"if(month = 11 AND tract_id = '{TRACTS[0]}', 1000000, trip_count)"
    )
    result = forecast_december(
        grid_df.withColumn("trip_count", count_with_outlier)
    ).toPandas()
    assert _beats_november_baseline(result.set_index("tract_id").drop(TRACTS[0]))


def test_forecast_has_no_leakage_from_december(spark, awkward_data):
    grid_df = monthly_grid(*StudyTables(spark, awkward_data).clean_layers())
    modified_df = grid_df.withColumn(
        "trip_count", F.expr("if(month = 12, 1000, trip_count)")
    )
    assert_same_rows(
        *(forecast_december(df).drop("december_trips") for df in (grid_df, modified_df))
    )


def test_income_imputation_is_comparable_to_ols_on_holdout_folds(spark, data):
    tracts = _load_tract_features(data).assign(
        fold=lambda df: df.index % 5, log=lambda df: np.log(df.median_income)
    )
    result = _collect_sorted_by_tract(queries.impute_median_income(spark, data))
    assert (
        list(result.fold) == list(tracts.fold) and (result.estimated_income > 0).all()
    )
    assert (
        result.filled_income == tracts.median_income.fillna(result.estimated_income)
    ).all()
    labeled = tracts.dropna(subset="log")
    baseline_sse = 0.0
    for fold, holdout in labeled.groupby("fold"):
        train = labeled[labeled.fold != fold]
        residuals = holdout.log - _build_design_matrix(
            holdout, SHARE_DEFINITIONS
        ) @ _fit_least_squares(train, SHARE_DEFINITIONS, train.log)
        baseline_sse += (residuals**2).sum()
    assert (
        (np.log(result.estimated_income) - tracts.log) ** 2
    ).sum() <= 1.1**2 * baseline_sse


def test_imputed_incomes_scale_with_input_incomes(spark, sample_data):
    census_df = StudyTables(spark, sample_data).clean_census()
    scaled_df = census_df.withColumn("median_income", F.col("median_income") * 1000)
    estimates, scaled_estimates = (
        _collect_sorted_by_tract(impute_income(df)).estimated_income
        for df in (census_df, scaled_df)
    )
    assert list(scaled_estimates) == pytest.approx(list(estimates * 1000), rel=1e-6)


def test_income_imputation_has_no_leakage_from_holdout_fold(spark, awkward_data):
    census_df = prepare_census(Dataset(spark, awkward_data).census())
    expected = (
        impute_income(census_df)
        .where("fold = 0")
        .select("tract_id", "estimated_income")
        .collect()
    )
    in_fold = F.col("tract_id").isin([row.tract_id for row in expected])
    masked_df = census_df.withColumn(
        "median_income", F.when(~in_fold, F.col("median_income"))
    )
    assert_same_rows(
        impute_income(masked_df).where(in_fold).select(expected[0].__fields__), expected
    )


def test_fare_model_beats_distance_only_baseline(spark, data):
    trips = get_sql_accepted_trips(data).drop_duplicates("trip_id")
    train = trips.query("month <= 10 and fare > 0")
    holdout = trips.query("month > 10")
    result = queries.predict_trip_fare(spark, data).toPandas()
    assert (
        sorted(result.trip_id) == sorted(holdout.trip_id)
        and (result.expected_fare >= 0).all()
    )
    paid_trips = holdout.query("fare > 0")
    baseline_fares = _build_design_matrix(
        paid_trips, ["trip_miles"]
    ) @ _fit_least_squares(train, ["trip_miles"], train.fare)
    assert (
        result.query("fare > 0").excess.abs().mean()
        < (paid_trips.fare - baseline_fares).abs().mean()
    )


def test_fare_model_reports_excess_and_is_robust_to_inflated_fares(spark):
    def make_metered_trip(trip_id, miles, month, excess=0.0):
        fare = 3 + 2 * miles + excess
        return make_trip(
            trip_id, trip_miles=miles, fare=fare, trip_total=400.0, **in_month(month)
        )

    train = [
        make_metered_trip(i, 1 + i % 9, 1, excess=200.0 * (i % 10 == 0))
        for i in range(90)
    ]
    holdout = [
        make_metered_trip(100, 4, 11),
        make_metered_trip(101, 4, 12, 50.0),
        make_metered_trip(102, 4, 12, -11.0),
    ]
    scored_df = score_fares(
        accepted_trips(make_df(spark, "taxi_trips", train + holdout + holdout))
    )
    assert [row.excess for row in sorted(scored_df.collect())] == pytest.approx(
        [0, 50, -11], abs=0.2
    )


def test_anomalies_depend_on_route_and_hour(spark):
    def make_timed_trip(trip_id, hour, minutes, **overrides):
        start = in_month(3)["trip_start_timestamp"].replace(hour=hour)
        return make_trip(
            trip_id, trip_start_timestamp=start, trip_seconds=60 * minutes, **overrides
        )

    long_route = {"dropoff_census_tract": 5, "trip_miles": 20.0, "trip_total": 60.0}
    normal_trips = [make_timed_trip(i, 3, 9 + i % 3) for i in range(900)]
    normal_trips += [make_timed_trip(i, 17, 24 + i % 3) for i in range(900, 930)]
    normal_trips += [
        make_timed_trip(i, 3, 40 + i % 3, **long_route) for i in range(930, 990)
    ]
    anomalous_trips = [
        make_timed_trip(1000, 3, 28),
        make_timed_trip(1001, 3, 10, trip_total=60.0),
    ]
    scored_df = score_anomalies(
        accepted_trips(
            make_df(spark, "taxi_trips", normal_trips + anomalous_trips * 500)
        )
    )
    slow_trip, expensive_trip = sorted(scored_df.where("is_anomaly").collect())
    assert (slow_trip.trip_id, expensive_trip.trip_id, scored_df.count()) == (
        1000,
        1001,
        992,
    )
    assert slow_trip.signal in ("duration", "speed") and expensive_trip.signal in (
        "total",
        "price_per_mile",
    )


def test_every_clean_trip_gets_a_finite_anomaly_score_and_few_are_flagged(spark, data):
    result = queries.score_trip_anomalies(spark, data).toPandas()
    assert sorted(result.trip_id) == sorted(set(get_sql_accepted_trips(data).trip_id))
    assert np.isfinite(result.anomaly_score).all() and result.is_anomaly.mean() < 0.03
