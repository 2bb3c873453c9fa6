"""Tests that sketch and sample estimates stay within their documented error bounds."""

import numpy as np
import pytest

from curbcount.plans.batch.trips import accepted_trips
from curbcount.plans.estimates import queries, sketches
from curbcount.plans.estimates.samples import sample_stratified_by_tract
from curbcount.sources.dataset import Dataset
from tests.support import get_sql_accepted_trips, assert_same_rows


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data):
    trips_pdf = get_sql_accepted_trips(data)
    rows = queries.approx_trip_quantiles(spark, data).collect()
    assert len(rows) == 12 * 4 * 7
    for row in rows:
        values = trips_pdf[row.measure][trips_pdf.month == row.month].to_numpy(float)
        values = values[np.isfinite(values)]
        assert row.value_count == len(values) and row.estimate in values
        assert (values < row.estimate).sum() <= (row.percent / 100 + 0.001) * len(
            values
        ) + 1
        assert (values <= row.estimate).sum() >= (row.percent / 100 - 0.001) * len(
            values
        ) - 1


def test_quantile_error_bound_holds_when_merging_many_partitions(spark):
    n_rows = 300_000
    measure_exprs = [
        f"double(id * 7919 % {n_rows}) AS {name}" for name in sketches.QUANTILE_MEASURES
    ]
    trips_df = spark.range(n_rows, numPartitions=16).selectExpr(
        "1 AS month", *measure_exprs
    )
    for row in sketches.estimate_monthly_quantiles(trips_df).collect():
        assert row.estimate / n_rows == pytest.approx(row.percent / 100, abs=0.001)


def test_approx_distinct_taxi_counts_are_within_tolerance(spark, data):
    trips_pdf = get_sql_accepted_trips(data)
    expected = {}
    for pdf in (trips_pdf, trips_pdf.assign(month=0)):
        for key, taxi_ids in pdf.groupby(["tract_id", "month"]).taxi_id:
            expected[key] = (
                len(taxi_ids),
                pytest.approx(taxi_ids.nunique(), rel=0.05, abs=1),
            )
    rows = queries.approx_taxis_per_tract(spark, data).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


def test_approx_distinct_taxi_counts_handle_high_cardinality_and_null_ids(spark):
    trips_df = spark.range(200_000).selectExpr(
        "'tract' AS tract_id",
        "int(1 + id % 3) AS month",
        "if(id % 3 = 2, NULL, string(id % 50000)) AS taxi_id",
    )
    taxi_counts = dict(
        sketches.estimate_distinct_taxis(trips_df).select("month", "taxis").collect()
    )
    assert taxi_counts == pytest.approx(
        {0: 50_000, 1: 50_000, 2: 50_000, 3: 0}, rel=0.05
    )


def test_busiest_flows_include_all_heavy_hitters(spark, data):
    exact_counts = (
        get_sql_accepted_trips(data).groupby(["tract_id", "dropoff_id"]).size()
    )
    total = exact_counts.sum()
    rows = queries.approx_busiest_flows(spark, data).collect()
    assert {row[:2] for row in rows} >= set(
        exact_counts.index[exact_counts >= 0.001 * total]
    )
    for origin, destination, estimate, reported_total in rows:
        assert (
            exact_counts[origin, destination] >= 0.0008 * total
            and reported_total == total
        )
        assert abs(estimate - exact_counts[origin, destination]) <= 0.0002 * total


def test_busiest_flows_when_cardinality_exceeds_sketch_size(spark):
    dropoff_expr = (
        "CASE WHEN id % 1000 = 0 THEN 1 WHEN id % 2000 = 1 THEN 2 ELSE 10 + id END"
    )
    trips_df = spark.range(1_000_000, numPartitions=4).selectExpr(
        "'origin' AS tract_id", f"{dropoff_expr} AS dropoff_census_tract"
    )
    (row,) = sketches.find_frequent_flows(trips_df).collect()
    assert row[1:] == ("00000000001", pytest.approx(1000, abs=100), 1_000_000)


def test_stratified_sample_is_weighted_unbiased_and_deterministic(spark, data):
    population = get_sql_accepted_trips(data).drop_duplicates("trip_id")
    strata = population.groupby("tract_id")
    stratum_sizes = strata.size()
    sample_sizes = strata.size().clip(upper=50)
    sample_df = queries.sample_trips_by_tract(spark, data)
    sample = sample_df.toPandas()
    assert sample.trip_id.is_unique and set(sample.trip_id) <= set(population.trip_id)
    assert dict(sample.groupby("tract_id").size()) == dict(sample_sizes)
    assert dict(sample.groupby("tract_id").weight.sum()) == pytest.approx(
        dict(stratum_sizes)
    )
    for name in ("trip_total", "trip_miles", "month"):
        std_error = np.sqrt(
            (
                stratum_sizes
                * (stratum_sizes - sample_sizes)
                * strata[name].var()
                / sample_sizes
            ).sum()
        )
        assert (
            abs((sample.weight * sample[name]).sum() - population[name].sum())
            <= 5 * std_error
        )

    repartitioned_df = accepted_trips(Dataset(spark, data).trips().repartition(5))
    assert_same_rows(sample_stratified_by_tract(repartitioned_df), sample_df)
    assert set(
        sample_stratified_by_tract(repartitioned_df, seed=1).toPandas().trip_id
    ) != set(sample.trip_id)
