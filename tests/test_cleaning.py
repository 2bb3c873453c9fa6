"""Boundary tests for every cleaning rule, plus a check against a hand-calculated demand row."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from curbcount.plans.batch.census import prepare_census
from curbcount.plans.batch.demand import build_demand_table
from curbcount.plans.batch.trips import (
    REQUIRED_COLUMNS,
    START,
    TripRules,
    prepare_trips,
)
from curbcount.plans.quality.rejects import get_rejected_census, rejected_trips
from curbcount.schemas import DEMAND_SCHEMA
from tests.rows import INF, NAN, TRACT, make_census_row, make_df, in_month, make_trip
from tests.support import assert_same_rows

TRIP_CASES = [
    ({}, []),
    ({"pickup_census_tract": None}, ["tracts", "tract_code"]),
    ({"dropoff_census_tract": None}, ["tracts"]),
    ({"dropoff_census_tract": -1}, []),
    ({START: datetime(2017, 1, 1)}, []),
    ({START: datetime(2017, 12, 31, 23, 59, 59, 999999)}, []),
    ({START: datetime(2016, 12, 31, 23, 59, 59, 999999)}, ["year"]),
    ({START: datetime(2018, 1, 1)}, ["year"]),
    ({START: None}, ["year"]),
    ({"trip_seconds": 14399, "trip_miles": 10.0}, []),
    ({"trip_seconds": 14400, "trip_miles": 10.0}, ["limits"]),
    ({"trip_seconds": 0}, ["positive", "speed"]),
    ({"trip_seconds": None}, ["positive", "limits", "speed"]),
    ({"trip_seconds": 7200, "trip_miles": 99.9}, []),
    ({"trip_seconds": 7200, "trip_miles": 100.0}, ["limits"]),
    ({"trip_miles": 0.0}, ["positive", "speed"]),
    ({"trip_miles": NAN}, ["limits", "speed"]),
    ({"trip_seconds": 3600, "trip_miles": 1.01}, []),
    ({"trip_seconds": 3600, "trip_miles": 1.0}, ["speed"]),
    ({"trip_seconds": 3600, "trip_miles": 79.9}, []),
    ({"trip_seconds": 3600, "trip_miles": 80.0}, ["speed"]),
    ({"fare": 0.0}, []),
    ({"fare": -0.01}, ["money"]),
    ({"fare": NAN}, ["money"]),
    ({"tips": NAN}, []),
    ({"tips": -0.01}, ["money"]),
    ({"tips": None}, ["money"]),
    ({"trip_total": 10.0}, []),
    ({"trip_total": 9.99}, ["money"]),
    ({"trip_total": 499.99}, []),
    ({"trip_total": 500.0}, ["limits"]),
    ({"trip_total": 0.0, "fare": 0.0}, ["money"]),
    ({"pickup_census_tract": 0}, []),
    ({"pickup_census_tract": 99_999_999_999}, []),
    ({"pickup_census_tract": -5}, ["tract_code"]),
    ({"pickup_census_tract": 170_310_101_000}, ["tract_code"]),
]

CENSUS_CASES = [
    ({}, None),
    ({"geo_id": "14000US" + TRACT}, None),
    ({"geo_id": None}, ("bad_geo_id", [])),
    ({"geo_id": "abc"}, ("bad_geo_id", [])),
    ({"geo_id": TRACT + "\n"}, ("bad_geo_id", [])),
    ({"geo_id": TRACT + "1"}, ("other_county", [])),
    ({"geo_id": "17043010100"}, ("other_county", [])),
    (
        {"total_pop": 0.0, "households": NAN},
        ("denominator", ["households", "total_pop"]),
    ),
    ({"workers_16_and_over": None}, ("denominator", ["workers_16_and_over"])),
    ({"households": -250.0, "no_cars": -100.0}, ("denominator", ["households"])),
    ({"no_cars": 0.0}, None),
    ({"no_cars": 250.0}, None),
    (
        {"no_cars": 251.0, "children": -1.0},
        ("share", ["children_share", "no_car_share"]),
    ),
    ({"walked_to_work": None}, ("share", ["walk_share"])),
    ({"in_school": NAN}, ("share", ["in_school_share"])),
    ({"median_income": None}, None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, settings):
    settings(
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )


def test_trip_rules_at_boundary_values(spark, either_mode):
    raw_df = make_df(
        spark,
        "taxi_trips",
        [make_trip(i, **case) for i, (case, _) in enumerate(TRIP_CASES)],
    )
    failures = dict(rejected_trips(raw_df).select("trip_id", "failed_rules").collect())
    assert failures == {i: rules for i, (_, rules) in enumerate(TRIP_CASES) if rules}
    assert prepare_trips(raw_df).count() == len(TRIP_CASES) - len(failures)


def test_census_rules_at_boundary_values(spark, either_mode):
    rows = [
        make_census_row(income_per_capita=i, **case)
        for i, (case, _) in enumerate(CENSUS_CASES)
    ]
    raw_df = make_df(spark, "census_tracts", rows)
    rejected_rows = get_rejected_census(raw_df).collect()
    failures = {
        row.income_per_capita: (row.reason, row.failed_columns) for row in rejected_rows
    }
    assert failures == {
        i: failure for i, (_, failure) in enumerate(CENSUS_CASES) if failure
    }
    assert prepare_census(raw_df).count() == len(CENSUS_CASES) - len(failures)


def test_demand_row_matches_hand_calculated_values(spark, either_mode):
    trip_rows = [
        make_trip(),
        make_trip(
            trip_seconds=1200, trip_miles=4.0, fare=20.0, tips=8.0, trip_total=28.0
        ),
        make_trip(
            trip_seconds=1800, trip_miles=6.0, fare=0.0, tips=1.0, trip_total=5.0
        ),
        make_trip(pickup_census_tract=6037101110),
    ]
    census_df = make_df(spark, "census_tracts", [make_census_row("14000US" + TRACT)])
    demand_df = build_demand_table(make_df(spark, "taxi_trips", trip_rows), census_df)
    assert demand_df.schema.simpleString() == DEMAND_SCHEMA.simpleString()
    trip_metrics = (TRACT, 3, 3, 0.003, 0.012, 45.0, 4.0, 20.0, 15.0, 0.3)
    census_metrics = (
        1000,
        250,
        400,
        0.5,
        0.25,
        0.1,
        0.2,
        0.4,
        0.15,
        0.35,
        50000.0,
        30000.0,
        0.3,
    )
    assert_same_rows(demand_df, [trip_metrics + census_metrics])


def test_nan_tip_propagates_to_mean_and_duplicate_census_keys_fan_out(spark):
    trips_df = make_df(
        spark, "taxi_trips", [make_trip(), make_trip(), make_trip(tips=NAN)]
    )
    census_df = make_df(
        spark, "census_tracts", [make_census_row(), make_census_row("14000US" + TRACT)]
    )
    rows = build_demand_table(trips_df, census_df).collect()
    assert [(row.trip_count, math.isnan(row.avg_tip_rate)) for row in rows] == [
        (3, True)
    ] * 2


def test_finite_tips_option_rejects_nan_and_infinity(spark):
    trips_df = make_df(
        spark, "taxi_trips", [make_trip(), make_trip(tips=NAN), make_trip(tips=INF)]
    )
    assert [
        row.tips
        for row in prepare_trips(trips_df, TripRules(finite_tips=True)).collect()
    ] == [2]


def test_census_counts_are_truncated_and_clamped_to_max_bigint(spark, either_mode):
    raw_df = make_df(
        spark, "census_tracts", [make_census_row(households=250.9, total_pop=INF)]
    )
    row = prepare_census(raw_df).first()
    assert (row.households, row.total_pop, row.no_car_share) == (
        250,
        2**63 - 1,
        100 / 250.9,
    )


def test_schema_validation_is_case_sensitive_and_lists_all_missing_columns(spark):
    trips_df = (
        make_df(spark, "taxi_trips", []).drop("tips").withColumnRenamed("fare", "FARE")
    )
    with pytest.raises(ValueError, match="taxi trip .*: fare, tips$"):
        prepare_trips(trips_df)
    with pytest.raises(ValueError, match="census .*: children, geo_id$"):
        prepare_census(make_df(spark, "census_tracts", []).drop("geo_id", "children"))


def test_input_columns_are_cast_to_expected_types(spark):
    raw_df = make_df(
        spark, "taxi_trips", [make_trip(), make_trip(pickup_census_tract=6037101110)]
    )
    string_df = raw_df.select([F.col(name).cast("string") for name in REQUIRED_COLUMNS])
    malformed_df = string_df.withColumns({"fare": F.lit("free"), START: F.lit("noon")})
    assert_same_rows(
        prepare_trips(string_df.union(malformed_df)), prepare_trips(raw_df)
    )
    numeric_types = {
        "pickup_census_tract": "double",
        "fare": "decimal(8,2)",
        "tips": "decimal(8,2)",
    }
    recast_df = raw_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in numeric_types.items()}
    )
    assert_same_rows(prepare_trips(recast_df), prepare_trips(raw_df))
    assert {row.tract_id for row in prepare_trips(raw_df).collect()} == {
        TRACT,
        "06037101110",
    }


def test_year_limits_and_county_are_configurable(spark):
    overrides = {"pickup_census_tract": 6037101110, **in_month(5, 2019)}
    rows = [make_trip(**overrides), make_trip(trip_miles=5.0, **overrides), make_trip()]
    trips_df = make_df(spark, "taxi_trips", rows)
    census_df = make_df(
        spark, "census_tracts", [make_census_row("06037101110"), make_census_row()]
    )
    demand_df = build_demand_table(
        trips_df, census_df, TripRules(year=2019, max_miles=5), county="06037"
    )
    assert [row[:3] for row in demand_df.collect()] == [("06037101110", 5, 1)]
