"""Test queries against hand-calculated results for a synthetic city of three tracts in a row.

Each tract has 1,000 residents in 250 households. In March, A has 4 trips, B has 2 and C has 1. In
April, A has 2 more. Every trip ends in B, lasts 10 minutes, covers 2 miles and costs 12 dollars.
"""

from datetime import date, datetime
from decimal import Decimal
from math import log10, sqrt
from statistics import correlation

import pytest

from curbcount.registry import all_queries
from tests.rows import (
    NAN,
    make_boundary,
    make_census_row,
    make_correction,
    make_csv_file_rows,
    make_csv_line,
    append_input_files,
    make_square,
)
from tests.rows import in_month as month
from tests.rows import make_trip as any_trip
from tests.support import assert_same_rows

A = "17031010100"
B = "17031010200"
C = "17031010300"

# The mean over each tract's months of log10(trips per household + 0.01), and the same per capita.
LOG_DEMAND_PER_HOUSEHOLD = {
    A: (log10(0.026) + log10(0.018)) / 2,
    B: log10(0.018),
    C: log10(0.014),
}
LOG_DEMAND_PER_CAPITA = {
    A: (log10(0.014) + log10(0.012)) / 2,
    B: log10(0.012),
    C: log10(0.011),
}


def trip(trip_id, tract=A, **overrides):
    return any_trip(trip_id, pickup_census_tract=int(tract), **overrides)


def line(**overrides):
    return make_csv_line(**{"month": "3"} | overrides)


@pytest.fixture(scope="module")
def city(tmp_path_factory):
    def make_scaled_census_row(tract, scale):
        return make_census_row(
            tract,
            median_income=20_000.0 * scale,
            no_cars=25.0 * scale,
            commuters_by_public_transportation=40.0 * scale,
            walked_to_work=20.0 * scale,
        )

    def make_selection(state_id, sheet, tract=None, bin_index=None):
        return {
            "state_id": state_id,
            "sheet": sheet,
            "tract": tract,
            "bin_index": bin_index,
        }

    trips = [trip(1), trip(1), trip(2), trip(3, payment_type=" CARD", tips=5.0)]
    trips += [
        trip(4, B),
        trip(5, B),
        trip(6, C),
        trip(7, **month(4)),
        trip(8, **month(4)),
    ]
    return append_input_files(
        tmp_path_factory.mktemp("city"),
        taxi_trips=[*trips, trip(9, fare=-1.0), trip(10, **month(3, 2016))],
        trip_corrections=[
            make_correction(1, 1, **month(5)),
            make_correction(2, 1, day=2, tips=NAN, trip_total=20.0, **month(4)),
            make_correction(3, 2, **month(1, 2018)),
            make_correction(4, 11),
        ],
        census_tracts=[
            make_scaled_census_row(A, 1),
            make_scaled_census_row(B, 2),
            make_scaled_census_row(C, 3),
        ],
        tract_boundaries=[
            make_boundary(tract, [make_square(x, 0)])
            for x, tract in enumerate([A, B, C])
        ],
        dashboard_states=[
            {"state_id": 1},
            {"state_id": 2, "month_min": 4},
            {"state_id": 3, "income_min": 30_000.0},
            {"state_id": 4},
        ],
        view_selections=[make_selection(4, "income", A), make_selection(4, "income", B)]
        + [
            make_selection(4, "map", B),
            make_selection(4, "map", C),
            make_selection(4, "car_share", None, 10),
        ],
        handoff_lines=make_csv_file_rows(
            "a", line(), line(), line(month="4"), line(tract_id=B)
        )
        + make_csv_file_rows(
            "b", line(tract_id=B, month="13", car_share="2", total_pop="0")
        ),
    )


MEAN_LOG_DEMAND = {
    "household": sum(LOG_DEMAND_PER_HOUSEHOLD.values()) / 3,
    "capita": sum(LOG_DEMAND_PER_CAPITA.values()) / 3,
}

# Query name -> (filter condition, columns to select, expected rows).
CASES = {
    "tract_summary_by_controls": (
        "state_id IN (2, 3)",
        "state_id tract_id demand_rows trips avg_trips_per_capita",
        [(2, A, 1, 2, 0.002), (3, B, 1, 2, 0.002), (3, C, 1, 1, 0.001)],
    ),
    "select_demand_by_marks": ("state_id = 4", "*", [(4, B, 1, 2, 0.002)]),
    "refresh_dashboard": (
        "state_id = 4",
        "sheet tract bin_index y",
        [
            *(
                ("income", tract, None, LOG_DEMAND_PER_CAPITA[tract])
                for tract in (B, C)
            ),
            *(
                ("map", tract, None, LOG_DEMAND_PER_HOUSEHOLD[tract])
                for tract in (A, B)
            ),
            ("walk", B, None, 0.002),
            ("car_share", None, 10, 0.002),
            ("no_car_box", B, 1, 0.008),
        ],
    ),
    "dashboard_trend_lines": (
        "fit = 'walk_capita'",
        "state_id points slope intercept",
        [
            (1, 3, -0.02, 0.004),
            (2, 1, None, None),
            (3, 2, -0.02, 0.004),
            (4, 1, None, None),
        ],
    ),
    "dashboard_boxes": (
        "bin_index = 0",
        "state_id points median outliers",
        [(1, 1, 0.012, 0), (2, 1, 0.008, 0)],
    ),
    "refresh_worksheets": (
        "state_id IN (2, 3) AND pane IN ('income_household', 'no_car_map')",
        "*",
        [
            (2, "income_household", A, 20_000.0, 0.008, None),
            (3, "income_household", B, 40_000.0, 0.008, 0.008),
            (3, "income_household", C, 60_000.0, 0.004, 0.004),
            (2, "no_car_map", A, None, 0.1, None),
            (3, "no_car_map", B, None, 0.2, None),
            (3, "no_car_map", C, None, 0.3, None),
        ],
    ),
    "no_car_vs_log_demand": (
        f"geoid10 = '{B}'",
        "*",
        [(B, 0.2, LOG_DEMAND_PER_HOUSEHOLD[B], 40_000.0, MEAN_LOG_DEMAND["household"])],
    ),
    "transit_vs_log_demand": (
        f"geoid10 = '{B}'",
        "*",
        [
            (
                B,
                0.2,
                LOG_DEMAND_PER_CAPITA[B],
                40_000.0,
                1000.0,
                MEAN_LOG_DEMAND["capita"],
            )
        ],
    ),
    "income_vs_household_demand": (
        f"tract_id = '{B}'",
        "*",
        [
            (
                B,
                40_000.0,
                LOG_DEMAND_PER_HOUSEHOLD[B],
                0.008,
                1000.0,
                MEAN_LOG_DEMAND["household"],
                0.008,
            )
        ],
    ),
    "no_car_box_points": (
        "bin_index < 2",
        "*",
        [(0, A, 0.012, False), (1, B, 0.008, False)],
    ),
    "no_car_map": (
        f"geoid10 = '{C}'",
        "avg_no_car_share longitude latitude",
        [(0.3, 2.5, 0.5)],
    ),
    "view_trend_lines": (
        "fit = 'walk_capita'",
        "*",
        [("walk_capita", 3, -0.02, 0.004, 1.0)],
    ),
    "monthly_trend_lines": (
        "fit = 'walk_capita' AND month BETWEEN 3 AND 5",
        "month points slope r_squared",
        [(3, 3, -0.03, 27 / 28), (4, 1, None, None), (5, 0, None, None)],
    ),
    "refresh_views": (
        "row_count != 3",
        "table_name row_count",
        [("car_share", 1), ("trend_lines", 6)],
    ),
    "annual_tract_demand": (
        "true",
        "tract_id trip_count active_months trips_per_household total_revenue",
        [(A, 6, 2, 0.024, 72.0), (B, 2, 1, 0.008, 24.0), (C, 1, 1, 0.004, 12.0)],
    ),
    "dense_monthly_demand": (
        f"tract_id = '{A}' AND month IN (3, 4)",
        "*",
        [(A, 3, 4, 4, None, 4 / 3, 4, 8.0), (A, 4, 2, -2, -0.5, 2.0, 6, 4.0)],
    ),
    "top_tracts_by_month": (
        "place != 2",
        "month place tract_id trip_share previous_place",
        [(3, 1, A, 4 / 7, None), (3, 3, C, 1 / 7, None), (4, 1, A, 1.0, 1)],
    ),
    "demand_concentration": (
        "true",
        "*",
        [(3, 7, 3, 1, 4 / 7, 2 / 7), (4, 2, 1, 1, 1.0, 2 / 3)],
    ),
    "weekly_demand_profile": (
        f"tract_id = '{A}'",
        "*",
        [
            (A, 3, 12, 4, 48.0, 12.0, 2 / 3, True),
            (A, 6, 12, 2, 24.0, 12.0, 1 / 3, False),
        ],
    ),
    "tip_rate_by_payment_type": (
        f"tract_id = '{A}'",
        "*",
        [(A, "cash", 5, 5, 5, 5 / 6, 0.2, 0.2), (A, "card", 1, 1, 1, 1 / 6, 0.5, 0.5)],
    ),
    "trip_rule_funnel": (
        "rows_dropped > 0",
        "*",
        [(2, "year", 11, 1, 10, 1, 1), (4, "money", 10, 1, 9, 1, 1)],
    ),
    "demand_without_repeats": ("trip_count > 2", "*", [(A, 3, 4, 3, 1, 48.0, 12.0)]),
    "tract_coverage": (
        f"tract_id = '{A}'",
        "*",
        [(A, 6, 2, 1, True, True, "mappable")],
    ),
    "reconcile_demand_totals": ("month = 3", "*", [(3, 8, 1, 0, 0, 7, 7, 84.0, 84.0)]),
    "outlier_limit_sensitivity": (
        "limit_percent = 25",
        "*",
        [(25, 3, 7, 3, 84.0, 2.0, 10.0), (25, 4, 2, 1, 24.0, 2.0, 10.0)],
    ),
    "tract_flows": (f"origin = '{A}'", "*", [(A, B, 6, 72.0, 2.0, 10.0, 1.0)]),
    "tract_net_flow": (
        f"tract_id = '{B}'",
        "*",
        [(B, 3, 2, 7, 2, 5, 5 / 9, 0.007), (B, 4, 0, 2, 0, 2, 1.0, 0.002)],
    ),
    "stream_demand_adjustments": (
        "true",
        "*",
        [(A, 3, 3, 1, -2, 36.0, 12.0), (A, 4, 0, 1, 1, 0.0, 20.0)],
    ),
    "replace_staged_trips": (
        "trip_id IN (1, 2, 3, 10, 11)",
        "*",
        [
            (1, "changed", 2, 1, ["tips", "trip_start_timestamp", "trip_total"]),
            (2, "removed", 1, 0, []),
            (3, "same", 1, 1, []),
            (11, "added", 0, 1, []),
        ],
    ),
    "audit_published_demand": (
        "true",
        "*",
        [
            *(("a", line_number, A, Decimal(3), ["unique"]) for line_number in (2, 3)),
            ("a", 5, B, Decimal(3), ["census"]),
            ("b", 2, B, Decimal(13), ["census", "counts", "key", "rates", "shares"]),
        ],
    ),
    "spatial_autocorrelation": (
        "measure IN ('no_car_share', 'car_share', 'residual')",
        "*",
        [("no_car_share", 3, 0.0), ("car_share", 3, None), ("residual", 0, None)],
    ),
    "area_demand_rollup": (
        "month IS NULL OR month IN (4, 5)",
        "*",
        [
            ("area_month", "1", 4, 3, 3000.0, 2, 24.0, 2 / 3000),
            ("area_month", "1", 5, 3, 3000.0, 0, 0.0, 0.0),
            ("month", None, 4, 3, 3000.0, 2, 24.0, 2 / 3000),
            ("month", None, 5, 3, 3000.0, 0, 0.0, 0.0),
            ("area", "1", None, 3, 3000.0, 9, 108.0, 0.003),
            ("total", None, None, 3, 3000.0, 9, 108.0, 0.003),
        ],
    ),
    "demand_by_income_quintile": (
        "true",
        "quintile tracts min_income trips trips_per_capita population_share trip_share",
        [
            (1, 1, 20_000.0, 6, 0.006, 1 / 3, 6 / 9),
            (2, 1, 40_000.0, 2, 0.002, 1 / 3, 2 / 9),
            (4, 1, 60_000.0, 1, 0.001, 1 / 3, 1 / 9),
        ],
    ),
    "census_demand_correlations": (
        "trait IN ('median_income', 'car_share')",
        "*",
        [
            (
                "median_income",
                3,
                correlation([2, 4, 6], [log10(16), log10(12), log10(11)]),
                -1.0,
            ),
            ("car_share", 3, None, None),
        ],
    ),
    "profile_raw_trips": (
        "column_name = 'fare'",
        "start_month row_count null_count negative_count min_value max_value mean_value",
        [
            (date(2016, 3, 1), 1, 0, 0, 10.0, 10.0, 10.0),
            (date(2017, 3, 1), 8, 0, 1, -1.0, 10.0, 69 / 8),
            (date(2017, 4, 1), 2, 0, 0, 10.0, 10.0, 10.0),
        ],
    ),
    "trip_measure_histograms": (
        "true",
        "*",
        [
            ("trip_seconds", 2, 600.0, 9, 9),
            ("trip_miles", 4, 2.0, 9, 9),
            ("trip_total", 2, 10.0, 9, 9),
            ("speed_mph", 2, 10.0, 9, 9),
        ],
    ),
    "community_area_map": (
        "size(geometry) = 3",
        "commarea tracts demand_rows trips avg_log_trips_per_household longitude latitude",
        [
            (
                "1",
                3,
                4,
                9,
                (
                    2 * LOG_DEMAND_PER_HOUSEHOLD[A]
                    + LOG_DEMAND_PER_HOUSEHOLD[B]
                    + LOG_DEMAND_PER_HOUSEHOLD[C]
                )
                / 4,
                1.5,
                0.5,
            )
        ],
    ),
    "tract_segment_features": (
        "true",
        "tract_id z_transit z_miles z_night",
        [(A, -sqrt(1.5), 0.0, 0.0), (B, 0.0, 0.0, 0.0), (C, sqrt(1.5), 0.0, 0.0)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_rows(spark, city, name):
    condition, columns, expected = CASES[name]
    result_df = all_queries()[name](spark, city)
    assert_same_rows(result_df.filter(condition).select(columns.split()), expected)


def test_shifts_span_midnight_merge_overlaps_and_split_on_gaps_over_four_hours(
    spark, tmp_path
):
    def make_timestamp(day, *time_parts):
        return datetime(2017, 3, day, *time_parts)

    def make_timed_trip(trip_id, start, seconds=600, **overrides):
        return trip(
            trip_id, trip_start_timestamp=start, trip_seconds=seconds, **overrides
        )

    trips = [
        *[make_timed_trip(1, make_timestamp(1, 23, 30), 3600)] * 2,
        make_timed_trip(2, make_timestamp(2, 0, 5)),
        make_timed_trip(3, make_timestamp(2, 0, 25)),
    ]
    trips += [
        make_timed_trip(4, make_timestamp(2, 4, 35), tract=B),
        make_timed_trip(5, make_timestamp(2, 8, 45, 1)),
    ]
    data_dir = append_input_files(
        tmp_path,
        taxi_trips=[*trips, make_timed_trip(6, make_timestamp(2, 6), taxi_id=None)],
    )
    assert_same_rows(
        all_queries()["taxi_shifts"](spark, data_dir),
        [
            (
                "cab",
                make_timestamp(1, 23, 30),
                make_timestamp(2, 4, 45),
                4,
                2,
                48.0,
                4500.0,
                4500 / 18_900,
            ),
            (
                "cab",
                make_timestamp(2, 8, 45, 1),
                make_timestamp(2, 8, 55, 1),
                1,
                1,
                12.0,
                600.0,
                1.0,
            ),
        ],
    )


def test_morans_i_of_four_tracts_in_a_row(spark, tmp_path):
    walkers_by_tract = {
        f"1703101010{n}": walkers for n, walkers in enumerate([10.0, 20.0, 30.0, 40.0])
    }
    data_dir = append_input_files(
        tmp_path,
        taxi_trips=[],
        census_tracts=[
            make_census_row(tract, walked_to_work=walkers)
            for tract, walkers in walkers_by_tract.items()
        ],
        tract_boundaries=[
            make_boundary(tract, [make_square(x, 0)])
            for x, tract in enumerate(walkers_by_tract)
        ],
    )
    morans_i_df = all_queries()["spatial_autocorrelation"](spark, data_dir)
    assert_same_rows(
        morans_i_df.filter("measure = 'walk_share'"), [("walk_share", 4, 0.4)]
    )


def test_reports_trips_overcounted_by_duplicate_census_keys(spark, tmp_path):
    prefixed_key_row = make_census_row(f"14000US{A}", total_pop=1200.0)
    data_dir = append_input_files(
        tmp_path,
        taxi_trips=[trip(1), trip(2), trip(3, **month(4)), trip(4, B)],
        census_tracts=[
            make_census_row(A),
            make_census_row(A),
            prefixed_key_row,
            make_census_row(B),
        ],
    )
    conflicts_df = all_queries()["census_key_conflicts"](spark, data_dir)
    assert_same_rows(conflicts_df, [(A, 3, 2, 1000, 1200, 4, 6)])


def test_groups_top_quartile_tracts_into_contiguous_zones(spark, tmp_path):
    tracts = [f"170310101{n:02d}" for n in range(12)]
    first = tracts[0]
    second = tracts[1]
    isolated = tracts[5]
    pickups = [first] * 3 + [second, isolated] * 2 + [tracts[2]]
    data_dir = append_input_files(
        tmp_path,
        taxi_trips=[trip(trip_id, tract) for trip_id, tract in enumerate(pickups)],
        census_tracts=[make_census_row(tract) for tract in tracts],
        tract_boundaries=[
            make_boundary(tract, [make_square(x, 0)]) for x, tract in enumerate(tracts)
        ],
    )
    assert_same_rows(
        all_queries()["high_demand_zones"](spark, data_dir),
        [
            (first, first, 2, 5, 0.0025),
            (second, first, 2, 5, 0.0025),
            (isolated, isolated, 1, 2, 0.002),
        ],
    )


def test_allocates_origin_trips_in_proportion_to_destination_targets(spark, tmp_path):
    trips = [trip(1), trip(2, dropoff_census_tract=int(C))]
    trips += [any_trip(3, pickup_census_tract=None)] * 2 + [
        trip(4, dropoff_census_tract=None)
    ] * 6
    flows_df = all_queries()["balance_trip_flows"](
        spark, append_input_files(tmp_path, taxi_trips=trips)
    )
    assert_same_rows(flows_df, [(A, B, 1, 6.0), (A, C, 1, 2.0)])
