"""Test point-in-polygon joins and adjacency against brute-force and hand-computed results."""

import math
import random

from pyspark.sql import functions as F

from curbcount.operators import adjacency, joins
from curbcount.operators.polygons import join_points_to_polygons
from curbcount.plans.spatial.pickups import locate
from curbcount.plans.spatial.queries import locate_pickups
from tests.rows import (
    NAN,
    OTHER_TRACT,
    TRACT,
    make_boundary,
    append_input_files,
    make_df,
    make_ring,
    make_square,
    make_trip,
    values,
)
from tests.support import assert_matches_sql, assert_same_rows


def test_locate_assigns_tract_and_status_with_holes_borders_and_overlaps(
    spark, spread_out
):
    boundaries = [
        make_boundary(
            TRACT, [make_square(0, 0, 4), make_square(1, 1)], [make_square(10, 10)]
        ),
        make_boundary(
            OTHER_TRACT, [make_square(4, 0, 4)[:0:-1]], [make_square(10, 10)]
        ),
        make_boundary("99", [make_square(100, 100, 1e7)]),
    ]
    cases = [
        ((0.5, 0.5), int(TRACT), (TRACT, "agrees")),
        ((1.5, 1.5), int(TRACT), (None, "outside")),
        ((4.0, 2.0), int(TRACT), (OTHER_TRACT, "differs")),
        ((0.0, 0.0), -1, (TRACT, "differs")),
        ((2.0, 4.0), None, (None, "outside")),
        ((10.5, 10.5), None, (TRACT, "recovered")),
        ((5e6, 200.0), None, ("99", "recovered")),
        ((NAN, 0.5), int(TRACT), (None, "no_point")),
        ((0.5, None), None, (None, "no_point")),
    ]
    trips = [
        make_trip(
            i,
            pickup_longitude=lon,
            pickup_latitude=lat,
            pickup_census_tract=reported_tract,
        )
        for i, ((lon, lat), reported_tract, _) in enumerate(cases)
    ]
    result_df = locate(
        make_df(spark, "taxi_trips", trips * 2),
        make_df(spark, "tract_boundaries", boundaries),
    )
    assert [row[2:] for row in result_df.orderBy("trip_id").collect()] == [
        case[2] for case in cases
    ]


def test_locate_pickups_in_irregular_polygons_without_broadcasts(
    spark, spread_out, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(2)

    def make_random_ring(lon: float, lat: float, num_vertices: int) -> list[dict]:
        polar_coords = [
            (rng.uniform(0.3, 1.5), math.tau * i / num_vertices)
            for i in range(num_vertices)
        ]
        return make_ring(
            *(
                (lon + r * math.cos(angle), lat + r * math.sin(angle))
                for r, angle in polar_coords
            )
        )

    boundaries = [
        make_boundary(str(i), [make_random_ring(i % 3 * 2, i // 3 * 2, 3 + i**3)])
        for i in range(9)
    ]
    trips = [
        make_trip(
            i, pickup_longitude=rng.uniform(-2, 6), pickup_latitude=rng.uniform(-2, 6)
        )
        for i in range(3000)
    ]
    data_dir = append_input_files(
        tmp_path, taxi_trips=trips, tract_boundaries=boundaries
    )
    assert_matches_sql(locate_pickups(spark, data_dir), data_dir, "locate_pickups")


def test_spatial_join_deduplicates_identical_polygons(spark):
    duplicates = [
        make_boundary(f"{i:04d}", [make_square(0, 0)]) for i in range(2000, 0, -1)
    ]
    points_df = values(spark, "lon double, lat double", [(0.5, 0.5)])
    boundaries_df = make_df(spark, "tract_boundaries", duplicates)
    assert join_points_to_polygons(
        points_df, "lon", "lat", boundaries_df, "geoid10"
    ).collect() == [(0.5, 0.5, "0001")]


def test_grid_neighbours_are_counted_once(spark):
    grid = [
        make_boundary(f"{x}{y}", [make_square(x, y)])
        for x in range(3)
        for y in range(3)
    ]
    boundaries_df = make_df(
        spark, "tract_boundaries", [*grid, make_boundary("apart", [make_square(9, 9)])]
    )
    counts_df = adjacency.sum_over_neighbours(
        boundaries_df.withColumn("one", F.lit(1)), "geoid10", ["one"]
    )
    assert [row.one for row in counts_df.orderBy("geoid10").collect()] == [
        3,
        5,
        3,
        5,
        8,
        5,
        3,
        5,
        3,
    ]


def test_vertex_shared_by_many_polygons_avoids_pairwise_join(spark):
    num_polygons = 20_000
    boundaries = [
        make_boundary(str(x), [make_square(x, 5)], [make_ring((0, 0))])
        for x in range(num_polygons)
    ]
    boundaries_df = make_df(spark, "tract_boundaries", boundaries).withColumn(
        "one", F.lit(1)
    )
    counts_df = adjacency.sum_over_neighbours(boundaries_df, "geoid10", ["one"])
    assert counts_df.groupBy("one").count().collect() == [
        (num_polygons - 1, num_polygons)
    ]


def test_pair_count_scales_linearly_with_duplicates_and_placeholder_vertex(
    spark, monkeypatch
):
    pair_counts = []
    original_further_neighbours = adjacency._further_neighbours

    def record_pair_count(vertices_df):
        pair_counts.append(original_further_neighbours(vertices_df).count())
        return original_further_neighbours(vertices_df)

    monkeypatch.setattr(adjacency, "_further_neighbours", record_pair_count)
    for grid_size in (8, 16):
        cells = [
            (x, y, copy)
            for x in range(1, grid_size)
            for y in range(1, grid_size)
            for copy in range(3)
        ]
        rings = {
            str(cell): make_square(*cell[:2]) + make_ring((0, 0)) * (sum(cell) % 7 > 0)
            for cell in cells
        }
        vertex_sets = {
            geoid: {tuple(vertex.values()) for vertex in ring}
            for geoid, ring in rings.items()
        }
        boundaries_df = make_df(
            spark,
            "tract_boundaries",
            [make_boundary(geoid, [ring]) for geoid, ring in rings.items()],
        )
        assert_same_rows(
            adjacency.sum_over_neighbours(
                boundaries_df.withColumn("one", F.lit(1)), "geoid10", ["one"]
            ),
            [
                (
                    geoid,
                    sum(bool(vertices & other) for other in vertex_sets.values()) - 1,
                )
                for geoid, vertices in vertex_sets.items()
            ],
        )
    assert 0 < pair_counts[1] < 6 * pair_counts[0]


def test_spatial_join_stays_selective_and_exact_with_outlier_vertices(spark, tmp_path):
    rng, boundaries = random.Random(3), []
    for i in range(400):
        ring = make_square(-8000 + i % 20, 4000 + i // 20)
        if i % 11 == 0:
            ring.insert(2, {"lon": 0.0, "lat": 0.0})
        boundaries.append(make_boundary(f"{i:03d}", [ring]))
    coordinates = [
        (rng.uniform(-8000, -7980), rng.uniform(4000, 4020)) for _ in range(1000)
    ]
    points_df = values(spark, "lon double, lat double", coordinates)
    boundaries_df = make_df(spark, "tract_boundaries", boundaries)
    assert join_points_to_polygons(
        points_df, "lon", "lat", boundaries_df, "geoid10"
    ).count() < 3 * len(coordinates)
    trips = [
        make_trip(trip_id, pickup_longitude=x, pickup_latitude=y)
        for trip_id, (x, y) in enumerate(coordinates)
    ]
    data_dir = append_input_files(
        tmp_path, taxi_trips=trips, tract_boundaries=boundaries
    )
    assert_matches_sql(locate_pickups(spark, data_dir), data_dir, "locate_pickups")
