"""Synthetic input tables for a small city, covering the edge cases of each column type.

All rows are made up for the tests, and the corrupt codes, figures and CSV lines are deliberate.
"""

import random
from datetime import datetime, timedelta

from tests.rows import (
    INF,
    NAN,
    make_boundary,
    make_census_row,
    make_csv_file_rows,
    make_csv_line,
    make_ring,
    make_square,
    make_trip,
)

GRID_SIZE = 7
TRACTS = [f"17031{100 * (index + 1):06d}" for index in range(GRID_SIZE * GRID_SIZE)]

_EDGE_CASE_DOUBLES = [None, NAN, INF, -INF, 0.0, -0.0, -1.0, 1e-9, 1e12]
_EDGE_CASE_CODES = [
    None,
    -1,
    0,
    6037101110,
    99_999_999_999,
    100_000_000_000,
    2**63 - 1,
    17031999900,
]
_EDGE_CASE_STARTS = [
    None,
    datetime(1970, 1, 1),
    datetime(1899, 12, 30),
    datetime(2016, 12, 31, 23, 59, 59, 999999),
    datetime(2017, 1, 1),
    datetime(2017, 3, 12, 2, 30),
    datetime(2017, 12, 31, 23, 59, 59, 999999),
    datetime(2018, 1, 1),
    datetime(9999, 12, 31, 23, 59),
]
_EDGE_CASE_TRIP_VALUES = {
    "taxi_id": [None, "", "CAB-1", "cab-1 "],
    "trip_start_timestamp": _EDGE_CASE_STARTS,
    "trip_seconds": [None, 0, -5, 1, 3600, 14399, 14400, 2**62],
    "trip_miles": [*_EDGE_CASE_DOUBLES, 25.0, 100.0],
    "pickup_census_tract": _EDGE_CASE_CODES,
    "dropoff_census_tract": _EDGE_CASE_CODES,
    "fare": _EDGE_CASE_DOUBLES,
    "tips": _EDGE_CASE_DOUBLES,
    "trip_total": [*_EDGE_CASE_DOUBLES, 125.0, 499.99, 500.0],
    "payment_type": [None, "", "  ", " CASH ", "Ünï", "\tCash", "Unknown"],
    "pickup_longitude": [*_EDGE_CASE_DOUBLES, 1.0, 1e300],
    "pickup_latitude": [*_EDGE_CASE_DOUBLES, 2.0, -1e300],
}
_TEXT_CODES = [
    *(
        "17031000100",
        " 17031000200\t",
        "+17031000300.",
        "4123000700.75",
        "-0",
        "0" * 120 + "7",
    ),
    *(
        "",
        "n/a",
        "-5",
        "1.7E10",
        "17,031",
        ".5",
        "1 2",
        "9" * 120,
        "１７０３１",
        "17031000100 ",
    ),
    *("17031000100\n", "14000US17031000100", "1.2.3", None),
]


def _make_random_trip(rng: random.Random, trip_id: int) -> dict:
    pickup_index = 0 if rng.random() < 1 / 3 else rng.randrange(len(TRACTS) - 3)
    dropoff_offset = rng.choice(
        [0, 1, -1, GRID_SIZE, -GRID_SIZE, rng.randrange(len(TRACTS))]
    )
    miles = round(rng.uniform(0.5, 9), 1)
    minutes = rng.randrange(8, 40)
    fare = round(3 + 2 * miles + 0.2 * minutes + rng.uniform(-0.5, 0.5), 2)
    tips = round(fare * 0.2, 2) if rng.random() < 0.2 + miles / 20 else 0.0
    row = make_trip(
        trip_id,
        taxi_id=f"cab-{rng.randrange(60)}",
        trip_start_timestamp=datetime(2016, 12, 20)
        + timedelta(minutes=15 * rng.randrange(37000)),
        trip_seconds=60 * minutes,
        trip_miles=miles,
        pickup_census_tract=int(TRACTS[pickup_index]),
        dropoff_census_tract=int(TRACTS[(pickup_index + dropoff_offset) % len(TRACTS)]),
        fare=fare,
        tips=tips,
        trip_total=fare + tips,
        payment_type="Credit Card" if tips else "Cash",
        pickup_longitude=pickup_index % GRID_SIZE + rng.randrange(9) / 8,
        pickup_latitude=pickup_index // GRID_SIZE + rng.randrange(9) / 8,
    )
    while rng.random() < 0.3:
        column = rng.choice(list(_EDGE_CASE_TRIP_VALUES))
        row[column] = rng.choice(_EDGE_CASE_TRIP_VALUES[column])
    return row


def _make_census_rows(rng: random.Random) -> list[dict]:
    def make_random_row(geo_id: str | None, **overrides) -> dict:
        row = {
            k: v * rng.uniform(0.75, 1.25)
            for k, v in make_census_row().items()
            if k != "geo_id"
        }
        return {"geo_id": geo_id} | row | overrides

    edge_cases = [
        {},
        {
            "total_pop": 0.5,
            "children": 0.0,
            "in_school": 0.25,
            "bachelors_degree_2": 0.5,
        },
        {"households": 0.9, "no_cars": 0.3},
        {"commuters_16_over": INF},
        {"commuters_16_over": 700.0, "commuters_by_public_transportation": 500.0},
        {"commuters_16_over": 400.0, "commuters_by_car_truck_van": 60.0},
        {"commuters_16_over": 400.0, "commuters_by_car_truck_van": 400.0},
        {"households": 1000.0, "no_cars": 384.0},
        {"walked_to_work": -0.0},
        {"walked_to_work": 0.0},
        *(
            {"median_income": v}
            for v in (None, NAN, INF, -666666666.0, 10980.0, 160833.0)
        ),
        *({"income_per_capita": v} for v in (None, NAN, 0.0)),
        {"households": NAN, "total_pop": None},
        {"no_cars": 1e6, "children": NAN},
    ]
    rows = [
        make_random_row(rng.choice(["", "14000US"]) + tract, **overrides)
        for tract, overrides in zip(TRACTS, edge_cases + [{}] * len(TRACTS))
    ]
    rows += [
        rows[0],
        rows[4],
        rows[4],
        rows[11],
        make_random_row(TRACTS[25]),
        make_random_row(TRACTS[10]),
    ]
    bad_geo_ids = [
        None,
        "",
        "unassigned",
        TRACTS[1] + " ",
        TRACTS[2] + "\n",
        "170310001",
        "06037101110",
    ]
    return rows + [
        make_random_row(geo_id)
        for geo_id in [*bad_geo_ids, "9" + TRACTS[30], "1703100０100"]
    ]


def _make_boundaries() -> list[dict]:
    rows = [
        make_boundary(
            tract,
            [make_square(index % GRID_SIZE, index // GRID_SIZE)],
            commarea=str(index // 12),
        )
        for index, tract in enumerate(TRACTS)
    ]
    rows[0]["geometry"][0].append(make_square(0.25, 0.25, 0.5))
    rows[1]["geometry"][0][0][2:2] = [
        None,
        *make_ring((NAN, 0.5), (1.5, INF), (None, 0.5)),
    ]
    rows[4]["geometry"] = [
        [make_ring((4, 0), (4, 1), (5, 1))],
        [make_square(-40, -40, 0.001)],
    ]
    rows[5]["geometry"] += [None, [None, []]]
    rows[6]["geometry"], rows[7]["geometry"], rows[8]["geometry"] = None, [], [[[]]]
    rows[9]["commarea"], rows[14]["commarea"] = None, "1 "
    rows[-1]["geometry"].append([make_ring((3, 3), (9e5, 3), (3, 9e5))])
    for row in rows[20:40]:
        row["geometry"].append([make_ring((0.0, -0.0))])
    for row in rows[32:46]:
        row["geometry"].append([make_ring((-9.0, -9.0))])
    return [row for index, row in enumerate(rows) if index not in (15, 24, 27)]


def _make_csv_lines() -> list[dict]:
    valid_lines = [
        make_csv_line(),
        make_csv_line(
            tract_id=' " a,""b"" " ', month=' "+02" ', trip_count="0" * 50 + "9" * 38
        ),
        make_csv_line(
            tract_id="NULL", month="13", avg_tip_rate='""', median_income="null"
        ),
        make_csv_line(
            month="", car_share="NaN", walk_share="-Infinity", no_car_share=".5e-3"
        ),
        make_csv_line(
            tract_id="00000000001", month="-99", total_revenue="5.", households='"NULL"'
        ),
        make_csv_line(tract_id="éééééééééé😀", month="0"),
        "",
        "   ",
    ]
    invalid_lines = [
        make_csv_line() + ",1",
        make_csv_line()[:-2],
        "\t",
        ",".join(["1"] * 5000),
        make_csv_line(month='"1'),
        make_csv_line(month='1"'),
        make_csv_line(month='"1"1'),
        make_csv_line(month='" 1"'),
        make_csv_line(month="100", car_share="x"),
        make_csv_line(month="1.0"),
        make_csv_line(month="１"),
        make_csv_line(tract_id="170310101000"),
        make_csv_line(trip_count="9" * 39),
        make_csv_line(total_pop="1e-999999999"),
        *(
            make_csv_line(car_share=text)
            for text in ("nan", "inf", "1d", "0x1p3", "1e", ".", '"1,5"')
        ),
        make_csv_line(bachelors_rate="1\r"),
    ]
    lines = (
        make_csv_file_rows("b", *valid_lines)
        + make_csv_file_rows("B")
        + make_csv_file_rows("c", make_csv_line(month="01", car_share=""))
    )
    lines += make_csv_file_rows(
        "a", make_csv_line(month="2"), make_csv_line(month="2", trip_count="7")
    )
    for index, line in enumerate(invalid_lines):
        lines += make_csv_file_rows(
            f"bad-{index}", make_csv_line(), line, "", invalid_lines[index - 1]
        )
    return lines


def _make_selections() -> list[dict]:
    selections = [
        *((2, "income", tract, 3) for tract in TRACTS[::2]),
        *((2, "walk", tract, None) for tract in TRACTS[:30] * 2),
        *((3, "map", tract, None) for tract in [*TRACTS[10:30], None]),
        *(
            (4, "car_share", "ignored", index)
            for index in (3, 8, 9, 10, 20, -1, 2**31 - 1, None)
        ),
        *(
            (5, "no_car_box", tract, index)
            for tract in [*TRACTS[:20], None]
            for index in (2, 3)
        ),
        *((5, "car_share", None, index) for index in range(10)),
        (6, "transit", TRACTS[0], None),
        (6, "Income", TRACTS[0], None),
        (7, "walk", None, None),
        (99, "walk", TRACTS[0], None),
    ]
    return [
        dict(zip(("state_id", "sheet", "tract", "bin_index"), selection))
        for selection in selections
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    trips = [_make_random_trip(rng, trip_id) for trip_id in range(4000)]
    trips += [row | {"trip_id": 5000 + i} for i, row in enumerate(trips[:40])]
    trips += trips[20:100] + [make_trip(6000, pickup_census_tract=int(TRACTS[3]))] * 200
    rng.shuffle(trips)
    publish_dates = [None, datetime(2018, 3, 1), datetime(2018, 4, 1)]
    corrections = [
        _make_random_trip(rng, rng.choice([6000, *range(150), *range(7000, 7060)]))
        | {"correction_id": correction_id, "published_at": rng.choice(publish_dates)}
        for correction_id in rng.sample(range(-200, 200), 400)
    ]
    states = [
        {},
        {"month_min": 3, "month_max": 9},
        {"income_min": NAN, "income_max": 55000.0, "no_car_max": NAN},
        {
            "month_min": -(2**31),
            "month_max": 2**31 - 1,
            "income_min": -INF,
            "income_max": INF,
        },
        {"no_car_min": 0.3, "no_car_max": 0.5},
        {"month_min": 12},
        {},
        {"month_min": 9, "month_max": 4},
    ]
    return {
        "taxi_trips": trips,
        "trip_corrections": corrections + corrections[:30],
        "text_trips": [
            make_trip(pickup_census_tract=pickup, dropoff_census_tract=dropoff)
            for pickup in _TEXT_CODES
            for dropoff in ("", "junk", None)
        ],
        "census_tracts": _make_census_rows(rng),
        "tract_boundaries": _make_boundaries(),
        "handoff_lines": _make_csv_lines(),
        "dashboard_states": [
            {"state_id": i, **state} for i, state in enumerate(states, start=1)
        ],
        "view_selections": _make_selections(),
    }
