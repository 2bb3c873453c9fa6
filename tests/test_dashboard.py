"""Tests for view filtering by controls and selections, and for dashboard job output."""

import pytest
from pyspark.sql import functions as F
from curbcount.functions.numeric import bin_index, log_rate
from curbcount.plans.batch.demand import build_demand_table
from curbcount.plans.dashboard import queries, views
from curbcount.plans.dashboard.controls import Controls
from curbcount.plans.dashboard.extract import refresh_extract
from curbcount.plans.dashboard.marks import evaluate_view
from curbcount.plans.dashboard.states import summarise_by_selections
from curbcount.schemas import BOUNDARIES_SCHEMA, DEMAND_SCHEMA, PUBLISHED_DEMAND_SCHEMA
from curbcount.sources.catalog import CatalogTable
from curbcount.sources.workspace import checkpoint
from tests.rows import (
    OTHER_TRACT,
    TRACT,
    make_boundary,
    make_census_row,
    make_df,
    in_month,
    make_square,
    make_trip,
    values,
)
from tests.support import assert_matches_sql, assert_same_rows

# Maps each view to the name of its reference SQL query.
VIEW_SQL = {
    "income": "income_vs_log_demand",
    "no_car": "no_car_vs_log_demand",
    "transit": "transit_vs_log_demand",
    "household": "income_vs_household_demand",
    "walk": "walk_vs_demand",
    "car_share": "demand_by_car_share",
    "no_car_box": "no_car_box_points",
    "map": "demand_map",
    "no_car_map": "no_car_map",
}


@pytest.fixture(scope="module")
def demand(spark):
    trip_rows = [
        make_trip(),
        make_trip(**in_month(7)),
        make_trip(pickup_census_tract=int(OTHER_TRACT)),
    ]
    census_rows = [
        make_census_row(),
        make_census_row(OTHER_TRACT, no_cars=25.0, median_income=90000.0),
    ]
    raw_dfs = make_df(spark, "taxi_trips", trip_rows), make_df(
        spark, "census_tracts", census_rows
    )
    return checkpoint(build_demand_table(*raw_dfs))


@pytest.fixture(scope="module")
def boundaries(spark):
    return make_df(
        spark, "tract_boundaries", [make_boundary(TRACT, [make_square(2, 4)])]
    )


def test_log_rate_and_bin_index_at_boundary_values(spark):
    shares_df = values(spark, "x double", [(0.0,), (0.049,), (0.15,), (0.99,), (1.0,)])
    rows = shares_df.select(bin_index("x", 0.05), log_rate("x")).collect()
    assert [row[0] for row in rows] == [0, 0, 3, 19, 20]
    assert (rows[0][1], rows[3][1]) == (-2, 0)


def test_month_filters_apply_before_aggregation_and_range_filters_after(demand):
    def get_population_by_tract(controls):
        view_df = evaluate_view(views.INCOME, demand, controls=controls)
        return dict(view_df.select("tract_id", "sum_total_pop").collect())

    assert get_population_by_tract(Controls()) == {TRACT: 2000, OTHER_TRACT: 1000}
    assert get_population_by_tract(Controls(month_min=4)) == {TRACT: 1000}
    assert get_population_by_tract(Controls(income_min=90000)) == {OTHER_TRACT: 1000}
    between_tract_incomes = Controls(income_min=60000, income_max=70000)
    assert (
        evaluate_view(views.CAR_SHARE, demand, controls=between_tract_incomes)
        .first()
        .demand_rows
        == 3
    )


def test_range_filter_includes_boundary_value_despite_float_error_across_months(demand):
    monthly_df = demand.limit(1).withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(3)))
    )
    exact_range = Controls(no_car_min=0.1, no_car_max=0.1)
    assert (0.1 + 0.1 + 0.1) / 3 != 0.1
    assert evaluate_view(
        views.WALK, monthly_df.withColumn("no_car_share", F.lit(0.1)), None, exact_range
    ).count()


@pytest.mark.parametrize(
    "selections, rows",
    [
        ([], 3),
        ([("tract_id string", [])], None),
        ([("tract_id string", [(TRACT,), (TRACT,)])], 2),
        ([("no_car_bin int, geoid10 string", [(0, None), (0, TRACT)])], 1),
        ([("car_bin int", [(10,)]), ("geoid10 string", [(TRACT,)])], 2),
    ],
)
def test_view_combines_selection_filters(spark, demand, boundaries, selections, rows):
    selection_dfs = [values(spark, *selection) for selection in selections]
    bar = evaluate_view(
        views.CAR_SHARE, demand, boundaries, selections=selection_dfs
    ).first()
    assert (bar and bar.demand_rows) == rows


def test_bin_selection_matches_rows_with_share_above_one(spark, demand, boundaries):
    demand_df = demand.withColumn(
        "car_share", F.expr(f"if(tract_id = '{TRACT}', 1.1D, car_share)")
    )
    states_df = make_df(spark, "dashboard_states", [{"state_id": 1}])
    selections = [{"state_id": 1, "sheet": "car_share", "bin_index": 22}]
    summary_df = summarise_by_selections(
        demand_df, boundaries, states_df, make_df(spark, "view_selections", selections)
    )
    assert summary_df.select("tract_id", "demand_rows").collect() == [(TRACT, 2)]


def test_views_read_extract_of_published_table(spark, demand, boundaries, tmp_path):
    table = CatalogTable.in_folder(str(tmp_path), "demand")
    invalid_month_df = demand.withColumn("month", F.lit(13))
    null_month_df = demand.withColumn(
        "month", F.when(F.col("month") != 7, F.col("month"))
    )
    table.replace(null_month_df.union(invalid_month_df), PUBLISHED_DEMAND_SCHEMA)
    extract = refresh_extract(table.name, boundaries, str(tmp_path))
    assert (extract.demand.columns, extract.boundaries.columns) == (
        DEMAND_SCHEMA.names,
        BOUNDARIES_SCHEMA.names,
    )
    map_df = evaluate_view(views.DEMAND_MAP, extract.demand, extract.boundaries)
    assert_same_rows(map_df, evaluate_view(views.DEMAND_MAP, demand, boundaries))
    assert map_df.select("geoid10", "longitude", "latitude").collect() == [
        (TRACT, 2.5, 4.5)
    ]


def test_dashboard_sheets_trend_lines_and_box_plots_match_reference_sql(
    spark, awkward_data, tmp_path
):
    queries.refresh_dashboard(spark, awkward_data, str(tmp_path))

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "dashboard" / name))

    for sheet in views.SHEETS:
        default_state_df = (
            read_output(sheet.name).filter("state_id = 1").drop("state_id")
        )
        assert_matches_sql(default_state_df, awkward_data, VIEW_SQL[sheet.name])
    assert_matches_sql(
        read_output("trend_lines"), awkward_data, "dashboard_trend_lines"
    )
    assert_matches_sql(read_output("boxes"), awkward_data, "dashboard_boxes")
