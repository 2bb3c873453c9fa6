"""Compute the four views that aren't on the dashboard, using each saved state's range filters."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from curbcount.operators.joins import union_all
from curbcount.plans.dashboard.states import build_dashboard_marks, state_trend_lines
from curbcount.plans.dashboard.views import ALL_VIEWS, NO_CAR_MAP, SHEETS, View
from curbcount.plans.dashboard.workbook import write_view_tables
from curbcount.sources.workspace import stage

WORKSHEETS = tuple(view for view in ALL_VIEWS if view not in SHEETS)


def write_worksheets(
    demand: DataFrame, boundaries: DataFrame, states: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite each worksheet's table and ``trend_lines``. Selections are not applied."""
    marks = stage(build_dashboard_marks(demand, boundaries, states, None, WORKSHEETS))
    stats_builders = {
        "trend_lines": partial(state_trend_lines, marks, states, WORKSHEETS)
    }
    return write_view_tables(
        WORKSHEETS, marks, boundaries, stats_builders, output_dir, ["state_id"]
    )


def union_plotted_panes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the worksheets' plotted values, with one pane per trend line and one for the map."""

    def select_pane(view: View, name: str, **axes: str) -> DataFrame:
        axis_exprs = (f"{column} AS {axis}" for axis, column in axes.items())
        return tables[view.name].selectExpr(
            "state_id", f"'{name}' AS pane", *axis_exprs
        )

    trend_panes = [
        select_pane(
            view, trend.fit, tract=view.tract, x=trend.x, y=trend.y, trend=trend.column
        )
        for view in WORKSHEETS
        for trend in view.trends
    ]
    map_pane = select_pane(
        NO_CAR_MAP, NO_CAR_MAP.name, tract=NO_CAR_MAP.tract, y="avg_no_car_share"
    )
    return union_all([*trend_panes, map_pane])
