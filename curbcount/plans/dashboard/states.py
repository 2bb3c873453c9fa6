"""Compute the dashboard for all saved states at once.

A state consists of the control settings and the marks selected on each sheet. States and selections
remain DataFrames throughout. Demand rows are pre-aggregated once per month range into cells, the
finest grain that any sheet needs, so only cells are replicated across states and sheets.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.logic import all_of, is_false_or_null
from curbcount.functions.periods import MONTHS
from curbcount.operators.joins import flag_matching_rows, join_null_safe, union_all
from curbcount.operators.trends import fit_linear_trend
from curbcount.plans.dashboard import views
from curbcount.plans.dashboard.controls import (
    RANGE_FILTER_MEASURES,
    Controls,
    fill_default_bounds,
    filter_by_measure_ranges,
    filter_by_month_range,
)
from curbcount.plans.dashboard.marks import (
    get_required_measures,
    aggregate_marks,
    prepare_view_rows,
)
from curbcount.plans.dashboard.measures import (
    build_mergeable_aggregates,
    merged_measure,
)
from curbcount.plans.dashboard.trend_lines import get_trend_names, trend_points
from curbcount.plans.dashboard.views import SHEETS, TREND_SHEETS, View
from curbcount.plans.dashboard.workbook import write_view_tables
from curbcount.sources.workspace import stage

_STATE_KEY = ["state_id"]
_PERIOD_COLUMNS = ["month_min", "month_max"]
_CELL_KEY = ["tract_id", "geoid10", views.CAR_BINS.name, views.NO_CAR_BINS.name]

# The measures that each sheet plots on its x and y axes.
AXES = {
    views.INCOME: ("avg_median_income", "avg_log_trips_per_capita"),
    views.WALK: ("avg_walk_share", "avg_trips_per_capita"),
    views.CAR_SHARE: (None, "avg_trips_per_capita"),
    views.NO_CAR_BOX: (None, "avg_trips_per_household"),
    views.DEMAND_MAP: (None, "avg_log_trips_per_household"),
}


def _get_bound_columns() -> dict[str, Column]:
    return {name: F.col(name) for name in Controls().bounds}


def _join_month_ranges(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each row to every month range that contains it."""
    months = ranges.withColumn("month", F.explode(F.lit([*MONTHS, None])))
    return join_null_safe(
        df, filter_by_month_range(months, _get_bound_columns()), ["month"]
    )


def _aggregate_by_state(
    df: DataFrame, states: DataFrame, grain: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate each state's month range to ``grain``. Default bounds must already be filled in."""
    period_rows = _join_month_ranges(df, states.select(_PERIOD_COLUMNS).distinct())
    aggregated = period_rows.groupBy(*_PERIOD_COLUMNS, *grain).agg(
        *build_mergeable_aggregates(measures)
    )
    return aggregated.join(states, _PERIOD_COLUMNS)


def _get_sheet_selections(view: View, selections: DataFrame) -> DataFrame:
    """Return a sheet's selected marks, with key columns renamed to match the cell key."""
    selected = selections.filter(F.col("sheet") == view.name)
    if isinstance(
        view, views.TractMap
    ):  # A null tract has no boundary and is never drawn.
        selected = selected.filter(F.isnotnull("tract"))
    key_exprs = [f"tract AS {view.tract}"] if view.tract else []
    key_exprs += [f"bin_index AS {view.bins.name}"] if view.bins else []
    return selected.selectExpr(*_STATE_KEY, *key_exprs)


def _with_selection_flags(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Add ``passes_<sheet>``: whether the cell passes the state's selection filter on that sheet."""
    has_selection_exprs = (
        F.expr(f"any(sheet = '{view.name}') AS selects_{view.name}") for view in SHEETS
    )
    cells = cells.join(
        selections.groupBy(_STATE_KEY).agg(*has_selection_exprs), _STATE_KEY, "left"
    )
    flags = {}
    for view in SHEETS:
        flag = f"passes_{view.name}"
        cells = flag_matching_rows(cells, _get_sheet_selections(view, selections), flag)
        flags[flag] = F.col(flag) | is_false_or_null(f"selects_{view.name}")
    return cells.withColumns(flags)


def _passes_other_selections(view: View | None) -> Column:
    return all_of(
        F.col(f"passes_{other.name}") for other in SHEETS if other is not view
    )


def summarise_by_controls(demand: DataFrame, states: DataFrame) -> DataFrame:
    """Aggregate demand per state and tract, applying range filters and ignoring selections."""
    measures = [
        "demand_rows",
        "trips",
        "avg_trips_per_capita",
        "avg_trips_per_household",
    ]
    measures += RANGE_FILTER_MEASURES.values()
    tracts = _aggregate_by_state(
        prepare_view_rows(demand), fill_default_bounds(states), ["tract_id"], measures
    )
    return filter_by_measure_ranges(tracts, _get_bound_columns()).select(
        *_STATE_KEY, "tract_id", *measures
    )


def summarise_by_selections(
    demand: DataFrame, boundaries: DataFrame, states: DataFrame, selections: DataFrame
) -> DataFrame:
    """Aggregate demand per state and tract, applying all selections and ignoring range filters."""
    measures = ["demand_rows", "trips", "avg_trips_per_capita"]
    rows = _join_month_ranges(
        prepare_view_rows(demand, boundaries),
        fill_default_bounds(states.select(_STATE_KEY)),
    )
    cells = rows.groupBy(*_STATE_KEY, *_CELL_KEY).agg(
        *build_mergeable_aggregates(measures)
    )
    selected_cells = _with_selection_flags(cells, selections).filter(
        _passes_other_selections(None)
    )
    return selected_cells.groupBy(*_STATE_KEY, "tract_id").agg(
        *map(merged_measure, measures)
    )


def build_dashboard_marks(
    demand: DataFrame,
    boundaries: DataFrame,
    states: DataFrame,
    selections: DataFrame | None,
    sheets: Sequence[View] = SHEETS,
) -> DataFrame:
    """Build each sheet's marks for every state. A sheet isn't filtered by its own selection."""
    states = fill_default_bounds(states)
    cells = _aggregate_by_state(
        prepare_view_rows(demand, boundaries),
        states,
        _CELL_KEY,
        get_required_measures(sheets),
    )
    if selections is None:
        marks = aggregate_marks(cells, sheets, _STATE_KEY, aggregate=merged_measure)
    else:
        cells = _with_selection_flags(cells, selections)
        marks = aggregate_marks(
            cells, sheets, _STATE_KEY, _passes_other_selections, merged_measure
        )
    return filter_by_measure_ranges(
        marks.join(states, _STATE_KEY), _get_bound_columns()
    ).select(marks.columns)


def state_trend_lines(
    marks: DataFrame, states: DataFrame, sheets: Sequence[View] = TREND_SHEETS
) -> DataFrame:
    """Fit the sheets' trend lines per state, returning a row even for lines with no marks."""
    placeholder_rows = states.select(
        *_STATE_KEY, F.explode(F.lit(get_trend_names(sheets))).alias("fit")
    )
    points = union_all([trend_points(marks, sheets, _STATE_KEY), placeholder_rows])
    return fit_linear_trend(points, "x", "y", [*_STATE_KEY, "fit"])


def state_boxes(marks: DataFrame) -> DataFrame:
    """Compute the box plot statistics for every state. ``marks`` should be materialised."""
    return views.NO_CAR_BOX.boxes(marks, _STATE_KEY)


def write_dashboard(
    demand: DataFrame,
    boundaries: DataFrame,
    states: DataFrame,
    selections: DataFrame,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Overwrite each sheet's table, ``trend_lines`` and ``boxes``, and return them by name."""
    marks = stage(build_dashboard_marks(demand, boundaries, states, selections))
    stats_builders = {
        "trend_lines": partial(state_trend_lines, marks, states),
        "boxes": partial(state_boxes, marks),
    }
    return write_view_tables(
        SHEETS, marks, boundaries, stats_builders, output_dir, _STATE_KEY
    )


def union_plotted_marks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the sheets from ``write_dashboard`` into one table of state, mark key, x and y."""

    def select_plot_columns(sheet: View) -> DataFrame:
        x, y = AXES[sheet]
        return tables[sheet.name].selectExpr(
            *_STATE_KEY,
            f"'{sheet.name}' AS sheet",
            f"CAST({sheet.tract or 'NULL'} AS STRING) AS tract",
            f"CAST({'bin_index' if sheet.bins else 'NULL'} AS INT) AS bin_index",
            f"CAST({x or 'NULL'} AS DOUBLE) AS x",
            f"{y} AS y",
        )

    return union_all(select_plot_columns(sheet) for sheet in SHEETS)
