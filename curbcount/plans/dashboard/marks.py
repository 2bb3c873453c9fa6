"""Aggregate demand rows into marks (plotted data points) for one or more views.

Every view uses the same order of operations: row-level expressions, month and selection filters,
aggregation, range filters on the means, and finally statistics over the remaining marks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.numeric import log_rate
from curbcount.operators.columns import conform_to_schema, explode_variants
from curbcount.operators.joins import flag_matching_rows
from curbcount.plans.dashboard.controls import (
    RANGE_FILTER_MEASURES,
    Controls,
    filter_by_measure_ranges,
    filter_by_month_range,
)
from curbcount.plans.dashboard.measures import measure
from curbcount.plans.dashboard.shapes import attach_tracts
from curbcount.plans.dashboard.views import CAR_BINS, NO_CAR_BINS, View
from curbcount.schemas import DEMAND_SCHEMA
from curbcount.sources.workspace import checkpoint


def prepare_view_rows(
    demand: DataFrame, boundaries: DataFrame | None = None
) -> DataFrame:
    """Add log rates, bins and (if boundaries are given) ``geoid10`` to computed or published demand."""
    log_rates = {
        f"log_{rate}": log_rate(rate)
        for rate in ("trips_per_capita", "trips_per_household")
    }
    bin_indices = {binning.name: binning.index() for binning in (CAR_BINS, NO_CAR_BINS)}
    view_rows = conform_to_schema(demand, DEMAND_SCHEMA).withColumns(
        log_rates | bin_indices
    )
    return view_rows if boundaries is None else attach_tracts(view_rows, boundaries)


def get_required_measures(views: Sequence[View]) -> list[str]:
    """Return the distinct measures that the views display or filter on."""
    view_measures = [
        name for view in views for name in (*view.measures, *view.required)
    ]
    return list(dict.fromkeys([*view_measures, *RANGE_FILTER_MEASURES.values()]))


def aggregate_marks(
    view_rows: DataFrame,
    views: Sequence[View],
    by: Sequence[str] = (),
    row_filter: Callable[[View], Column] | None = None,
    aggregate: Callable[[str], Column] = measure,
) -> DataFrame:
    """Aggregate marks for all views in one shuffle, keyed by ``view``, ``tract`` and ``bin_index``.

    ``row_filter`` returns the predicate that selects a view's rows. By default all are included.
    """
    grains = explode_variants(
        {
            "view": view.name,
            "tract": F.col(view.tract) if view.tract else F.lit(None).cast("string"),
            "bin_index": (
                F.col(view.bins.name) if view.bins else F.lit(None).cast("int")
            ),
            "admitted": row_filter(view) if row_filter else True,
        }
        for view in views
    )
    grouped = (
        view_rows.select("*", grains)
        .filter("admitted")
        .groupBy(*by, "view", "tract", "bin_index")
    )
    return grouped.agg(*map(aggregate, get_required_measures(views)))


def build_view_marks(
    views: Sequence[View],
    demand: DataFrame,
    boundaries: DataFrame | None = None,
    controls: Controls = Controls(),
    selections: Sequence[DataFrame] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the marks for the given views under one set of control values.

    A row must match every DataFrame in ``selections``, on whichever of ``tract_id``, ``geoid10``,
    ``car_bin`` and ``no_car_bin`` that DataFrame contains.
    """
    if boundaries is None and any(view.tract == "geoid10" for view in views):
        raise ValueError("views that group by geoid10 need the tract boundaries")
    view_rows = filter_by_month_range(
        prepare_view_rows(demand, boundaries), controls.bounds
    )
    for selection in selections:
        view_rows = (
            flag_matching_rows(view_rows, selection, "chosen")
            .filter("chosen")
            .drop("chosen")
        )
    return filter_by_measure_ranges(
        aggregate_marks(view_rows, views, by), controls.bounds
    )


def evaluate_view(
    view: View,
    demand: DataFrame,
    boundaries: DataFrame | None = None,
    controls: Controls = Controls(),
    selections: Sequence[DataFrame] = (),
) -> DataFrame:
    """Build the full output table for one view. See ``build_view_marks`` for the arguments."""
    marks = build_view_marks([view], demand, boundaries, controls, selections)
    return view.table(checkpoint(marks) if view.compares_marks else marks, boundaries)
