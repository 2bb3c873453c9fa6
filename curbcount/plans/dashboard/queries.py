"""Queries that build the views and the dashboard from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbcount.functions.periods import MONTHS
from curbcount.plans.dashboard import states, views, worksheets
from curbcount.plans.dashboard.controls import Controls
from curbcount.plans.dashboard.extract import refresh_extract
from curbcount.plans.dashboard.marks import evaluate_view, build_view_marks
from curbcount.plans.dashboard.shapes import build_area_map
from curbcount.plans.dashboard.trend_lines import (
    fit_trend_lines,
    build_default_trend_points,
)
from curbcount.plans.dashboard.workbook import get_table_sizes, write_views
from curbcount.plans.handoff.loading import load, validate_delivery
from curbcount.plans.handoff.queries import get_published_table
from curbcount.plans.study import Scope, StudyTables
from curbcount.sources.dataset import Dataset
from curbcount.sources.files import join_path
from curbcount.sources.workspace import checkpoint, new_staging_path


def _evaluate_view(view: views.View, data: StudyTables) -> DataFrame:
    return evaluate_view(
        view, data.demand(), data.boundaries() if view.tract == "geoid10" else None
    )


def _load_dashboard_inputs(
    data: StudyTables,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        data.demand(),
        data.boundaries(),
        data.dashboard_states(),
        data.view_selections(),
    )


def income_vs_log_demand(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return income vs. log trips per capita for each tract, with the trend line."""
    return _evaluate_view(views.INCOME, StudyTables(spark, data_dir, scope))


def no_car_vs_log_demand(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return no-car household share vs. log trips per household, with the trend line."""
    return _evaluate_view(views.NO_CAR, StudyTables(spark, data_dir, scope))


def transit_vs_log_demand(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return transit commute share vs. log trips per capita, with the trend line."""
    return _evaluate_view(views.TRANSIT, StudyTables(spark, data_dir, scope))


def income_vs_household_demand(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return income vs. trips per household (log and linear) for each tract, with both trend lines."""
    return _evaluate_view(views.HOUSEHOLD, StudyTables(spark, data_dir, scope))


def walk_vs_demand(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return walking commute share vs. trips per capita, with the trend line."""
    return _evaluate_view(views.WALK, StudyTables(spark, data_dir, scope))


def demand_by_car_share(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return mean monthly trips per capita, binned by car commute share."""
    return _evaluate_view(views.CAR_SHARE, StudyTables(spark, data_dir, scope))


def no_car_box_points(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each tract's trips per household and no-car share bin, with outliers flagged."""
    return _evaluate_view(views.NO_CAR_BOX, StudyTables(spark, data_dir, scope))


def demand_box_by_no_car(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return quartiles, whiskers and outliers of trips per household for each no-car share bin."""
    data = StudyTables(spark, data_dir, scope)
    marks = build_view_marks([views.NO_CAR_BOX], data.demand(), data.boundaries())
    return views.NO_CAR_BOX.boxes(checkpoint(marks))


def demand_map(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Return log trips per household for each drawable tract, with tooltip measures and geometry."""
    return _evaluate_view(views.DEMAND_MAP, StudyTables(spark, data_dir, scope))


def no_car_map(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Return the no-car household share and geometry for each drawable tract with demand."""
    return _evaluate_view(views.NO_CAR_MAP, StudyTables(spark, data_dir, scope))


def community_area_map(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the demand map aggregated by community area, with each area's tract polygons."""
    data = StudyTables(spark, data_dir, scope)
    return build_area_map(data.demand(), data.boundaries())


def view_trend_lines(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return sample size, slope, intercept and goodness of fit for the views' six trend lines."""
    data = StudyTables(spark, data_dir, scope)
    return fit_trend_lines(build_default_trend_points(data.demand(), data.boundaries()))


def monthly_trend_lines(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Fit the six trend lines separately for each month, to show whether they hold all year."""
    data = StudyTables(spark, data_dir, scope)
    points = build_default_trend_points(data.demand(), data.boundaries(), by=["month"])
    return fit_trend_lines(points, month=MONTHS)


def refresh_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    controls: Controls = Controls(),
    scope: Scope = Scope(),
) -> DataFrame:
    """Write all nine views, their trend lines and box plots from one scan; return the table sizes."""
    data = StudyTables(spark, data_dir, scope)
    output_dir = join_path(output or new_staging_path(spark), "views")
    return get_table_sizes(
        write_views(data.demand(), data.boundaries(), output_dir, controls)
    )


def tract_summary_by_controls(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Summarise demand per tract under each saved state's month, income and no-car filters."""
    data = StudyTables(spark, data_dir, scope)
    return states.summarise_by_controls(data.demand(), data.dashboard_states())


def select_demand_by_marks(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Summarise demand per tract, cross-filtered by the marks selected in each saved state."""
    return states.summarise_by_selections(
        *_load_dashboard_inputs(StudyTables(spark, data_dir, scope))
    )


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Write the five sheets, trend lines and box plots for every saved state; return plotted marks."""
    output_dir = join_path(output or new_staging_path(spark), "dashboard")
    tables = states.write_dashboard(
        *_load_dashboard_inputs(StudyTables(spark, data_dir, scope)), output_dir
    )
    return states.union_plotted_marks(tables)


def refresh_worksheets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Write the four standalone views and their trend lines for every saved state; return their marks."""
    data = StudyTables(spark, data_dir, scope)
    output_dir = output or new_staging_path(spark)
    inputs = data.demand(), data.boundaries(), data.dashboard_states()
    tables = worksheets.write_worksheets(*inputs, join_path(output_dir, "worksheets"))
    return worksheets.union_plotted_panes(tables)


def dashboard_trend_lines(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Fit the dashboard's two trend lines under each saved state's controls and selections."""
    data = StudyTables(spark, data_dir, scope)
    marks = states.build_dashboard_marks(
        *_load_dashboard_inputs(data), views.TREND_SHEETS
    )
    return states.state_trend_lines(marks, data.dashboard_states())


def dashboard_boxes(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute the dashboard's box plot statistics under each saved state's controls and selections."""
    data = StudyTables(spark, data_dir, scope)
    marks = states.build_dashboard_marks(
        *_load_dashboard_inputs(data), [views.NO_CAR_BOX]
    )
    return states.state_boxes(checkpoint(marks))


def refresh_dashboard_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the delivered files, rebuild the extract from that table, and return its inventory."""
    data = Dataset(spark, data_dir)
    output = output or new_staging_path(spark)
    table = get_published_table(output)
    load(validate_delivery(data.handoff_lines()), table)
    return refresh_extract(
        table.name, data.boundaries(), join_path(output, "extract")
    ).inventory()
