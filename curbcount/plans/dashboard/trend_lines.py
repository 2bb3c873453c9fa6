"""Fit the trend lines of all views in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.operators.columns import explode_variants
from curbcount.operators.joins import pad_groups
from curbcount.operators.trends import fit_linear_trend
from curbcount.plans.dashboard.marks import build_view_marks
from curbcount.plans.dashboard.views import TREND_VIEWS, View


def get_trend_names(views: Sequence[View] = TREND_VIEWS) -> list[str]:
    """Return the names of the views' trend lines."""
    return [trend.fit for view in views for trend in view.trends]


def trend_points(
    marks: DataFrame, views: Sequence[View] = TREND_VIEWS, by: Sequence[str] = ()
) -> DataFrame:
    """Return each trend line's non-null points as rows of ``fit``, ``tract``, ``x`` and ``y``."""
    exploded_trends = explode_variants(
        {
            "fit": trend.fit,
            "x": F.col(trend.x),
            "y": F.col(trend.y),
            "shown": view.shows(),
        }
        for view in views
        for trend in view.trends
    )
    points = marks.select(*by, "tract", exploded_trends)
    return points.filter("shown AND x IS NOT NULL AND y IS NOT NULL").drop("shown")


def build_default_trend_points(
    demand: DataFrame, boundaries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the points of the six trend lines per ``by`` group, using the default controls."""
    return trend_points(build_view_marks(TREND_VIEWS, demand, boundaries, by=by), by=by)


def fit_trend_lines(points: DataFrame, **groups: Sequence[object]) -> DataFrame:
    """Fit the six trend lines for each value of ``groups``, including lines with no points."""
    return fit_linear_trend(
        pad_groups(points, fit=get_trend_names(), **groups), "x", "y", ["fit", *groups]
    )
