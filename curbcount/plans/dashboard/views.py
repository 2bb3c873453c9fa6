"""Definitions of the nine views: their grain, measures and output tables.

A mark is one dot, bar or shape of a chart: a group of demand rows with its measures.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.logic import all_of
from curbcount.functions.numeric import bin_index, finite_or_null
from curbcount.operators.joins import join_null_safe
from curbcount.operators.quantiles import box_stats, is_outlier, with_quartiles
from curbcount.operators.trends import with_trends
from curbcount.plans.dashboard.shapes import attach_geometry


@dataclass(frozen=True)
class Bins:
    """Fixed-width bins of a census share, anchored at 0."""

    name: str
    share: str
    width: float

    def index(self) -> Column:
        """Return the bin index of a demand row."""
        return bin_index(finite_or_null(self.share), self.width).try_cast("int")

    def lower_edge(self) -> Column:
        """Return the lower edge of a mark's bin."""
        return (F.col("bin_index") * self.width).alias("bin_lower")


@dataclass(frozen=True)
class Trend:
    """A least-squares fit of one measure on another, and the column for its fitted values."""

    fit: str
    x: str
    y: str
    column: str = "trend"


@dataclass(frozen=True, kw_only=True)
class View:
    """A grain (a tract column, bins or both) and the measures shown for each mark."""

    name: str
    measures: tuple[str, ...]
    tract: str | None = None
    bins: Bins | None = None
    required: tuple[
        str, ...
    ] = ()  # Measures that must be non-null for a mark to be shown.
    trends: tuple[Trend, ...] = ()

    # Whether the table compares each mark with statistics over all marks, which reads them twice.
    compares_marks = False

    def shows(self) -> Column:
        """Return a predicate matching this view's marks whose required measures are non-null."""
        has_required_measures = all_of(
            F.col(measure).isNotNull() for measure in self.required
        )
        return (F.col("view") == self.name) & has_required_measures

    def points(self, marks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Filter to this view's marks and select its grain and measure columns."""
        grain = [F.col("bin_index")] if self.bins else []
        grain += [F.col("tract").alias(self.tract)] if self.tract else []
        return marks.filter(self.shows()).select(*by, *grain, *self.measures)

    def table(
        self, marks: DataFrame, boundaries: DataFrame | None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Build the chart's output table, computed separately for each ``by`` group."""
        return self.points(marks, by)


class Scatter(View):
    """A scatter plot that adds each mark's fitted value for every trend line."""

    compares_marks = True

    def table(self, marks, boundaries, by=()):
        trend_axes = {trend.column: (trend.x, trend.y) for trend in self.trends}
        return with_trends(self.points(marks, by), trend_axes, by)

    def against(
        self,
        marks: DataFrame,
        statistics: Mapping[str, DataFrame],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Build the same output as ``table`` from precomputed ``trend_lines``."""
        points = self.points(marks, by)
        for trend in self.trends:
            lines = statistics["trend_lines"].filter(F.col("fit") == trend.fit)
            lines = lines.select(*by, F.struct("slope", "intercept").alias("line"))
            joined = (
                points.join(lines, [*by])
                if by
                else points.withColumn("line", lines.scalar())
            )
            fitted_expr = f"line.intercept + line.slope * {trend.x} AS {trend.column}"
            points = joined.selectExpr(*points.columns, fitted_expr)
        return points


class Bars(View):
    """A bar chart that adds the lower edge of each mark's bin."""

    def table(self, marks, boundaries, by=()):
        bars = self.points(marks, by)
        return bars.select(*by, "bin_index", self.bins.lower_edge(), *self.measures)


class BoxPlot(View):
    """A box plot of a single measure that flags outliers within each bin."""

    compares_marks = True

    def table(self, marks, boundaries, by=()):
        points, (measure,) = self.points(marks, by), self.measures
        enriched = with_quartiles(points, measure, [*by, "bin_index"])
        return enriched.select(*points.columns, is_outlier(measure).alias("is_outlier"))

    def against(
        self,
        marks: DataFrame,
        statistics: Mapping[str, DataFrame],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Build the same output as ``table`` from precomputed ``boxes``."""
        points, (measure,), join_keys = (
            self.points(marks, by),
            self.measures,
            [*by, "bin_index"],
        )
        enriched = join_null_safe(
            points,
            statistics["boxes"].select(*join_keys, "q1", "q3"),
            join_keys,
            "left",
        )
        return enriched.select(*points.columns, is_outlier(measure).alias("is_outlier"))

    def boxes(self, marks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute the box plot statistics for each bin."""
        group_keys = [*by, "bin_index"]
        stats = box_stats(self.points(marks, by), self.measures[0], group_keys)
        return stats.select(
            *group_keys, self.bins.lower_edge(), *stats.columns[len(group_keys) :]
        )


class TractMap(View):
    """A map that keeps only drawable marks and adds their anchor point and geometry."""

    def table(self, marks, boundaries, by=()):
        return attach_geometry(self.points(marks, by), boundaries)


CAR_BINS = Bins("car_bin", "car_share", 0.05)
NO_CAR_BINS = Bins("no_car_bin", "no_car_share", 0.128)

INCOME = Scatter(
    name="income",
    tract="tract_id",
    measures=(
        "avg_median_income",
        "avg_log_trips_per_capita",
        "avg_bachelors_rate",
        "sum_total_pop",
    ),
    trends=(
        Trend("income_log_capita", "avg_median_income", "avg_log_trips_per_capita"),
    ),
)
NO_CAR = Scatter(
    name="no_car",
    tract="geoid10",
    measures=("avg_no_car_share", "avg_log_trips_per_household", "avg_median_income"),
    required=("sum_no_car_share",),
    trends=(
        Trend(
            "no_car_log_household", "avg_no_car_share", "avg_log_trips_per_household"
        ),
    ),
)
TRANSIT = Scatter(
    name="transit",
    tract="geoid10",
    measures=(
        "avg_transit_share",
        "avg_log_trips_per_capita",
        "avg_median_income",
        "avg_total_pop",
    ),
    trends=(
        Trend("transit_log_capita", "avg_transit_share", "avg_log_trips_per_capita"),
    ),
)
HOUSEHOLD = Scatter(
    name="household",
    tract="tract_id",
    measures=(
        "avg_median_income",
        "avg_log_trips_per_household",
        "avg_trips_per_household",
        "avg_total_pop",
    ),
    trends=(
        Trend(
            "income_log_household",
            "avg_median_income",
            "avg_log_trips_per_household",
            "trend_log",
        ),
        Trend(
            "income_household",
            "avg_median_income",
            "avg_trips_per_household",
            "trend_plain",
        ),
    ),
)
WALK = Scatter(
    name="walk",
    tract="tract_id",
    measures=(
        "avg_walk_share",
        "avg_trips_per_capita",
        "avg_median_income",
        "sum_total_pop",
    ),
    trends=(Trend("walk_capita", "avg_walk_share", "avg_trips_per_capita"),),
)
CAR_SHARE = Bars(
    name="car_share",
    bins=CAR_BINS,
    measures=("demand_rows", "avg_trips_per_capita", "tract_id_sum"),
)
NO_CAR_BOX = BoxPlot(
    name="no_car_box",
    tract="geoid10",
    bins=NO_CAR_BINS,
    measures=("avg_trips_per_household",),
)
DEMAND_MAP = TractMap(
    name="map",
    tract="geoid10",
    measures=(
        "avg_log_trips_per_household",
        "sum_households",
        "sum_total_pop",
        "sum_trips_per_household",
        "avg_trip_miles",
        "avg_trip_minutes",
        "avg_median_income",
    ),
)
NO_CAR_MAP = TractMap(
    name="no_car_map", tract="geoid10", measures=("avg_no_car_share",)
)

TREND_VIEWS = (INCOME, NO_CAR, TRANSIT, HOUSEHOLD, WALK)
ALL_VIEWS = (*TREND_VIEWS, CAR_SHARE, NO_CAR_BOX, DEMAND_MAP, NO_CAR_MAP)

# The views on the dashboard. Selecting marks on one cross-filters the others.
SHEETS = (INCOME, WALK, CAR_SHARE, NO_CAR_BOX, DEMAND_MAP)
TREND_SHEETS = tuple(sheet for sheet in SHEETS if sheet.trends)
