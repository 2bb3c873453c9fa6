"""Refresh all views in a single pass over the demand table."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.operators.joins import union_all
from curbcount.plans.dashboard.controls import Controls
from curbcount.plans.dashboard.marks import build_view_marks
from curbcount.plans.dashboard.trend_lines import fit_trend_lines, trend_points
from curbcount.plans.dashboard.views import ALL_VIEWS, NO_CAR_BOX, View
from curbcount.sources.parquet import overwrite_parquet_tables
from curbcount.sources.workspace import stage


def write_view_tables(
    views: Sequence[View],
    marks: DataFrame,
    boundaries: DataFrame,
    stats_builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Write the statistics and independent views, then the views that read those statistics."""
    spark = marks.sparkSession
    independent = {
        v.name: partial(v.table, marks, boundaries, by)
        for v in views
        if not v.compares_marks
    }
    written = overwrite_parquet_tables(
        spark, {**stats_builders, **independent}, output_dir
    )
    dependent = {
        v.name: partial(v.against, marks, written, by)
        for v in views
        if v.compares_marks
    }
    return written | overwrite_parquet_tables(spark, dependent, output_dir)


def write_views(
    demand: DataFrame,
    boundaries: DataFrame,
    output_dir: str,
    controls: Controls = Controls(),
) -> dict[str, DataFrame]:
    """Overwrite each view's table, ``trend_lines`` and ``boxes``, and return them by name."""
    marks = stage(build_view_marks(ALL_VIEWS, demand, boundaries, controls))
    stats_builders = {
        "trend_lines": partial(fit_trend_lines, trend_points(marks)),
        "boxes": partial(NO_CAR_BOX.boxes, marks),
    }
    return write_view_tables(ALL_VIEWS, marks, boundaries, stats_builders, output_dir)


def get_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_all(
        table.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
        )
        for name, table in tables.items()
    )
