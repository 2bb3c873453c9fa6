"""Join demand to tract boundaries.

Demand rows are joined to the boundary key only. Geometry is joined after aggregation, so each
geometry appears once per mark rather than once per month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.geometry import (
    bounding_box_center,
    collect_polygons,
    is_drawable,
)
from curbcount.functions.numeric import log_rate


def attach_tracts(
    demand: DataFrame, boundaries: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``geoid10`` from the matching tract boundary, or null if there is no match."""
    return demand.join(
        boundaries.select("geoid10"), F.col("tract_id") == F.col("geoid10"), how
    )


def filter_drawable_boundaries(boundaries: DataFrame) -> DataFrame:
    """Keep boundaries with drawable geometry."""
    return boundaries.filter(is_drawable("geometry"))


def attach_geometry(marks: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Inner join marks to drawable boundaries, adding the bounding box center and geometry."""
    geometries = filter_drawable_boundaries(boundaries).select(
        "geoid10", *bounding_box_center("geometry"), "geometry"
    )
    return marks.join(geometries, "geoid10").select(
        *marks.columns, *geometries.columns[1:]
    )


def build_area_map(demand: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Build one undissolved geometry per community area from its drawable tracts with demand.

    Demand is pre-aggregated by tract, so each tract's geometry is collected once. The aggregation
    collects only the polygons that make up the output value.
    """
    log_household_rate = log_rate("trips_per_household")
    tract_totals = demand.groupBy(F.col("tract_id").alias("geoid10")).agg(
        F.count("*").alias("demand_rows"),
        F.sum("trip_count").alias("trips"),
        F.sum(log_household_rate).alias("log_sum"),
        F.count(log_household_rate).alias("log_rows"),
    )
    measures = {
        "tracts": F.count("*"),
        "demand_rows": F.sum("demand_rows"),
        "trips": F.sum("trips"),
        "avg_log_trips_per_household": F.try_divide(
            F.sum("log_sum"), F.sum("log_rows")
        ),
    }
    areas = (
        tract_totals.join(filter_drawable_boundaries(boundaries), "geoid10")
        .groupBy("commarea")
        .agg(
            *(measure.alias(name) for name, measure in measures.items()),
            collect_polygons("geometry", "geoid10").alias("geometry"),
        )
    )
    return areas.select(
        "commarea", *measures, *bounding_box_center("geometry"), "geometry"
    )
