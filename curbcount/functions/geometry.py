"""Expressions for multipolygons stored as nested arrays of polygons, rings and (lon, lat) points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcount.functions import ColumnOrName
from curbcount.functions.numeric import is_finite


def _flatten_non_null(arrays: ColumnOrName) -> Column:
    # Drop nulls first, because flatten returns null if any nested array is null.
    return F.flatten(F.array_compact(arrays))


def vertices(geometry: ColumnOrName) -> Column:
    """Flatten the points of all rings into one array."""
    return _flatten_non_null(_flatten_non_null(geometry))


def point_count(geometry: ColumnOrName) -> Column:
    """Count the points in all rings, returning 0 for a null or empty geometry."""
    return F.coalesce(F.array_size(vertices(geometry)), F.lit(0)).cast("long")


def is_drawable(geometry: ColumnOrName) -> Column:
    """Return whether the geometry has at least one point."""
    return point_count(geometry) > 0


def is_finite_point(point: Column) -> Column:
    """Return whether both coordinates are finite."""
    return is_finite(point["lon"]) & is_finite(point["lat"])


def bounding_box_center(geometry: ColumnOrName) -> list[Column]:
    """Return the bounding box centre of the finite coordinates as ``longitude`` and ``latitude``."""
    points = vertices(geometry)

    def midpoint(axis: str) -> Column:
        coords = F.filter(points[axis], is_finite)
        return F.array_min(coords) / 2 + F.array_max(coords) / 2

    return [midpoint("lon").alias("longitude"), midpoint("lat").alias("latitude")]


def collect_polygons(geometry: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate a group's polygons into one multipolygon, by ``order_by`` and then stored order."""
    geometries = F.collect_list(
        F.named_struct(F.lit("order"), order_by, F.lit("polygons"), geometry)
    )
    return _flatten_non_null(F.sort_array(geometries)["polygons"])
