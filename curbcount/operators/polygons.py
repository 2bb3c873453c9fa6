"""Point-in-polygon spatial join, implemented as two equi-joins.

The first join, on grid cell, finds the candidate polygons for each point. In each grid row a
polygon covers only the span between its edges in that row, so an outlier vertex adds a narrow strip
of cells rather than a huge bounding box. Grid spacing adapts to polygon density, and the outermost
cells are unbounded.

Containment uses ray casting: a point is inside a polygon if an eastward ray crosses an odd number
of its edges. Each polygon is split into latitude bands, and the second join matches a point with
only the edges in its band. A long shoreline therefore costs no more per point than a square.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcount.functions import ColumnOrName
from curbcount.functions.geometry import is_finite_point
from curbcount.functions.numeric import clamp
from curbcount.operators.joins import broadcast_if_small
from curbcount.sources.workspace import stage

ROWS_PER_POLYGON, COLUMNS_PER_POLYGON = (
    4,
    1,
)  # Grid rows and columns spanned by a typical polygon.
BAND_HEIGHT = (
    2  # Multiple of a polygon's mean edge height, so most edges span one or two bands.
)

# Keep band indices within a bigint. Out-of-range coordinates are clamped to the outermost bands.
_MIN_SIZE, _MAX_COORDINATE = 1e-6, 1e12

_POLYGON_KEY = ["shape", "part"]


def _clamp_coordinate(coordinate: ColumnOrName) -> Column:
    return clamp(coordinate, -_MAX_COORDINATE, _MAX_COORDINATE)


def _grid_index(coordinate: ColumnOrName, size_col: str) -> Column:
    return F.floor(_clamp_coordinate(coordinate) / F.col(size_col))


def _explode_grid_indices(min_col: str, max_col: str, size_col: str) -> Column:
    return F.explode(
        F.sequence(_grid_index(min_col, size_col), _grid_index(max_col, size_col))
    )


def _deduplicate_polygons(shapes: DataFrame, key: str) -> DataFrame:
    """Deduplicate identical polygons, keeping the smallest key, to avoid duplicate matches."""
    parts = shapes.selectExpr(
        f"{key} AS shape", "posexplode(geometry) AS (part, rings)"
    )
    min_key = F.min(F.struct(_POLYGON_KEY)).alias("first")
    return parts.groupBy("rings").agg(min_key).select("first.*", "rings")


def _extract_edges(polygons: DataFrame) -> DataFrame:
    """Return the non-horizontal edges of each closed ring, with the polygon's ``band_height``.

    Edges are oriented south to north, from (x0, y0) to (x1, y1), so winding order doesn't matter
    and adjacent polygons give bit-identical results along a shared border.
    """
    polygon_window = Window.partitionBy(
        _POLYGON_KEY
    )  # Bounded: each polygon came from one row.
    band_height = (
        F.avg(_clamp_coordinate("y1") - _clamp_coordinate("y0")).over(polygon_window)
        * BAND_HEIGHT
    )
    next_vertices = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    return (
        polygons.repartition(*_POLYGON_KEY)
        .withColumn("ring", F.explode("rings"))
        .withColumn("ring", F.filter("ring", is_finite_point))
        .selectExpr(
            *_POLYGON_KEY, f"inline(arrays_zip(ring, {next_vertices})) AS (a, b)"
        )
        .filter("a.lat != b.lat")
        .selectExpr(
            *_POLYGON_KEY,
            "if(a.lat < b.lat, a.lon, b.lon) AS x0",
            "least(a.lat, b.lat) AS y0",
            "if(a.lat < b.lat, b.lon, a.lon) AS x1",
            "greatest(a.lat, b.lat) AS y1",
        )
        .withColumn("band_height", F.greatest(band_height, F.lit(_MIN_SIZE)))
    )


def _group_edges_by_band(edges: DataFrame) -> DataFrame:
    """Return one row per polygon and latitude band, with the edges that overlap the band."""
    banded_edges = edges.withColumn(
        "band", _explode_grid_indices("y0", "y1", "band_height")
    )
    return banded_edges.groupBy(*_POLYGON_KEY, "band_height", "band").agg(
        F.collect_list(F.struct("x0", "y0", "x1", "y1")).alias("edges"),
        F.count("*").alias("entries"),
    )


def _compute_grid_lines(edges: DataFrame) -> tuple[list[float], list[float]]:
    """Return the lower bounds of the grid columns (longitudes) and rows (latitudes)."""
    medians = (
        F.percentile_approx(_clamp_coordinate(axis), 0.5, 10).alias(axis)
        for axis in ("x0", "y0")
    )
    centres = stage(edges.groupBy(_POLYGON_KEY).agg(*medians))
    num_bins = math.isqrt(centres.count()) + 1
    quantiles = centres.approxQuantile(
        ["x0", "y0"], [n / num_bins for n in range(num_bins + 1)], 0.1 / num_bins
    )

    def subdivide(boundaries: list[float], num_parts: int) -> list[float]:
        splits = {
            a + (b - a) * n / num_parts
            for a, b in pairwise(boundaries)
            for n in range(num_parts + 1)
        }
        return [-math.inf, *sorted(splits)]

    return subdivide(quantiles[0], COLUMNS_PER_POLYGON), subdivide(
        quantiles[1], ROWS_PER_POLYGON
    )


def _literal_double_array(values: list[float]) -> Column:
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def _with_bucket_index(
    df: DataFrame, output_col: str, value: Column, boundaries: list[float]
) -> DataFrame:
    """Add the index of the last boundary <= ``value``, using binary search. Nulls map to 0."""
    df = df.withColumn(output_col, F.lit(0))
    index = F.col(output_col)
    boundary_array = _literal_double_array(boundaries)
    for power in reversed(range(len(boundaries).bit_length())):
        next_index = index + 2**power
        should_advance = F.get(boundary_array, next_index) <= value
        df = df.withColumn(
            output_col, F.when(should_advance, next_index).otherwise(index)
        )
    return df


def _build_grid_cells(
    edges: DataFrame, lons: list[float], lats: list[float]
) -> DataFrame:
    """Return each polygon's grid cells, with the bounding box of its edges in the cell's row."""
    for endpoint in ("y0", "y1"):
        edges = _with_bucket_index(edges, f"{endpoint}_row", F.col(endpoint), lats)
    cell_row = F.col("cell_row")
    lat_bounds = _literal_double_array(lats)
    clipped_edges = edges.withColumn(
        "cell_row", F.explode(F.sequence("y0_row", "y1_row"))
    ).withColumns(
        {
            "low": F.greatest("y0", F.get(lat_bounds, cell_row)),
            "high": F.least("y1", F.get(lat_bounds, cell_row + 1)),
        }
    )
    endpoint_lons = [
        F.expr(f"x0 + (x1 - x0) * ({y} - y0) / (y1 - y0)") for y in ("low", "high")
    ]
    bboxes = clipped_edges.groupBy(*_POLYGON_KEY, "band_height", "cell_row").agg(
        F.min(F.least(*(F.nanvl(x, F.lit(-math.inf)) for x in endpoint_lons))).alias(
            "west"
        ),
        F.max(F.greatest(*(F.nanvl(x, F.lit(math.inf)) for x in endpoint_lons))).alias(
            "east"
        ),
        F.min("low").alias("south"),
        F.max("high").alias("north"),
    )
    for side in ("west", "east"):
        bboxes = _with_bucket_index(bboxes, f"{side}_column", F.col(side), lons)
    return bboxes.withColumn(
        "cell_column", F.explode(F.sequence("west_column", "east_column"))
    )


def _find_candidate_polygons(
    points: DataFrame, x: Column, y: Column, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate point-polygon pairs and the points with no candidate."""
    lons, lats = _compute_grid_lines(edges)
    cells = stage(_build_grid_cells(edges, lons, lats))
    cells = broadcast_if_small(cells, cells.count())
    indexed_points = _with_bucket_index(
        _with_bucket_index(points, "_column", x, lons), "_row", y, lats
    )
    join_condition = (
        F.expr("cell_row = _row AND cell_column = _column")
        & x.between(F.col("west"), F.col("east"))
        & y.between(F.col("south"), F.col("north"))
    )
    return indexed_points.join(cells, join_condition), indexed_points.join(
        cells, join_condition, "left_anti"
    )


def _join_bands(candidates: DataFrame, y: Column, bands: DataFrame) -> DataFrame:
    """Add the ``edges`` of each candidate polygon that overlap the point's latitude band."""
    join_keys = [*_POLYGON_KEY, "band"]
    edge_count = bands.agg(F.sum("entries")).first()[0] or 0
    edges = broadcast_if_small(bands.select(*join_keys, "edges"), edge_count)
    return candidates.withColumn("band", _grid_index(y, "band_height")).join(
        edges, join_keys, "left"
    )


def join_points_to_polygons(
    points: DataFrame, lon_col: str, lat_col: str, shapes: DataFrame, key: str
) -> DataFrame:
    """Join each point to the ``key`` of every polygon in ``shapes.geometry`` that contains it.

    Identical polygons match only under their smallest key. Every point is kept and may have extra
    rows with a null key, so aggregate the result by point.
    """
    edges = stage(_extract_edges(_deduplicate_polygons(shapes, key)))
    x, y = F.col(lon_col), F.col(lat_col)

    def intersects_ray(edge: Column) -> Column:
        x0 = edge["x0"]
        y0 = edge["y0"]
        x1 = edge["x1"]
        y1 = edge["y1"]
        return (y0 <= y) & (y < y1) & (x < x0 + (x1 - x0) * (y - y0) / (y1 - y0))

    is_inside = F.array_size(F.filter("edges", intersects_ray)) % 2 == 1
    candidates, unmatched_points = _find_candidate_polygons(points, x, y, edges)
    joined = _join_bands(candidates, y, stage(_group_edges_by_band(edges)))
    joined = joined.select(
        *points.columns, F.when(is_inside, F.col("shape")).alias(key)
    )
    return joined.unionByName(
        unmatched_points.select(points.columns), allowMissingColumns=True
    )
