"""Spatial adjacency based on shared vertices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.geometry import is_finite_point, vertices
from curbcount.operators.joins import union_all
from curbcount.sources.workspace import stage

# Target number of shapes per salt bucket when spreading one vertex's neighbour join across tasks.
_CHUNK_SIZE = 1000

_VERTEX_COLUMNS = ["lon", "lat"]


def find_shared_vertices(shapes: DataFrame, key: str) -> DataFrame:
    """Return one row per shape (``node``) and finite vertex shared with another shape.

    ``sharing`` is the number of shapes at the vertex and ``least_node`` is their minimum key.
    ``shapes`` is read twice, so it should be materialized.
    """
    points = shapes.select(
        F.col(key).alias("node"), F.explode(vertices("geometry")).alias("point")
    )
    corners = (
        points.filter(is_finite_point(F.col("point")))
        .select("node", "point.*")
        .distinct()
    )
    vertex_stats = corners.groupBy(_VERTEX_COLUMNS).agg(
        F.count("*").alias("sharing"), F.min("node").alias("least_node")
    )
    return corners.join(vertex_stats.filter("sharing > 1"), _VERTEX_COLUMNS)


def build_spanning_edges(shapes: DataFrame, key: str) -> DataFrame:
    """Connect adjacent shapes with an edge from each to the minimum node at each shared vertex."""
    return find_shared_vertices(shapes, key).selectExpr(
        "node AS source", "least_node AS target"
    )


def _further_neighbours(corners: DataFrame) -> DataFrame:
    """Return adjacent (``cohort``, ``other``) pairs not sharing the cohort's ``main`` vertex."""
    secondary_vertices = corners.filter("corner != main")
    candidates = corners.selectExpr(
        "corner", "main AS other_main", "cohort AS other", "lots"
    )
    # Prune at the vertex level so that cohorts with the same main vertex are never paired.
    main_vertex_pairs = (
        secondary_vertices.select("corner", "main")
        .distinct()
        .join(candidates.select("corner", "other_main").distinct(), "corner")
        .filter("main != other_main")
    )
    replicated_candidates = candidates.withColumn(
        "lot", F.expr("explode(sequence(0, lots - 1))")
    )
    pairs = (
        secondary_vertices.join(main_vertex_pairs, ["corner", "main"])
        .withColumn("lot", F.pmod(F.xxhash64("cohort"), "lots"))
        .join(replicated_candidates, ["corner", "other_main", "lot"])
        .select("cohort", "main", "other")
    )
    main_neighbours = corners.selectExpr("corner AS main", "cohort AS other")
    return pairs.distinct().join(main_neighbours, ["main", "other"], "left_anti")


def sum_over_neighbours(
    shapes: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Sum ``value_cols`` over each shape's distinct neighbours, omitting isolated shapes.

    Shapes with identical shared vertices form a cohort. Each cohort uses a pre-aggregated total for
    its most shared (main) vertex and is joined pairwise only to neighbours not at that vertex. This
    avoids a join explosion from duplicate shapes or a placeholder point common to all shapes.
    ``shapes`` should be materialized.
    """
    entry = F.struct("sharing", F.struct(*_VERTEX_COLUMNS).alias("corner"))
    vertex_lists = (
        find_shared_vertices(shapes, key)
        .groupBy("node")
        .agg(F.collect_list(entry).alias("own"))
    )
    members = stage(
        vertex_lists.withColumn("own", F.sort_array("own", asc=False))
        .withColumn("cohort", F.sha2(F.to_json("own"), 256))
        .join(shapes.select(F.col(key).alias("node"), *value_cols), "node")
    )
    sums = [F.sum(name).alias(name) for name in value_cols]
    cohorts = stage(members.groupBy("cohort").agg(F.first("own").alias("own"), *sums))
    corners = cohorts.selectExpr(
        "cohort", "own[0].corner AS main", "inline(own)", *value_cols
    )
    corners = corners.withColumn("lots", F.ceil(F.col("sharing") / _CHUNK_SIZE))

    vertex_totals = corners.groupBy("corner").agg(*sums)
    main_totals = cohorts.selectExpr("cohort", "own[0].corner AS corner").join(
        vertex_totals, "corner"
    )
    cohort_totals = cohorts.selectExpr("cohort AS other", *value_cols)
    secondary_totals = _further_neighbours(corners).join(cohort_totals, "other")
    totals = (
        union_all([main_totals, secondary_totals])
        .groupBy("cohort")
        .agg(F.struct(*sums).alias("around"))
    )
    # The main vertex total includes the shape itself, so subtract its own values.
    neighbour_sums = (f"around.{name} - {name} AS {name}" for name in value_cols)
    return members.join(totals, "cohort").selectExpr(f"node AS {key}", *neighbour_sums)
