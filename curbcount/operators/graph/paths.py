"""Weighted shortest paths using the Bellman-Ford algorithm (Bellman, 1958)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.operators.graph.nodes import join_nodes
from curbcount.operators.joins import union_all
from curbcount.sources.workspace import cached, checkpoint


def _relax_distances(distances: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep each node's minimum distance and set ``nearer`` where a candidate improved it."""
    nodes = union_all([distances.drop("nearer"), candidates]).groupBy("node")
    return nodes.agg(
        F.expr("least(min(distance), min(offer)) AS distance"),
        F.expr("min(distance) IS NULL OR min(offer) < min(distance) AS nearer"),
    )


def compute_shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from any node in ``sources``, with its shortest ``distance``.

    ``edges`` must have a non-negative ``cost`` and should be materialized. Each iteration relaxes
    only the edges of the frontier, the nodes whose distance just improved. The loop runs until the
    frontier is empty, with no limit on path length.
    """
    distances = checkpoint(
        sources.selectExpr("node", "0D AS distance", "true AS nearer")
    )
    with cached(edges):
        while frontier_size := (frontier := distances.filter("nearer")).count():
            frontier_edges = join_nodes(edges, "source", frontier, frontier_size)
            candidates = frontier_edges.selectExpr(
                "target AS node", "distance + cost AS offer"
            )
            distances = checkpoint(_relax_distances(distances, candidates))
    return distances.drop("nearer")
