"""Helpers for joining node attributes to edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.operators.joins import broadcast_if_small


def join_nodes(
    edges: DataFrame, endpoint: str, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Inner-join ``nodes`` to an edge endpoint. ``node_count`` is an upper bound on its rows."""
    return edges.join(
        broadcast_if_small(nodes.withColumnRenamed("node", endpoint), node_count),
        endpoint,
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    endpoints = F.expr(
        "inline(array(struct(source, target), struct(target source, source target)))"
    )
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in ("source", "target"))
    )
