"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.draws import uniform_draw
from curbcount.operators.graph.nodes import add_reverse_edges, join_nodes
from curbcount.sources.workspace import checkpoint


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node in ``edges`` to the lowest-ranked node among itself and its neighbours."""
    ranks = {
        endpoint: uniform_draw(seed, endpoint) if seed else F.lit(0.0)
        for endpoint in ("source", "target")
    }
    candidates = [
        F.struct(rank.alias("draw"), F.col(endpoint).alias("node"))
        for endpoint, rank in ranks.items()
    ]
    nodes = add_reverse_edges(edges).groupBy(F.col("source").alias("node"))
    return nodes.agg(F.min(F.least(*candidates))["node"].alias("leader"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = "least(source, target) AS source", "greatest(source, target) AS target"
    return edges.filter("source != target").selectExpr(*endpoints).distinct()


def with_connected_components(
    nodes: DataFrame, key: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` ID that two nodes share if and only if a path connects them.

    Each iteration contracts every node into a neighbour, shrinking the graph by a constant factor,
    so the iteration count is logarithmic even for a long chain. Each node ranking is used for two
    iterations, enough to contract a star of any size. The first ranking is by node ID.
    """
    nodes = nodes.withColumn("component", F.col(key))
    edges = checkpoint(_simplify_edges(edges))
    iteration = 0
    while edge_count := edges.count():
        leaders = checkpoint(_choose_representatives(edges, iteration // 2))
        iteration = iteration + 1
        for endpoint in ("source", "target"):
            edges = join_nodes(edges, endpoint, leaders, 2 * edge_count)
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = checkpoint(_simplify_edges(edges))
        nodes = (
            nodes.join(
                leaders.withColumnRenamed("node", "component"), "component", "left"
            )
            .withColumn("component", F.coalesce("leader", "component"))
            .select(nodes.columns)
        )
    return nodes
