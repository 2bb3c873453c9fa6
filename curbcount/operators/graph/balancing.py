"""Iterative proportional fitting (Deming and Stephan, 1940)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.operators.graph.nodes import join_nodes
from curbcount.sources.workspace import cached, checkpoint, stage


def balance_edge_weights(
    edges: DataFrame,
    source_totals: DataFrame,
    target_totals: DataFrame,
    iterations: int,
) -> DataFrame:
    """Add ``balanced`` by alternately scaling ``weight`` to match the target and source totals.

    Both totals DataFrames need a ``total`` for each ``node`` at their endpoint, and should be
    materialized. A balanced value is the weight times a source factor and a target factor, so only
    the factors are updated and the edges are never rewritten.
    """
    if iterations < 1:
        raise ValueError("balancing needs at least one iteration")
    columns = edges.columns
    node_count = max(source_totals.count(), target_totals.count())
    for endpoint, totals in (("source", source_totals), ("target", target_totals)):
        endpoint_totals = totals.withColumnRenamed("total", f"{endpoint}_total")
        edges = join_nodes(edges, endpoint, endpoint_totals, node_count)
    edges = stage(edges)

    def compute_factors(endpoint: str, scaled: DataFrame) -> DataFrame:
        factor = F.expr(f"max({endpoint}_total) / sum(weight * factor)").alias("factor")
        return scaled.groupBy(F.col(endpoint).alias("node")).agg(factor)

    by_source = edges.withColumn("factor", F.lit(1.0))
    with cached(edges):
        for _ in range(iterations):
            by_target = join_nodes(
                edges, "target", compute_factors("target", by_source), node_count
            )
            source_factors = checkpoint(compute_factors("source", by_target))
            by_source = join_nodes(edges, "source", source_factors, node_count)

    with_target_factor = by_target.withColumnRenamed("factor", "target_factor")
    scaled = join_nodes(with_target_factor, "source", source_factors, node_count)
    return scaled.selectExpr(*columns, "weight * target_factor * factor AS balanced")
