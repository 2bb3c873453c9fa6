"""Louvain community detection (Blondel et al., 2008) with parallel node moves.

In each sweep, every node finds the move with the highest modularity gain, either to a neighbouring
community or to an empty one. Only a seeded random sample of nodes moves, since neighbours would
otherwise just swap communities. When no move improves modularity, each community is contracted to
one node and the process repeats on the coarsened graph, then again on the original nodes. The
algorithm stops when neither level improves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.draws import uniform_draw
from curbcount.operators.graph.nodes import add_reverse_edges, join_nodes
from curbcount.operators.joins import with_aggregates
from curbcount.sources.workspace import cached, checkpoint, stage

MOVE_PROBABILITY = (
    0.7  # Applies to nodes with an improving move; halved after a rejected sweep.
)

_EPSILON = 1e-12


@dataclass(frozen=True)
class _CommunityAssignment:
    nodes: DataFrame  # node, strength, community and wish (the node's best community).
    modularity: float
    keenest: object  # The node with the highest modularity gain.
    greatest_gain: float


@dataclass(frozen=True)
class _Graph:
    links: DataFrame  # Edges in both directions; a merged node's internal weight is a self-loop.
    node_count: int
    total_weight: float

    def look_up(
        self, df: DataFrame, key: str, nodes: DataFrame, **columns: str
    ) -> DataFrame:
        """Join node attributes on ``key``. ``columns`` maps output names to node columns."""
        attributes = nodes.selectExpr(
            "node", *(f"{old} AS {new}" for new, old in columns.items())
        )
        return join_nodes(df, key, attributes, self.node_count)

    def alone(self) -> DataFrame:
        """Assign each node to a singleton community."""
        nodes = self.links.groupBy(F.col("source").alias("node"))
        return nodes.agg(
            F.sum("weight").alias("strength"), F.xxhash64("node").alias("community")
        )

    def assess(self, nodes: DataFrame, seed: int) -> _CommunityAssignment:
        """Compute modularity and each node's best move from (node, strength, community) rows."""
        volume = (F.sum("strength") / self.total_weight).alias("volume")
        volumes = nodes.groupBy(F.col("community").alias("node")).agg(volume)
        candidates = (
            self.look_up(self.links, "target", nodes, option="community")
            .selectExpr(
                "source", "option", "weight", "if(source = target, weight, 0) AS loop"
            )
            .groupBy("source", "option")
            .agg(F.expr("sum(weight) AS weight"), F.expr("sum(loop) AS loop"))
        )
        candidates = self.look_up(candidates, "option", volumes, option_volume="volume")
        candidates = self.look_up(
            candidates, "source", nodes, strength="strength", community="community"
        )
        # ``pull`` is the node-to-community edge weight minus its expectation under the null model.
        candidate_score = "struct(weight - strength * option_volume AS pull, option)"
        best_moves = candidates.groupBy("source", "strength", "community").agg(
            F.expr("sum(if(option = community, weight, 0)) AS inside"),
            F.expr("sum(loop) AS loop"),
            F.expr(
                f"max({candidate_score}) FILTER (WHERE option != community) AS best"
            ),
        )
        current_score = (
            f"inside - loop - strength * (volume - strength / {self.total_weight}D)"
        )
        new_community_id = (
            f"xxhash64(source, {seed}L)"  # An empty community, which scores 0.
        )
        # Stage the result, because size estimates would compound across checkpointed sweeps.
        scored_nodes = stage(
            self.look_up(best_moves, "community", volumes, volume="volume").selectExpr(
                "source AS node",
                "strength",
                "community",
                f"(greatest(best.pull, 0) - ({current_score})) / {self.total_weight}D AS gain",
                f"if(best.pull > 0, best.option, {new_community_id}) AS elsewhere",
                f"if(gain > {_EPSILON}D, elsewhere, community) AS wish",
                "inside - strength * volume AS surplus",
            )
        )
        surplus, best = scored_nodes.selectExpr(
            "sum(surplus)", "max(struct(gain, node))"
        ).first()
        return _CommunityAssignment(
            scored_nodes, surplus / self.total_weight, best.node, best.gain
        )

    def settle(self, nodes: DataFrame, seeds: Iterator[int]) -> _CommunityAssignment:
        """Run local-move sweeps until convergence, rejecting any that gain too little modularity.

        The highest-gain node always moves. After enough rejected sweeps it is the only node to
        move, which can't reduce modularity, so the loop terminates without an iteration limit.
        """
        current = self.assess(nodes, next(seeds))
        move_prob = MOVE_PROBABILITY
        while current.greatest_gain > _EPSILON:
            should_move = (uniform_draw(next(seeds), "node") < move_prob) | (
                F.col("node") == current.keenest
            )
            community = F.when(should_move, F.col("wish")).otherwise(F.col("community"))
            proposed = self.assess(
                current.nodes.withColumn("community", community), next(seeds)
            )
            # Moving only the best node would add twice its gain, so reject small improvements too.
            if proposed.modularity > current.modularity + current.greatest_gain:
                current = proposed
                move_prob = min(2 * move_prob, MOVE_PROBABILITY)
            else:
                move_prob /= 2
        return current

    def merged(self, nodes: DataFrame) -> "_Graph":
        """Return the coarsened graph with one node per community."""
        edges = self.look_up(self.links, "source", nodes, own="community")
        edges = self.look_up(edges, "target", nodes, other="community")
        coarse_edges = (
            edges.groupBy("own", "other")
            .sum("weight")
            .toDF("source", "target", "weight")
        )
        return _Graph(stage(coarse_edges), self.node_count, self.total_weight)


def find_communities(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return each ``node`` with its ``strength``, ``community`` and the overall ``modularity``.

    ``edges`` must have a positive ``weight``. Edge direction and self-loops are ignored. Each
    community is labelled with its minimum node ID.
    """
    edges = stage(add_reverse_edges(edges.filter("source != target")))
    graph = _Graph(
        edges, *edges.agg(F.count_distinct("source"), F.sum("weight")).first()
    )
    members = checkpoint(graph.alone())
    modularity = 0.0
    seeds = count(seed << 32)
    with cached(graph.links):
        while graph.node_count:
            assignment = graph.settle(members, seeds)
            members, modularity = assignment.nodes, assignment.modularity
            coarse_graph = graph.merged(members)
            coarse_assignment = coarse_graph.settle(coarse_graph.alone(), seeds)
            if coarse_assignment.modularity <= modularity + _EPSILON:
                break
            members = graph.look_up(
                members, "community", coarse_assignment.nodes, wider="community"
            )
            members = members.selectExpr("node", "strength", "wider AS community")

    labelled = with_aggregates(members, ["community"], name=F.min("node"))
    return labelled.select(
        "node",
        "strength",
        F.col("name").alias("community"),
        F.lit(modularity).alias("modularity"),
    )
