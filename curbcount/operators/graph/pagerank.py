"""Weighted PageRank (Page et al., 1999).

Teleportation and dangling nodes both distribute rank uniformly, so the scores are proportional to
the solution of y = 1 + M y, where M is the damped transition matrix. That solution is the Neumann
series 1 + M 1 + M M 1 + ... Rank sinks slow its convergence, so reduced rank extrapolation
(Eddy, 1979) estimates the remainder after every few terms.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.numeric import weighted_sum
from curbcount.operators.graph.nodes import join_nodes
from curbcount.operators.joins import union_all
from curbcount.operators.moments import product_sums, to_matrix
from curbcount.sources.workspace import cached, checkpoint

TERMS_PER_CYCLE = 12


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    """Sum the outgoing, incoming and self-loop edge weights for each node."""
    loop_weight = "if(source = target, weight, 0L)"
    endpoints = edges.selectExpr(
        f"stack(2, source, weight, 0L, {loop_weight}, target, 0L, weight, 0L)"
    )
    columns = ["node", "weight_out", "weight_in", "loop"]
    return endpoints.toDF(*columns).groupBy("node").sum(*columns[1:]).toDF(*columns)


def _compute_extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Return the term weights that minimize the residual, constrained to sum to 1."""
    differences = gram[:-1, :-1] - gram[:-1, -1:] - gram[-1:, :-1] + gram[-1, -1]
    weights = np.linalg.lstsq(differences, gram[-1, -1] - gram[:-1, -1], rcond=1e-15)[0]
    return np.append(weights, 1 - weights.sum())


def _run_cycle(
    state: DataFrame, transitions: DataFrame, node_count: int
) -> tuple[DataFrame, float]:
    """Run one extrapolation cycle and return the new state and its maximum absolute residual."""
    terms = [state.select("node", F.col("residual").alias("term"))]
    for _ in range(TERMS_PER_CYCLE):
        contributions = join_nodes(transitions, "source", terms[-1], node_count)
        by_target = contributions.groupBy(F.col("target").alias("node"))
        terms.append(checkpoint(by_target.agg(F.expr("sum(term * share) AS term"))))

    term_cols = [f"term_{index}" for index in range(len(terms))]
    dfs = [state.select("node", "value")]
    dfs += [
        term.withColumnRenamed("term", name) for term, name in zip(terms, term_cols)
    ]
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("value", *term_cols)
    ]
    node_terms = checkpoint(union_all(dfs).groupBy("node").agg(*sums))

    # Fall back to the plain partial sum, which always converges, if extrapolation does worse.
    candidates = [
        _compute_extrapolation_weights(
            to_matrix(node_terms.agg(product_sums(term_cols)).first()[0])
        )
    ]
    candidates.append(np.eye(len(term_cols))[-1])
    abs_residuals = [F.abs(weighted_sum(term_cols, weights)) for weights in candidates]
    norms = node_terms.agg(
        *(F.array(F.sum(col), F.max(col)) for col in abs_residuals)
    ).first()
    (_, max_residual), weights = min(zip(norms, candidates), key=lambda pair: pair[0])
    value = F.col("value") + weighted_sum(term_cols, 1 - weights.cumsum())
    residual = weighted_sum(term_cols, weights)
    return (
        node_terms.select("node", value.alias("value"), residual.alias("residual")),
        max_residual,
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each ``node`` with its ``weight_out``, ``weight_in`` and ``score``. Scores sum to 1.

    ``edges`` must have a positive bigint ``weight`` and should be materialized. Iteration stops
    when no residual exceeds ``tolerance``, which also bounds each value's relative error.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    # Self-loop contributions form a geometric series, so sum them in closed form.
    gain = 1 / (1 - F.expr("loop / greatest(weight_out, 1)") * damping)
    nodes = checkpoint(_compute_node_weights(edges).withColumn("gain", gain))
    node_count = nodes.count()
    out_edges = join_nodes(
        edges.filter("source != target"), "source", nodes, node_count
    )
    transition_weight = (F.expr("weight / weight_out * gain") * damping).alias("share")

    state = nodes.selectExpr("node", "0D AS value", "1D AS residual")
    max_residual = 1.0 if node_count else 0.0
    with cached(out_edges.select("source", "target", transition_weight)) as transitions:
        while max_residual > tolerance:
            state, max_residual = _run_cycle(state, transitions, node_count)
    ranks = nodes.join(state, "node").withColumn("value", F.expr("value * gain"))
    score = F.col("value") / ranks.agg(F.sum("value")).scalar()
    return ranks.select("node", "weight_out", "weight_in", score.alias("score"))
