"""Test graph algorithms against reference solutions and on difficult graph topologies."""

from itertools import product

import numpy as np
import pytest

from curbcount.operators import joins
from curbcount.operators.graph.communities import find_communities
from curbcount.operators.graph.components import with_connected_components
from curbcount.operators.graph.pagerank import pagerank
from curbcount.operators.graph.paths import compute_shortest_distances
from curbcount.plans.network import queries
from tests.rows import values
from tests.support import assert_same_rows, run_reference_sql

EDGE_SCHEMA = "source string, target string, weight long"


def _build_adjacency_matrix(edges) -> tuple[list[str], np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight, *_ in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    return nodes, weights


def _solve_pagerank(weights: np.ndarray) -> np.ndarray:
    num_nodes = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )


def _build_modularity_matrix(weights: np.ndarray) -> np.ndarray:
    normalized = (weights + weights.T) / (2 * weights.sum())
    return normalized - np.outer(normalized.sum(axis=0), normalized.sum(axis=0))


def _compute_modularity(modularity_matrix: np.ndarray, labels) -> float:
    return modularity_matrix[np.equal.outer(labels, labels)].sum()


def _search_max_modularity(modularity_matrix: np.ndarray) -> float:
    """Return the highest modularity found by single-node local search with random restarts."""
    rng = np.random.default_rng(0)
    max_modularity = 0.0
    off_diagonal = modularity_matrix - np.diag(np.diag(modularity_matrix))
    for _ in range(30):
        labels = rng.integers(10, size=len(modularity_matrix))
        for node in np.tile(rng.permutation(len(modularity_matrix)), 12):
            labels[node] = np.bincount(labels, off_diagonal[node], 10).argmax()
        max_modularity = max(
            max_modularity, _compute_modularity(modularity_matrix, labels)
        )
    return max_modularity


def test_flow_rank_matches_exact_pagerank(spark, data):
    nodes, weights = _build_adjacency_matrix(
        run_reference_sql(data, "tract_flows").fetchall()
    )
    ranks = queries.tract_flow_rank(spark, data).toPandas().sort_values("tract_id")
    assert list(ranks.tract_id) == nodes
    assert list(ranks.trips_out) == list(weights.sum(axis=1))
    assert list(ranks.trips_in) == list(weights.sum(axis=0))
    assert list(ranks.score) == pytest.approx(_solve_pagerank(weights), rel=2e-8)


@pytest.mark.parametrize(
    "links",
    [
        [("a", "a", 5)],
        [
            ("a", "b", 1),
            ("b", "a", 9),
            ("c", "a", 1),
            ("c", "d", 2),
            ("d", "d", 1),
            ("c", "e", 1),
        ],
    ],
    ids=["one node", "traps and a dead end"],
)
def test_pagerank_without_broadcasts(spark, spread_out, monkeypatch, links):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    scores = [
        row.score
        for row in sorted(pagerank(values(spark, EDGE_SCHEMA, links)).collect())
    ]
    assert scores == pytest.approx(
        _solve_pagerank(_build_adjacency_matrix(links)[1]), rel=2e-8
    )


def test_flow_communities_reach_near_optimal_modularity(spark, data):
    flows = [
        flow
        for flow in run_reference_sql(data, "tract_flows").fetchall()
        if flow[0] != flow[1]
    ]
    nodes, weights = _build_adjacency_matrix(flows)
    result = queries.flow_communities(spark, data).toPandas().sort_values("tract_id")
    assert list(result.tract_id) == nodes
    assert list(result.strength) == list((weights + weights.T).sum(axis=0))
    assert (
        result.groupby("community_id").tract_id.transform("min") == result.community_id
    ).all()
    modularity_matrix = _build_modularity_matrix(weights)
    (modularity,) = set(result.modularity)
    assert modularity == pytest.approx(
        _compute_modularity(modularity_matrix, result.community_id.factorize()[0])
    )
    assert modularity >= 0.9 * _search_max_modularity(modularity_matrix)


def test_communities_are_independent_of_row_order(spark):
    triangles = [(a, b, 5) for a, b in ("ab", "bc", "ca", "de", "ef", "fd")]
    edges = [*triangles, ("c", "d", 1), ("x", "y", 2), ("z", "z", 50)]
    for rows in (edges, edges[::-1]):
        result = sorted(find_communities(values(spark, EDGE_SCHEMA, rows)).collect())
        assert "".join(row.community for row in result) == "aaadddxx"


@pytest.mark.parametrize("spokes, between, by_hub", [(10, 7, 0.2407), (100, 50, 0.3)])
def test_connected_hubs_form_separate_communities(spark, spokes, between, by_hub):
    edges = [
        ("a", "b", between),
        *((hub, f"{hub}{i}", 1) for hub in "ab" for i in range(spokes)),
    ]
    assert (
        find_communities(values(spark, EDGE_SCHEMA, edges)).first().modularity
        >= by_hub - 1e-9
    )


@pytest.mark.parametrize("seed", range(3))
def test_modularity_is_near_optimal_on_small_random_graphs(spark, seed):
    random_edges = (
        np.random.default_rng(seed).integers([0, 0, 1], [7, 7, 9], (11, 3)).tolist()
    )
    edges = [(str(a), str(b), weight) for a, b, weight in random_edges if a != b]
    modularity_matrix = _build_modularity_matrix(_build_adjacency_matrix(edges)[1])
    assignments = product(*(range(node + 1) for node in range(len(modularity_matrix))))
    max_modularity = max(
        _compute_modularity(modularity_matrix, labels) for labels in assignments
    )
    assert (
        find_communities(values(spark, EDGE_SCHEMA, edges)).first().modularity
        >= 0.75 * max_modularity - 1e-9
    )


def test_connected_components_handle_long_chains(spark):
    chain = [(node, node + 1) for node in range(999) if node != 700]
    edges_df = values(spark, "source int, target int", [*chain, (5, 5), (1, 0)])
    result_df = with_connected_components(
        values(spark, "id int", [(n,) for n in range(1001)]), "id", edges_df
    )
    components = (
        result_df.toPandas().groupby("component").id.agg(["min", "max", "size"])
    )
    assert sorted(components.values.tolist()) == [
        [0, 700, 701],
        [701, 999, 299],
        [1000, 1000, 1],
    ]


def test_shortest_distances_prefer_lower_cost_over_fewer_hops(spark):
    edges = [(node, node + 1, 1.0) for node in range(12)] + [
        (0, 12, 20.0),
        (12, 0, 1),
        (50, 0, 1),
    ]
    distances_df = compute_shortest_distances(
        values(spark, "source int, target int, cost double", edges),
        values(spark, "node int", [(0,)]),
    )
    assert_same_rows(distances_df, [(node, float(node)) for node in range(13)])
