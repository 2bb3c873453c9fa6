"""Graph analyses of the flow table. Trips are scanned once; iterations read only aggregated flows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.logic import all_of
from curbcount.functions.tract_codes import tract_code
from curbcount.operators.graph.balancing import balance_edge_weights
from curbcount.operators.graph.communities import find_communities
from curbcount.operators.graph.pagerank import pagerank
from curbcount.operators.graph.paths import compute_shortest_distances
from curbcount.plans.batch.trips import (
    DROPOFF,
    PICKUP,
    TripRules,
    build_rule_conditions,
    parse_tract_id,
    cast_trip_columns,
)
from curbcount.sources.workspace import checkpoint, stage

BALANCING_ITERATIONS = 10


def _build_edges(flows: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert flows to edges with numeric tract IDs, which join and group faster than strings."""
    endpoint_exprs = "bigint(origin) AS source", "bigint(destination) AS target"
    return flows.selectExpr(*endpoint_exprs, "trips AS weight", *extra_exprs)


def compute_pagerank(flows: DataFrame) -> DataFrame:
    """Return each tract's PageRank in the trip network, with its outbound and inbound trip counts."""
    return pagerank(stage(_build_edges(flows))).select(
        tract_code("node").alias("tract_id"),
        F.col("weight_out").alias("trips_out"),
        F.col("weight_in").alias("trips_in"),
        "score",
    )


def compute_travel_times_from_hub(flows: DataFrame) -> DataFrame:
    """Compute the shortest travel time from the busiest origin to each reachable tract."""
    edges = stage(_build_edges(flows, "avg_trip_minutes AS cost"))
    origins = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("trips")
    )
    hub = checkpoint(origins.orderBy(F.desc("trips"), "node").limit(1).select("node"))
    outbound_edges = edges.filter(
        (F.col("source") == hub.scalar()) & (F.col("source") != F.col("target"))
    )
    direct_times = outbound_edges.selectExpr("target AS node", "cost AS direct_minutes")
    travel_times = compute_shortest_distances(edges, hub).join(
        direct_times, "node", "left"
    )
    return travel_times.select(
        tract_code("node").alias("tract_id"),
        tract_code(hub.scalar()).alias("hub_id"),
        F.col("distance").alias("minutes"),
        "direct_minutes",
    )


def detect_travel_communities(flows: DataFrame, seed: int = 0) -> DataFrame:
    """Group tracts into communities whose trips are mostly internal."""
    return find_communities(_build_edges(flows), seed).select(
        tract_code("node").alias("tract_id"),
        "strength",
        tract_code("community").alias("community_id"),
        "modularity",
    )


def balance_flows(
    raw_trips: DataFrame,
    rules: TripRules = TripRules(),
    iterations: int = BALANCING_ITERATIONS,
) -> DataFrame:
    """Scale up flows to account for otherwise valid trips that are missing one of their two tracts."""
    trips = cast_trip_columns(raw_trips)
    conditions = build_rule_conditions(trips, rules)
    passes_non_tract_rules = all_of(
        c for name, c in conditions.items() if name not in ("tracts", "tract_code")
    )
    endpoint_cols = parse_tract_id(trips, PICKUP).alias("origin"), parse_tract_id(
        trips, DROPOFF
    ).alias("destination")
    edges = stage(
        _build_edges(
            trips.filter(passes_non_tract_rules)
            .groupBy(*endpoint_cols)
            .agg(F.count("*").alias("trips"))
        )
    )

    def sum_weights_by(endpoint: str) -> DataFrame:
        by_node = edges.groupBy(F.col(endpoint).alias("node"))
        return checkpoint(by_node.agg(F.sum("weight").alias("total")))

    return balance_edge_weights(
        edges.dropna(), sum_weights_by("source"), sum_weights_by("target"), iterations
    ).select(
        tract_code("source").alias("origin"),
        tract_code("target").alias("destination"),
        F.col("weight").alias("trips"),
        F.col("balanced").alias("balanced_trips"),
    )
