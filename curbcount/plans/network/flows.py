"""Tract-to-tract flows, built from accepted trips, which still have the drop-off column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.numeric import safe_divide
from curbcount.operators.columns import explode_variants
from curbcount.operators.joins import with_aggregates
from curbcount.plans.batch.census import build_tract_profiles
from curbcount.plans.batch.demand import trip_measures
from curbcount.plans.batch.trips import DROPOFF, parse_tract_id
from curbcount.schemas import DEMAND_KEY
from curbcount.sources.workspace import stage

ROUTE_KEY = ["origin", "destination"]


def with_route(accepted: DataFrame) -> DataFrame:
    """Add origin and destination tract codes. The destination is null for an invalid drop-off code."""
    endpoint_cols = {
        "origin": F.col("tract_id"),
        "destination": parse_tract_id(accepted, DROPOFF),
    }
    return accepted.withColumns(endpoint_cols)


def filter_routed_trips(accepted: DataFrame) -> DataFrame:
    """Return trips with valid origin and destination tract codes."""
    return with_route(accepted).filter(F.isnotnull("destination"))


def aggregate_flows(accepted: DataFrame) -> DataFrame:
    """Aggregate trips to one row per observed origin-destination pair, including same-tract pairs."""
    measures = trip_measures(
        "trip_count", "total_revenue", "avg_trip_miles", "avg_trip_minutes"
    )
    flows = filter_routed_trips(accepted).groupBy(ROUTE_KEY).agg(*measures)
    return flows.withColumnsRenamed({"trip_count": "trips", "total_revenue": "revenue"})


def with_origin_share(flows: DataFrame) -> DataFrame:
    """Add each flow's share of all trips from its origin."""
    flows_with_totals = with_aggregates(
        stage(flows), ["origin"], origin_trips=F.sum("trips")
    )
    return flows_with_totals.selectExpr(
        *flows.columns, "trips / origin_trips AS origin_share"
    )


def compute_net_flow(accepted: DataFrame, census: DataFrame) -> DataFrame:
    """Compare drop-off and pickup counts per census tract and trip start month."""
    exploded_endpoints = explode_variants(
        {"tract_id": F.col(endpoint), "is_pickup": endpoint == "origin"}
        for endpoint in ROUTE_KEY
    )
    is_pickup = F.col("is_pickup")
    counts = (
        with_route(accepted)
        .select(
            "month", F.expr("origin = destination AS is_internal"), exploded_endpoints
        )
        .groupBy(DEMAND_KEY)
        .agg(
            F.count_if(is_pickup).alias("pickups"),
            F.count_if(~is_pickup).alias("dropoffs"),
            F.count_if(is_pickup & F.col("is_internal")).alias("internal_trips"),
        )
    )
    return counts.join(build_tract_profiles(census), "tract_id").select(
        *counts.columns,
        F.expr("dropoffs - pickups").alias("net_inflow"),
        F.expr("(dropoffs - pickups) / (dropoffs + pickups)").alias("imbalance"),
        safe_divide("dropoffs", "total_pop").alias("dropoffs_per_capita"),
    )
