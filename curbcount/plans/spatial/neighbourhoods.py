"""Annual demand across adjacent tracts, whose boundaries share at least one point (queen contiguity)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.numeric import safe_divide
from curbcount.operators.adjacency import sum_over_neighbours, build_spanning_edges
from curbcount.operators.graph.components import with_connected_components
from curbcount.operators.joins import with_aggregates
from curbcount.operators.ranking import value_distribution
from curbcount.sources.workspace import checkpoint, stage

HIGH_DEMAND_QUANTILE = 0.75


def _materialise_mapped_tracts(
    annual_demand: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Join tracts with a non-null demand rate to their boundaries and materialise the result."""
    tracts_with_rate = annual_demand.filter(F.isnotnull("trips_per_capita"))
    tracts = tracts_with_rate.select(
        "tract_id", "trips_per_capita", "trip_count", "total_pop"
    )
    return stage(
        tracts.join(
            boundaries.selectExpr("geoid10 AS tract_id", "geometry"), "tract_id"
        )
    )


def smooth_demand(annual_demand: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each tract's demand rate, its neighbours' mean rate, and the rate pooled across both."""
    tracts = _materialise_mapped_tracts(annual_demand, boundaries)
    sum_columns = {
        "neighbours": F.lit(1),
        "nearby_rates": F.col("trips_per_capita"),
        "nearby_trips": F.col("trip_count"),
        "nearby_people": F.col("total_pop"),
    }
    neighbour_sums = sum_over_neighbours(
        tracts.withColumns(sum_columns), "tract_id", list(sum_columns)
    )
    pooled_rate = F.expr("(trip_count + nearby_trips) / (total_pop + nearby_people)")
    return (
        tracts.join(neighbour_sums, "tract_id", "left")
        .fillna(0, list(sum_columns))
        .select(
            "tract_id",
            "neighbours",
            "trips_per_capita",
            safe_divide("nearby_rates", "neighbours").alias("neighbour_mean"),
            pooled_rate.alias("pooled_per_capita"),
        )
    )


def find_hot_zones(
    annual_demand: DataFrame,
    boundaries: DataFrame,
    quantile: float = HIGH_DEMAND_QUANTILE,
) -> DataFrame:
    """Return each high-demand tract with the totals for its zone.

    A tract is high-demand if the fraction of tracts with a strictly lower rate is at least
    ``quantile``. A zone is a connected component of adjacent high-demand tracts.
    """
    tracts = _materialise_mapped_tracts(annual_demand, boundaries)
    rate_distribution = value_distribution(tracts, "trips_per_capita")
    high_rates = rate_distribution.filter(
        F.col("count_before") >= F.col("count_total") * quantile
    )
    threshold = high_rates.agg(F.min("trips_per_capita")).first()[0]
    top_tracts = tracts.filter(F.col("trips_per_capita") >= F.lit(threshold))
    components = with_connected_components(
        top_tracts.drop("geometry"),
        "tract_id",
        build_spanning_edges(top_tracts, "tract_id"),
    )
    zone_aggs = {
        "zone_id": F.min("tract_id"),
        "zone_tracts": F.count("*"),
        "zone_trips": F.sum("trip_count"),
        "zone_per_capita": F.sum("trip_count") / F.sum("total_pop"),
    }
    return with_aggregates(checkpoint(components), ["component"], **zone_aggs).select(
        "tract_id", *zone_aggs
    )
