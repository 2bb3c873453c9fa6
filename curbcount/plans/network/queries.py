"""Entry points that run the network reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbcount.plans.network import analysis
from curbcount.plans.network.flows import (
    aggregate_flows,
    compute_net_flow,
    with_origin_share,
)
from curbcount.plans.study import Scope, StudyTables
from curbcount.sources.dataset import Dataset


def _load_flows(data: StudyTables) -> DataFrame:
    return aggregate_flows(data.accepted_trips())


def tract_flows(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return trip count, revenue and travel time for each origin-destination pair of tracts."""
    return with_origin_share(_load_flows(StudyTables(spark, data_dir, scope)))


def tract_net_flow(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compare monthly drop-offs with pickups to find tracts that taxis leave without a passenger."""
    data = StudyTables(spark, data_dir, scope)
    return compute_net_flow(data.accepted_trips(), data.clean_census())


def tract_flow_rank(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Score tracts by their PageRank in the trip network."""
    return analysis.compute_pagerank(_load_flows(StudyTables(spark, data_dir, scope)))


def travel_time_from_hub(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the shortest direct or multi-hop travel times from the busiest tract to the others."""
    return analysis.compute_travel_times_from_hub(
        _load_flows(StudyTables(spark, data_dir, scope))
    )


def balance_trip_flows(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Rescale flows to account for trips with one suppressed tract."""
    return analysis.balance_flows(Dataset(spark, data_dir).trips(), scope.rules)


def flow_communities(
    spark: SparkSession, data_dir: str, seed: int = 0, scope: Scope = Scope()
) -> DataFrame:
    """Assign tracts to travel communities and report the resulting modularity."""
    return analysis.detect_travel_communities(
        _load_flows(StudyTables(spark, data_dir, scope)), seed
    )
