"""Build demand, timing and demographic features for tracts with trips, and cluster the tracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.numeric import log_rate, stable_mean
from curbcount.operators.clustering import Segments, segment
from curbcount.operators.moments import Moments
from curbcount.plans.batch.trips import START
from curbcount.plans.reports.tracts import aggregate_annual_demand
from curbcount.sources.workspace import checkpoint

NUM_SEGMENTS = 5
NIGHT_STARTS, NIGHT_ENDS = 22, 5
_SATURDAY = 5


def build_segment_features(trips: DataFrame, census: DataFrame) -> DataFrame:
    """Build eight z-scored features from the clean layers for each populated tract with trips."""
    hour = F.hour(START)
    annual_demand = aggregate_annual_demand(
        trips,
        census,
        miles=stable_mean("trip_miles"),
        night=F.count_if((hour >= NIGHT_STARTS) | (hour < NIGHT_ENDS)) / F.count("*"),
        weekend=F.count_if(F.weekday(START) >= _SATURDAY) / F.count("*"),
    )
    feature_cols = {
        "z_demand": log_rate("trips_per_capita"),
        "z_miles": F.col("miles"),
        "z_night": F.col("night"),
        "z_weekend": F.col("weekend"),
        "z_transit": F.col("transit_share"),
        "z_no_car": F.col("no_car_share"),
        "z_children": F.col("children_share"),
        "z_bachelors": F.col("bachelors_rate"),
    }
    active_tracts = annual_demand.filter("trips_per_capita > 0").withColumns(
        feature_cols
    )
    tracts = checkpoint(active_tracts.select("tract_id", *feature_cols))
    return tracts.withColumns(
        dict(zip(feature_cols, Moments.of(tracts, list(feature_cols)).z_scores()))
    )


def cluster_tracts(
    features: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> Segments:
    """Cluster the output of ``build_segment_features``."""
    return segment(
        features, "tract_id", features.drop("tract_id").columns, num_segments, seed
    )
