"""Reproducible k-means segmentation built on MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.concurrency import run_concurrently
from curbcount.functions.numeric import stable_mean
from curbcount.sources.workspace import checkpoint

RESTARTS = 6


@dataclass(frozen=True)
class Segments:
    """Segment assignments and centroids, numbered from 1 in order of each segment's minimum key."""

    members: DataFrame  # The key, segment, segment_size and distance to the centroid.
    centres: DataFrame  # segment, segment_size and the mean of each feature.


def _with_clusters(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    seed: int,
    num_partitions: int,
) -> DataFrame:
    """Add ``prediction``, the row's cluster in the lowest-cost of several k-means runs."""
    feature_array = F.array(*features)
    grouped = df.groupBy(*features)
    distinct_points = checkpoint(
        grouped.agg(F.count("*").alias("count"), F.min(key).alias(key))
    )
    distinct_count = distinct_points.count()
    if distinct_count <= k:
        return df.withColumn("prediction", feature_array)

    # MLlib samples by position within a partition, so partition and sort by key for determinism.
    partitioned = distinct_points.repartition(num_partitions, key).sortWithinPartitions(
        key
    )
    training_df = checkpoint(
        partitioned.withColumn("features", array_to_vector(feature_array))
    )
    params = {"k": k, "weightCol": "count", "initSteps": k, "maxIter": 100}
    runs = [
        partial(KMeans(seed=seed * RESTARTS + restart, **params).fit, training_df)
        for restart in range(RESTARTS)
    ]
    best_model = min(
        run_concurrently(df.sparkSession, runs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(
        df.withColumn("features", array_to_vector(feature_array))
    )


def segment(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    seed: int = 0,
    num_partitions: int = 2,
) -> Segments:
    """Cluster rows into ``k`` segments, or one per distinct feature vector if there are fewer.

    ``df`` should be materialized. Random initialization depends on ``seed`` and on
    ``num_partitions``, which should scale with the row count.
    """
    predictions = _with_clusters(df, key, features, k, seed, num_partitions)
    clusters = predictions.groupBy("prediction").agg(
        F.min(key).alias("first_key"),
        F.count("*").alias("segment_size"),
        F.struct(*(stable_mean(name).alias(name) for name in features)).alias("centre"),
    )
    # There are at most ``k`` clusters, so they are safe to collect into one array and broadcast.
    cluster_struct = F.struct("first_key", "prediction", "segment_size", "centre")
    cluster_list = clusters.agg(
        F.sort_array(F.collect_list(cluster_struct)).alias("clusters")
    )
    numbered = cluster_list.select(F.posexplode("clusters")).selectExpr(
        "pos + 1 AS segment", "col.*"
    )
    centroids = checkpoint(numbered)
    distance = F.sqrt(
        sum((F.col(name) - F.col("centre")[name]) ** 2 for name in features)
    )
    members = predictions.join(F.broadcast(centroids), "prediction")
    return Segments(
        members.select(key, "segment", "segment_size", distance.alias("distance")),
        centroids.select("segment", "segment_size", "centre.*"),
    )
