"""Seeded sampling and resampling, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcount.functions.draws import poisson_count, uniform_draw
from curbcount.functions.numeric import has_multiple_values
from curbcount.operators.joins import join_null_safe, with_aggregates


def stratified_sample(
    df: DataFrame, key: str, by: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per stratum.

    Adds ``stratum_size`` and a design ``weight``. ``key`` must uniquely identify a row. For sample
    sizes up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies the
    limit before the shuffle, so no task receives a whole stratum.
    ``df`` is read twice, so materialise it first.
    """
    window = Window.partitionBy(*by).orderBy(uniform_draw(seed, key), key)
    sample = df.withColumn("_place", F.row_number().over(window)).filter(
        F.col("_place") <= sample_size
    )
    stratum_sizes = df.groupBy(*by).agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return join_null_safe(sample.drop("_place"), stratum_sizes, by).withColumn(
        "weight", weight
    )


def bootstrap_slopes(
    points: DataFrame, key: str, by: Sequence[str], num_resamples: int, seed: int = 0
) -> DataFrame:
    """Compute the least-squares ``slope`` of ``y`` on ``x`` per group and bootstrap resample.

    Uses the Poisson bootstrap (Chamandy et al., 2012): each point's counts are drawn independently,
    so resamples are aggregated without being materialised. Resamples with fewer than two distinct
    x values are dropped. ``key`` must uniquely identify a point within its group.
    ``points`` is read twice, so materialise it first.
    """
    non_null_points = points.dropna(subset=["x", "y"])
    centred = with_aggregates(
        non_null_points, by, mean_x=F.avg("x"), mean_y=F.avg("y")
    ).selectExpr(*by, f"xxhash64({key}) AS point", "x - mean_x AS x", "y - mean_y AS y")
    # Repartition explicitly, since the work per point is far larger than the input size suggests.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slope = F.try_divide(
        F.expr("sum(times) * sum(times * x * y) - sum(times * x) * sum(times * y)"),
        F.expr("sum(times) * sum(times * x * x) - sum(times * x) * sum(times * x)"),
    )
    return (
        centred.repartition(num_partitions, "point")
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples))))
        .withColumn("draw", uniform_draw(seed, "point", "resample"))
        .withColumn("times", poisson_count(F.col("draw")))
        .groupBy(*by, "resample")
        .agg(
            F.when(
                has_multiple_values(F.when(F.col("times") > 0, F.col("x"))), slope
            ).alias("slope")
        )
        .dropna(subset=["slope"])
    )
