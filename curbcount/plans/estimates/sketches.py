"""Estimates from mergeable sketches. Each task sketches its trips; only sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.numeric import finite_or_null
from curbcount.plans.network.flows import ROUTE_KEY, filter_routed_trips
from curbcount.schemas import DEMAND_KEY

QUANTILE_MEASURES = ("trip_seconds", "trip_miles", "trip_total", "tip_rate")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A KLL sketch of this size has a rank error of at most 0.00036 with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# 2^13 registers give a standard error of 1.2%.
HLL_BITS = 13

# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the total count.
_FREQUENCY_ERROR_FACTOR = 3.5

# Merge partial sketches into this many groups first, so no single task has to merge them all.
_NUM_MERGE_GROUPS = 256


def _get_merge_group() -> Column:
    return (F.spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")


def estimate_monthly_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly quantiles of each measure's finite values, without interpolation."""
    measures = list(QUANTILE_MEASURES)
    sketches = [
        F.kll_sketch_agg_double(finite_or_null(m), QUANTILE_SKETCH_SIZE).alias(m)
        for m in measures
    ]
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), estimates)
    value_count = F.kll_sketch_get_n_double("sketch")
    return (
        trips.select("month", _get_merge_group(), *measures)
        .groupBy("month", "merge_group")
        .agg(*sketches)
        .unpivot("month", measures, "measure", "sketch")
        .groupBy("month", "measure")
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            "*",
            F.explode(F.when(value_count > 0, by_percentile)).alias(
                "percent", "estimate"
            ),
        )
        .select(
            "month", "measure", "percent", value_count.alias("value_count"), "estimate"
        )
    )


def estimate_distinct_taxis(accepted_trips: DataFrame) -> DataFrame:
    """Estimate distinct taxis per tract and month. Month 0 is the yearly rollup of the sketches."""
    # Hash the ID because the sketch skips empty strings and a number is cheaper to process.
    taxi_hash = F.when(F.isnotnull("taxi_id"), F.xxhash64("taxi_id")).alias("taxi")
    monthly_sketches = (
        accepted_trips.select(*DEMAND_KEY, taxi_hash)
        .groupBy(DEMAND_KEY)
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg("taxi", HLL_BITS).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn("month", F.explode(F.array("month", F.lit(0))))
        .groupBy(DEMAND_KEY)
        .agg(
            F.sum("trips").alias("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("taxis"),
        )
    )


def find_frequent_flows(
    accepted_trips: DataFrame, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Find every tract pair that accounts for at least ``min_share`` of all trips.

    Counts are accurate to within ``max_error`` times the total trip count, so pairs with a share as
    low as ``min_share - 2 * max_error`` may also be returned.
    """
    if not 0 < max_error < min_share / 2:
        raise ValueError("the error must be positive and below half the share")
    num_counters = math.ceil(_FREQUENCY_ERROR_FACTOR / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    partial_sketches = (
        filter_routed_trips(accepted_trips)
        .select(F.concat_ws(" ", *ROUTE_KEY).alias("route"), _get_merge_group())
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("trips"),
            F.expr(f"approx_top_k_accumulate(route, {num_counters})").alias("sketch"),
        )
    )
    # Group by a constant so empty input returns no rows; a global merge would fail on it.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("trips").alias("total_trips"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    return (
        merged.selectExpr(
            "total_trips", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(F.col("count") >= F.col("total_trips") * (min_share - max_error))
        .selectExpr(
            "split_part(item, ' ', 1) AS origin",
            "split_part(item, ' ', 2) AS destination",
            "count AS estimated_trips",
            "total_trips",
        )
    )
