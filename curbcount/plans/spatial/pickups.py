"""Validation of reported pickup tracts against the pickup coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.logic import first_failure
from curbcount.functions.numeric import is_finite
from curbcount.operators.columns import require_columns
from curbcount.operators.polygons import join_points_to_polygons
from curbcount.plans.batch.trips import PICKUP, parse_tract_id

LON, LAT = "pickup_longitude", "pickup_latitude"


def locate(raw_trips: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Find the tract containing each trip's pickup point and validate the reported tract against it.

    ``verdict`` is ``no_point``, ``outside`` (no boundary contains the point), ``recovered`` (no tract
    was reported), ``differs`` or ``agrees``. Where boundaries overlap, the lowest tract ID is used.
    """
    required_columns = ["trip_id", PICKUP, LON, LAT]
    require_columns(raw_trips, required_columns, "taxi trip")
    has_point = (is_finite(LON) & is_finite(LAT)).alias("has_point")
    # A single aggregation both resolves overlapping tracts and deduplicates trips.
    located_trips = (
        join_points_to_polygons(
            raw_trips.select(required_columns), LON, LAT, boundaries, "geoid10"
        )
        .groupBy("trip_id", PICKUP, has_point)
        .agg(F.min("geoid10").alias("located_tract"))
    )
    failed_check = first_failure(
        {
            "no_point": F.col("has_point"),
            "outside": F.isnotnull("located_tract"),
            "recovered": F.isnotnull(PICKUP),
            "differs": parse_tract_id(raw_trips, PICKUP) == F.col("located_tract"),
        }
    )
    return located_trips.withColumn(
        "verdict", F.coalesce(failed_check, F.lit("agrees"))
    ).drop("has_point")
