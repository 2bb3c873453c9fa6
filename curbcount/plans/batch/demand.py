"""The demand table: pickups per tract and month, joined with the tract's census attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.numeric import safe_divide
from curbcount.functions.tract_codes import tract_code
from curbcount.plans.batch.census import COUNTY_FIPS, prepare_census
from curbcount.plans.batch.trips import PICKUP, TripRules, accepted_trips, tract_number
from curbcount.schemas import DEMAND_SCHEMA, DEMAND_KEY

# Aggregate expressions over clean trips. The tip rate is a mean of rates, not a pooled rate.
TRIP_MEASURES = {
    "trip_count": "count(*)",
    "total_revenue": "sum(trip_total)",
    "avg_trip_miles": "avg(trip_miles)",
    "avg_trip_minutes": "avg(trip_seconds) / 60",
    "avg_trip_total": "avg(trip_total)",
    "avg_tip_rate": "avg(tip_rate)",
}


def trip_measures(*names: str) -> list[Column]:
    """Return the named aggregate expressions from ``TRIP_MEASURES``."""
    return [F.expr(f"{TRIP_MEASURES[name]} AS {name}") for name in names]


def count_active_months() -> Column:
    """Count a group's distinct months, using a bitmask to avoid the shuffle of a distinct count."""
    return F.expr("bit_count(bit_or(shiftleft(1, month))) AS active_months")


def aggregate_monthly_demand(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate clean trips by tract, month and the ``by`` columns.

    All measures support partial aggregation, so each task shuffles one row per group despite skew.
    """
    return trips.groupBy(*by, *DEMAND_KEY).agg(*trip_measures(*TRIP_MEASURES))


def with_demand_rates(tracts: DataFrame) -> DataFrame:
    """Add trips per resident and per household."""
    return tracts.withColumns(
        {
            "trips_per_capita": safe_divide("trip_count", "total_pop"),
            "trips_per_household": safe_divide("trip_count", "households"),
        }
    )


def join_census(
    monthly_demand: DataFrame, census: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join monthly demand to the clean census layer, giving one demand row per matching census row.

    Trips are aggregated before this join, so neither side grows with trip volume.
    """
    return with_demand_rates(monthly_demand.join(census, "tract_id")).selectExpr(
        *by, *DEMAND_SCHEMA.names
    )


def build_demand_table(
    raw_trips: DataFrame,
    raw_census: DataFrame,
    rules: TripRules = TripRules(),
    county: str = COUNTY_FIPS,
) -> DataFrame:
    """Build the 23-column demand table from raw inputs. Months without trips are omitted."""
    # Group by the numeric tract ID and format it afterwards to avoid building a string per trip.
    trips = accepted_trips(raw_trips, rules).withColumn(
        "tract_id", tract_number(raw_trips, PICKUP)
    )
    monthly_demand = aggregate_monthly_demand(trips).withColumn(
        "tract_id", tract_code("tract_id")
    )
    return join_census(monthly_demand, prepare_census(raw_census, county))
