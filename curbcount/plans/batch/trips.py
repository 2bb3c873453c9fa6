"""Validate and clean raw taxi trips.

Validation rules are named conditions, so batch cleaning, quality reports and streaming jobs all
apply the same checks. Cleaning is one filter and one projection, with no shuffle.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from curbcount.functions.logic import Condition, all_of
from curbcount.functions.numeric import is_finite, safe_divide
from curbcount.functions.periods import in_year
from curbcount.functions.tract_codes import (
    is_tract_number,
    parse_tract_number,
    tract_code,
)
from curbcount.operators.columns import cast_incompatible_columns, require_columns

START = "trip_start_timestamp"
PICKUP = "pickup_census_tract"
DROPOFF = "dropoff_census_tract"
MEASURES = ("trip_seconds", "trip_miles", "fare", "tips", "trip_total")
REQUIRED_COLUMNS = (START, PICKUP, DROPOFF, *MEASURES)
CLEAN_COLUMNS = ("tract_id", START, "month", *MEASURES, "tip_rate")

SPEED_MPH_EXPR = "try_divide(trip_miles, trip_seconds / 3600D)"


@dataclass(frozen=True)
class TripRules:
    """Validation settings: the year to keep (``None`` for all) and exclusive outlier thresholds."""

    year: int | None = 2017
    max_seconds: float = 14_400
    max_miles: float = 100
    max_total: float = 500
    min_mph: float = 1
    max_mph: float = 80
    finite_tips: bool = (
        False  # Tips have no upper limit, so if False, NaN propagates to the mean tip rate.
    )

    @property
    def ceilings(self) -> dict[str, float]:
        """Upper limits keyed by source column name."""
        return {
            "trip_seconds": self.max_seconds,
            "trip_miles": self.max_miles,
            "trip_total": self.max_total,
        }

    def with_limits_at(self, percent: float) -> "TripRules":
        """Return a copy with the four upper limits scaled to ``percent`` of their current values."""
        limit_fields = ("max_seconds", "max_miles", "max_total", "max_mph")
        return replace(
            self, **{name: getattr(self, name) * percent / 100 for name in limit_fields}
        )


def cast_start_timestamp(raw_trips: DataFrame) -> DataFrame:
    """Cast the trip start to a timestamp. Dates and strings become ``timestamp_ntz``."""
    require_columns(raw_trips, [START], "taxi trip")
    return cast_incompatible_columns(
        raw_trips, [START], TimestampType | TimestampNTZType, "timestamp_ntz"
    )


def cast_trip_columns(raw_trips: DataFrame) -> DataFrame:
    """Check that the required columns exist, and cast the start and measure columns as needed."""
    require_columns(raw_trips, REQUIRED_COLUMNS, "taxi trip")
    return cast_incompatible_columns(
        cast_start_timestamp(raw_trips), MEASURES, NumericType, "double"
    )


def tract_number(trips: DataFrame, column_name: str) -> Column:
    """Convert a numeric or string tract column to an integer."""
    is_string = isinstance(trips.schema[column_name].dataType, StringType)
    return (
        parse_tract_number(column_name)
        if is_string
        else F.expr(f"try_cast({column_name} AS BIGINT)")
    )


def parse_tract_id(trips: DataFrame, column_name: str) -> Column:
    """Parse a tract column into an 11-digit code, or null if the value is missing or invalid."""
    number = tract_number(trips, column_name)
    return F.when(is_tract_number(number), tract_code(number))


def build_rule_conditions(
    typed_trips: DataFrame, rules: TripRules = TripRules()
) -> dict[str, Condition]:
    """Return ordered, named conditions for ``cast_trip_columns`` output. Null counts as a failure."""
    speed = F.expr(SPEED_MPH_EXPR)
    valid_amounts = "fare >= 0 AND tips >= 0 AND trip_total > 0 AND trip_total >= fare"
    return {
        "tracts": f"{PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL",
        "year": (
            F.isnotnull(START) if rules.year is None else in_year(START, rules.year)
        ),
        "positive": "trip_seconds > 0 AND trip_miles > 0",
        "money": (
            all_of([valid_amounts, is_finite("tips")])
            if rules.finite_tips
            else valid_amounts
        ),
        "limits": all_of(F.col(name) < limit for name, limit in rules.ceilings.items()),
        "speed": (speed > rules.min_mph) & (speed < rules.max_mph),
        "tract_code": is_tract_number(tract_number(typed_trips, PICKUP)),
    }


def accepted_trips(raw_trips: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Return trips that pass every rule, with the cleaned columns and all other source columns."""
    typed_trips = cast_trip_columns(raw_trips)
    measures = {name: F.expr(f"double({name})") for name in MEASURES}
    derived = {
        "tract_id": tract_code(tract_number(typed_trips, PICKUP)),
        "month": F.month(START),
        "tip_rate": safe_divide("tips", "fare"),
    }
    return typed_trips.filter(
        all_of(build_rule_conditions(typed_trips, rules).values())
    ).withColumns(measures | derived)


def prepare_trips(raw_trips: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Build the clean trip layer: ``CLEAN_COLUMNS`` for each valid trip, without deduplication."""
    return accepted_trips(raw_trips, rules).selectExpr(*CLEAN_COLUMNS)
