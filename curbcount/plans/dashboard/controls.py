"""Range filter controls shared by all views."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.logic import all_of

# The mean that each control filters on, after a view's marks have been aggregated.
RANGE_FILTER_MEASURES = {
    "income": "avg_median_income",
    "no_car": "avg_no_car_share",
    "transit": "avg_transit_share",
}

Bounds = Mapping[str, Column | float]


@dataclass(frozen=True)
class Controls:
    """Inclusive bounds for the range filters. Defaults match the dashboard's saved settings."""

    month_min: int = 1
    month_max: int = 12
    income_min: float = 10980.0
    income_max: float = 160833.0
    no_car_min: float = 0.01320361362056984
    no_car_max: float = 0.74773413897280971
    transit_min: float = 0.045104086353122595
    transit_max: float = 0.7142857142857143

    @property
    def bounds(self) -> dict[str, float]:
        """Filter bounds keyed by field name."""
        return dict(vars(self))


def filter_by_month_range(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Keep rows whose month is in range or null. This filter applies before aggregation."""
    month = F.col("month")
    return df.filter(
        month.between(bounds["month_min"], bounds["month_max"]) | month.isNull()
    )


def filter_by_measure_ranges(marks: DataFrame, bounds: Bounds) -> DataFrame:
    """Keep marks with all three filter measures in range. Null and NaN count as out of range."""
    return marks.filter(
        all_of(
            F.col(measure).between(bounds[f"{control}_min"], bounds[f"{control}_max"])
            for control, measure in RANGE_FILTER_MEASURES.items()
        )
    )


def fill_default_bounds(
    states: DataFrame, defaults: Controls = Controls()
) -> DataFrame:
    """Return each state's bounds, filling missing, null or NaN values from ``defaults``."""

    def bound_or_default(name: str, default: float) -> Column:
        if name not in states.columns:
            return F.lit(default)
        return F.when(F.isnull(name) | F.isnan(name), default).otherwise(F.col(name))

    return states.select(
        "state_id",
        *(
            bound_or_default(name, value).alias(name)
            for name, value in defaults.bounds.items()
        ),
    )
