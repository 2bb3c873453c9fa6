"""Census cleaning: filter to one county's valid tracts and derive eight demographic shares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from curbcount.functions.logic import Condition, all_of
from curbcount.functions.numeric import is_finite, stable_mean, truncate_to_count
from curbcount.functions.tract_codes import extract_tract_code
from curbcount.operators.columns import cast_incompatible_columns, require_columns
from curbcount.schemas import DEMAND_SCHEMA

COUNTY_FIPS = "17031"  # State and county FIPS prefix of the city's tract codes.

# Maps each share to its (numerator, denominator) census columns.
SHARE_DEFINITIONS = {
    "car_share": ("commuters_by_car_truck_van", "commuters_16_over"),
    "transit_share": ("commuters_by_public_transportation", "commuters_16_over"),
    "walk_share": ("walked_to_work", "commuters_16_over"),
    "work_home_share": ("worked_at_home", "workers_16_and_over"),
    "no_car_share": ("no_cars", "households"),
    "children_share": ("children", "total_pop"),
    "in_school_share": ("in_school", "total_pop"),
    "bachelors_rate": ("bachelors_degree_2", "total_pop"),
}
COUNT_COLUMNS = ("total_pop", "households", "commuters_16_over")
INCOME_COLUMNS = ("median_income", "income_per_capita")
DENOMINATOR_COLUMNS = sorted(
    {denominator for _, denominator in SHARE_DEFINITIONS.values()}
)
NUMERIC_COLUMNS = (
    *DENOMINATOR_COLUMNS,
    *(numerator for numerator, _ in SHARE_DEFINITIONS.values()),
    *INCOME_COLUMNS,
)
REQUIRED_COLUMNS = ("geo_id", *NUMERIC_COLUMNS)
CLEAN_COLUMNS = [
    name
    for name in DEMAND_SCHEMA.names
    if name in ("tract_id", *COUNT_COLUMNS, *SHARE_DEFINITIONS, *INCOME_COLUMNS)
]


def with_shares(raw_census: DataFrame) -> DataFrame:
    """Cast numeric columns to double and add the shares and a nullable ``tract_id`` to each row."""
    require_columns(raw_census, REQUIRED_COLUMNS, "census")
    shares = {
        name: F.try_divide(numerator, denominator)
        for name, (numerator, denominator) in SHARE_DEFINITIONS.items()
    }
    typed_census = cast_incompatible_columns(
        raw_census, NUMERIC_COLUMNS, DoubleType, "double"
    )
    return typed_census.withColumns(
        {"tract_id": extract_tract_code("geo_id"), **shares}
    )


def denominator_checks() -> dict[str, Condition]:
    """Return checks that each denominator is positive and not NaN, in alphabetical order."""
    return {name: f"{name} > 0 AND NOT isnan({name})" for name in DENOMINATOR_COLUMNS}


def share_checks() -> dict[str, Condition]:
    """Return checks that each share is in the range [0, 1], in alphabetical order."""
    return {name: f"{name} >= 0 AND {name} <= 1" for name in sorted(SHARE_DEFINITIONS)}


def census_checks(county: str = COUNTY_FIPS) -> dict[str, Condition]:
    """Return the ordered validation checks for ``with_shares`` output, keyed by failure reason."""
    return {
        "bad_geo_id": "tract_id IS NOT NULL",
        "other_county": F.startswith("tract_id", F.lit(county)),
        "denominator": all_of(denominator_checks().values()),
        "share": all_of(share_checks().values()),
    }


def prepare_census(raw_census: DataFrame, county: str = COUNTY_FIPS) -> DataFrame:
    """Build the clean census layer. Incomes are not validated and tracts are not deduplicated."""
    valid_census = with_shares(raw_census).filter(
        all_of(census_checks(county).values())
    )
    counts = {name: truncate_to_count(name) for name in COUNT_COLUMNS}
    return valid_census.withColumns(counts).selectExpr(*CLEAN_COLUMNS)


def build_tract_profiles(census: DataFrame) -> DataFrame:
    """Aggregate the clean layer to one row per tract, so reports don't double-count residents.

    Multiple rows for a tract are averaged. Non-finite or non-positive incomes are the publisher's
    sentinel values and are treated as null.
    """
    metric_cols = [
        name for name in CLEAN_COLUMNS if name not in ("tract_id", "commuters_16_over")
    ]
    valid_incomes = {
        name: F.when(is_finite(name) & (F.col(name) > 0), F.col(name))
        for name in INCOME_COLUMNS
    }
    by_tract = census.withColumns(valid_incomes).groupBy("tract_id")
    return by_tract.agg(*(stable_mean(name).alias(name) for name in metric_cols))


def count_rows_per_tract(census: DataFrame) -> DataFrame:
    """Count each tract's rows in the clean layer as ``census_rows``."""
    return census.groupBy("tract_id").agg(F.count("*").alias("census_rows"))
