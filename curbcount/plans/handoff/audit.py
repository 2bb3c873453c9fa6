"""Data quality checks for the demand table, beyond the type validation done at load time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.logic import all_failures, all_of
from curbcount.functions.numeric import finite_or_null, safe_divide
from curbcount.operators.joins import with_aggregates
from curbcount.plans.batch.census import CLEAN_COLUMNS, COUNT_COLUMNS, SHARE_DEFINITIONS
from curbcount.plans.handoff.validation import LINE_KEY
from curbcount.schemas import DEMAND_SCHEMA, DEMAND_KEY

RATE_TOLERANCE = 1e-6

_RATE_OPERANDS = {
    "trips_per_capita": ("trip_count", "total_pop"),
    "trips_per_household": ("trip_count", "households"),
    "avg_trip_total": ("total_revenue", "trip_count"),
}


def _matches_expected_rate(rate: str) -> Column:
    expected = finite_or_null(safe_divide(*_RATE_OPERANDS[rate]))
    return F.abs(finite_or_null(rate) - expected) <= RATE_TOLERANCE * F.abs(expected)


def audit_demand(demand: DataFrame) -> DataFrame:
    """Return the distinct rows that violate a rule, with the sorted rule names in ``broken_rules``.

    A row needs a valid ``key``, positive ``counts``, ``shares`` from 0 to 1 and ``rates`` that
    match their operands. Its key must be ``unique``, and its ``census`` values must be consistent
    across all rows for the tract.
    """
    census_values = F.struct(*(name for name in CLEAN_COLUMNS if name != "tract_id"))
    rows = demand.groupBy(DEMAND_SCHEMA.names).count()
    rows = with_aggregates(rows, DEMAND_KEY, with_key=F.sum("count"))
    rows = with_aggregates(
        rows, ["tract_id"], agree=F.min(census_values) == F.max(census_values)
    )
    rules = {
        "census": "tract_id IS NULL OR agree",
        "counts": all_of(f"{name} > 0" for name in ("trip_count", *COUNT_COLUMNS)),
        "key": F.col("tract_id").rlike(r"\A[0-9]{11}\z")
        & F.col("month").between(1, 12),
        "rates": all_of(map(_matches_expected_rate, _RATE_OPERANDS)),
        "shares": all_of(f"{name} BETWEEN 0 AND 1" for name in SHARE_DEFINITIONS),
        "unique": "tract_id IS NULL OR month IS NULL OR with_key = 1",
    }
    audited = rows.select(
        *DEMAND_SCHEMA.names, all_failures(rules).alias("broken_rules")
    )
    return audited.filter(F.size("broken_rules") > 0)


def trace_to_source_lines(violations: DataFrame, loaded_lines: DataFrame) -> DataFrame:
    """Return the source file and line number of each loaded row flagged by ``audit_demand``."""
    row_struct = F.struct(*DEMAND_SCHEMA.names).alias("content")
    lines = loaded_lines.select(row_struct, *LINE_KEY, *DEMAND_KEY)
    return lines.join(violations.select(row_struct, "broken_rules"), "content").drop(
        "content"
    )
