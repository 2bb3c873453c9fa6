"""Named aggregate expressions for the demand measures that the views display.

``avg_x`` and ``sum_x`` are unweighted across rows, so a summed population counts a tract once per
month present, and ``avg_trip_miles`` is a mean of monthly means.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcount.functions.numeric import stable_mean
from curbcount.schemas import DEMAND_SCHEMA

# Expressions to sum for measures whose source can't be derived from their name.
_SUM_EXPRESSIONS = {
    "demand_rows": "1",
    "trips": "trip_count",
    "tract_id_sum": "try_cast(tract_id AS BIGINT)",
}


def _is_mean(name: str) -> bool:
    return name.startswith("avg_")


def _get_source_expression(name: str) -> str:
    return (
        name
        if name in DEMAND_SCHEMA.names
        else _SUM_EXPRESSIONS.get(name, name.partition("_")[2])
    )


def measure(name: str) -> Column:
    """Return the aggregate expression that computes the named measure over demand rows."""
    if _is_mean(name):
        return stable_mean(_get_source_expression(name)).alias(name)
    return F.expr(f"try_sum({_get_source_expression(name)}) AS {name}")


def build_mergeable_aggregates(names: Sequence[str]) -> list[Column]:
    """Return partial aggregates: the named measures plus a non-null count for each mean."""
    count_exprs = (
        f"count({_get_source_expression(name)}) AS {name}_count"
        for name in names
        if _is_mean(name)
    )
    return [*map(measure, names), *map(F.expr, count_exprs)]


def merged_measure(name: str) -> Column:
    """Return the aggregate that merges a measure's partials from ``build_mergeable_aggregates``."""
    if _is_mean(name):
        return stable_mean(name, weight=f"{name}_count").alias(name)
    return F.expr(f"try_sum({name}) AS {name}")
