"""Helpers for combining predicates, given as columns or SQL strings as in ``DataFrame.where``."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Condition = Column | str


def all_of(conditions: Iterable[Condition]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    conditions = list(conditions)
    sql_exprs = [
        f"({condition})" for condition in conditions if isinstance(condition, str)
    ]
    columns = [condition for condition in conditions if not isinstance(condition, str)]
    return reduce(operator.and_, columns, F.expr(" AND ".join(sql_exprs) or "true"))


def is_false_or_null(condition: Condition) -> Column:
    """Return true where ``condition`` is false or null, i.e. for rows a filter would drop."""
    return ~(F.expr(condition) if isinstance(condition, str) else condition).eqNullSafe(
        True
    )


def first_failure(checks: Mapping[str, Condition]) -> Column:
    """Return the name of the first failed check, or null if all pass."""
    return F.coalesce(
        *(F.when(is_false_or_null(check), name) for name, check in checks.items())
    )


def all_failures(checks: Mapping[str, Condition]) -> Column:
    """Return the names of all failed checks, in the order given."""
    return F.array_compact(
        F.array(
            *(F.when(is_false_or_null(check), name) for name, check in checks.items())
        )
    )
