"""Registry for looking up the library's queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from curbcount.plans.batch import queries as batch
from curbcount.plans.corrections import queries as corrections
from curbcount.plans.dashboard import queries as dashboard
from curbcount.plans.estimates import queries as estimates
from curbcount.plans.handoff import queries as handoff
from curbcount.plans.models import queries as models
from curbcount.plans.network import queries as network
from curbcount.plans.quality import queries as quality
from curbcount.plans.reports import queries as reports
from curbcount.plans.spatial import queries as spatial
from curbcount.streaming import queries as streaming

_QUERY_MODULES = (
    batch,
    handoff,
    dashboard,
    quality,
    corrections,
    reports,
    spatial,
    network,
    estimates,
    models,
    streaming,
)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in the ``queries`` modules whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the packaged SQL files, keyed by the name of the result each computes."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def build_reference_sql(name: str) -> str:
    """Build the DuckDB query for the named result. It expects the input tables to exist as views.

    Each SQL file declares its dependencies in a ``-- uses:`` line; these are included as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files()[cte_name].read_text()
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
