"""Helpers for comparing results and running reference SQL against a data directory."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from curbcount.registry import build_reference_sql


def run_reference_sql(
    data_dir: Path | str, query_name: str
) -> duckdb.DuckDBPyConnection:
    """Run the named reference query in DuckDB against the tables in a data directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_glob}')"
        )
    # DuckDB's data skipping relies on Parquet statistics, which exclude NaN.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    return connection.execute(build_reference_sql(query_name))


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | tuple)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats use a tolerance."""
    actual, expected = (
        sorted(
            map(
                _normalise_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"


def assert_matches_sql(
    actual: DataFrame, data_dir: Path | str, query_name: str
) -> None:
    """Assert that columns and rows match the named reference query run on the data directory."""
    expected = run_reference_sql(data_dir, query_name)
    assert actual.columns == [column[0] for column in expected.description]
    assert_same_rows(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan in Spark's "formatted" explain mode."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_sql_accepted_trips(data_dir: Path | str) -> pd.DataFrame:
    """Return all columns of the trips accepted by the reference SQL."""
    return run_reference_sql(data_dir, "judged_trips").df().query("accepted")
