"""Helpers for writing Parquet tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbcount.concurrency import run_concurrently
from curbcount.sources.files import join_path


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Snappy Parquet and return a DataFrame over the output."""
    df.write.parquet(path, mode="overwrite", compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_parquet_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], parent: str
) -> dict[str, DataFrame]:
    """Build independent tables concurrently, overwriting ``<parent>/<name>`` for each."""

    def write_table(name: str) -> DataFrame:
        return overwrite_parquet(builders[name](), join_path(parent, name))

    return dict(
        zip(
            builders,
            run_concurrently(spark, [partial(write_table, name) for name in builders]),
        )
    )
