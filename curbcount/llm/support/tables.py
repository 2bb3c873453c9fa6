"""Utilities for reading corpus tables, building document keys and sampling training data."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcount.functions.draws import uniform_draw
from curbcount.operators.joins import broadcast_if_small
from curbcount.session import changed_settings, get_unset_defaults
from curbcount.sources.dataset import get_table_path

MAX_CLASSES = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``labels`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the third of the documents held out from all training. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def document_key(docs: DataFrame) -> Column:
    """Build a key from id and text hash that identifies documents despite duplicate or null ids."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("variant")
    )


def filter_by_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` by a ``semi`` or ``anti`` join on the ``key`` of a materialized DataFrame.

    The keys are counted first and broadcast if small enough, which avoids shuffling the texts.
    """
    keys = keys_df.select("key")
    return docs.join(
        broadcast_if_small(keys, keys.count()), document_key(docs) == keys["key"], how
    )


def staged_execution_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that configures Spark for steps that materialize their results.

    Unless the session overrides these settings, shuffle files are cleaned up as soon as a step
    ends, skewed join keys are always split, and Arrow batches are limited to a few megabytes.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    }
    return changed_settings(spark, get_unset_defaults(spark, settings))


def balanced_sample(
    df: DataFrame, label: Column, size: int, key_columns: Sequence[str]
) -> DataFrame:
    """Sample at most ``size`` rows, about equally from each non-null label that has enough rows.

    The random draw and ordering depend only on ``key_columns``, so retries give the same sample.
    """
    label = label.cast("string")
    counts = (
        df.filter(label.isNotNull())
        .groupBy(label)
        .count()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} different values")
    if not counts:
        return df.limit(0)
    fractions = F.map_from_arrays(
        F.lit([name for name, _ in counts]),
        F.lit([size / len(counts) / count for _, count in counts]),
    )
    scaled_draw = uniform_draw(0, *key_columns) / fractions[label]
    return df.filter(scaled_draw < 1).orderBy(scaled_draw, label).limit(size)
