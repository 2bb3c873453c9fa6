"""Helpers for building small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key id variant size count words hashes seed at item score spans kept host label chunk word"
    " _text shingles class first row start end toxic tokenizer n_docs batch part a.b"
).split()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples.

    Adds ``n_chars``, plus ``CONFLICTING_COLUMNS`` to expose column name collisions.
    """
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    extra_columns = {name: F.lit("other") for name in CONFLICTING_COLUMNS}
    text_length = F.length("text").cast("long")
    return make_partitioned_df(spark, table).withColumns(
        {"n_chars": text_length, **extra_columns}
    )


def make_partitioned_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a checkpointed DataFrame with three partitions."""
    return spark.createDataFrame(table).repartition(3).checkpoint()


def random_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list:
    """Generate ``count`` random words of three to eight letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]
