"""Helpers for validating, casting and reshaping DataFrame columns."""

import json
from collections.abc import Iterable, Mapping
from types import UnionType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def require_columns(df: DataFrame, required: Iterable[str], dataset: str) -> None:
    """Raise a ``ValueError`` naming the dataset and any missing columns (case-sensitive)."""
    missing = [name for name in sorted(required) if name not in df.columns]
    if missing:
        raise ValueError(
            f"the {dataset} dataset lacks required columns: {', '.join(missing)}"
        )


def cast_incompatible_columns(
    df: DataFrame,
    columns: Iterable[str],
    accepted_types: type | UnionType,
    target_type: str,
) -> DataFrame:
    """Cast any of ``columns`` not of an accepted type. Values that fail to cast become null.

    Compatible columns are left unchanged to preserve predicate pushdown.
    """
    incompatible = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, accepted_types)
    ]
    casts = {name: F.col(name).try_cast(target_type) for name in incompatible}
    return df.withColumns(casts) if casts else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Generate one row per variant, a mapping of column names to expressions or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as model coefficients, as a literal in the query plan.

    Unlike ``createDataFrame``, this needs no Python workers on the executors.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_literal = F.from_json(F.lit(json.dumps(list(rows))), ArrayType(struct_type))
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))
