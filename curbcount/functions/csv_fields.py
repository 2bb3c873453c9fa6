"""Strict parsing and validation of CSV fields.

Spark's CSV reader tolerates stray quotes, accepts fractional values in integer columns and supports
only one null token, so a load that must reject malformed lines can't rely on it.
"""

from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    NumericType,
    StructType,
    VarcharType,
)

from curbcount.functions.numeric import is_finite

# Values parsed as null, whether or not they are quoted.
NULL_TOKENS = ("", "NULL", "null")

# Possessive quantifiers keep matching time linear and stack depth constant for any line length.
_FIELD_PATTERN = r'(?: *+"[^"]*+(?:""[^"]*+)*+" *+|[^",]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_FLOAT_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NON_FINITE_TOKENS = ("NaN", "Infinity", "+Infinity", "-Infinity")


def has_valid_quoting(line: Column) -> Column:
    """Return false if the line has a stray or unclosed double quote."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(line: Column) -> Column:
    """Split a line with valid quoting into raw fields, preserving padding and quotes."""
    matched_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(line.contains('"'), matched_fields).otherwise(F.split(line, ","))


def _text(field: Column) -> Column:
    """Trim and unquote a field, converting null tokens to null."""
    trimmed = F.trim(field)
    unquoted = F.replace(
        F.substring(trimmed, 2, F.length(trimmed) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(trimmed.startswith('"'), unquoted).otherwise(trimmed)
    return F.when(~text.isin(*NULL_TOKENS), text)


def parse_fields(fields_col: str, schema: StructType) -> list[Column]:
    """Parse a valid line's field array, ``fields_col``, into the schema's columns by position."""

    def parse_field(position: int, data_type: DataType) -> Column:
        field_sql = f"get({fields_col}, {position})"
        if isinstance(
            data_type, NumericType
        ):  # Null tokens aren't numeric, so they cast to null.
            return F.expr(
                f"""try_cast(btrim({field_sql}, ' "') AS {data_type.simpleString()})"""
            )
        return _text(F.expr(field_sql))

    return [
        parse_field(i, column.dataType).alias(column.name)
        for i, column in enumerate(schema)
    ]


def _is_valid_for_type(text: Column, data_type: DataType) -> Column:
    match data_type:
        case VarcharType():
            return F.length(text) <= data_type.length
        case DecimalType(scale=0):
            return text.rlike(_INTEGER_PATTERN) & text.try_cast(data_type).isNotNull()
        case DoubleType():
            is_number = text.rlike(_FLOAT_PATTERN) & is_finite(text.try_cast(data_type))
            return is_number | text.isin(*_NON_FINITE_TOKENS)
    raise TypeError(f"no strict CSV rule for {data_type.simpleString()}")


def first_invalid_column(fields: Column, schema: StructType) -> Column:
    """Return the name of the first column whose value fails to parse or overflows its type."""
    positions_by_type = defaultdict(list)
    for position, column in enumerate(schema):
        positions_by_type[column.dataType].append(position)

    def position_if_invalid(text: Column, position: Column) -> Column:
        type_checks = (
            F.when(position.isin(positions), _is_valid_for_type(text, data_type))
            for data_type, positions in positions_by_type.items()
        )
        return F.when(text.isNotNull() & ~F.coalesce(*type_checks), position)

    invalid_positions = F.transform(F.transform(fields, _text), position_if_invalid)
    return F.get(F.lit(schema.names), F.array_min(invalid_positions))


def _fast_path_pattern(data_type: DataType) -> str:
    """Return a regex for values short enough that they are guaranteed to fit the type."""
    match data_type:
        case VarcharType():
            return rf"\w{{1,{data_type.length}}}"
        case DecimalType(scale=0):
            return rf"[+-]?\d{{1,{data_type.precision}}}"
        case DoubleType():
            return r"[+-]?\d{1,99}(?:\.\d*)?(?:[eE][+-]?\d\d?)?|NaN"
    raise TypeError(f"no strict CSV rule for {data_type.simpleString()}")


def passes_fast_validation(line: Column, schema: StructType) -> Column:
    """Check a line against a single regex that accepts nearly all valid lines and no invalid ones.

    This is much cheaper than per-field validation, which is only needed for lines that don't match.
    """
    null_tokens = sorted(NULL_TOKENS, key=len, reverse=True)
    value_patterns = (
        "|".join([_fast_path_pattern(column.dataType), *null_tokens])
        for column in schema
    )
    # Atomic groups prevent backtracking into earlier fields when a later one doesn't match.
    field_patterns = (
        f'(?> *(?:"(?:{pattern})"|{pattern}) *)' for pattern in value_patterns
    )
    return line.rlike(rf"\A{','.join(field_patterns)}\z")
