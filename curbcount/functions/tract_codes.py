"""Census tract codes: 11 digits for state (2), county (3) and tract (6)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcount.functions import ColumnOrName, to_column

TRACT_DIGITS = 11

_INTEGER_PART_PATTERN = r"\A\s*+([+-]?[0-9]++)(?:\.[0-9]*+)?\s*+\z"


def parse_tract_number(text: ColumnOrName) -> Column:
    """Parse a string as an integer, truncating any fractional part. Invalid input yields null."""
    return F.regexp_extract(text, _INTEGER_PART_PATTERN, 1).try_cast("long")


def is_tract_number(number: ColumnOrName) -> Column:
    """Return whether an integer is within the valid range for a tract code."""
    return to_column(number).between(0, 10**TRACT_DIGITS - 1)


def tract_code(number: ColumnOrName) -> Column:
    """Format a number that passes ``is_tract_number`` as a zero-padded tract code."""
    # Make the result non-nullable, or a join on it would format each code again for the null check.
    return F.coalesce(
        F.lpad(to_column(number).cast("string"), TRACT_DIGITS, "0"), F.lit("")
    )


def extract_tract_code(geo_id: ColumnOrName) -> Column:
    """Extract the trailing tract code from an optionally prefixed GEOID, or null if it has none."""
    suffix = F.right(to_column(geo_id).cast("string"), F.lit(TRACT_DIGITS))
    return F.when(suffix.rlike(f"[0-9]{{{TRACT_DIGITS}}}"), suffix)
