"""Deterministic random draws derived from a seed and a row key.

Unlike ``rand()``, they are unaffected by row order, partitioning and task retries.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcount.functions import ColumnOrName

_FRACTION_BITS = 53

# The Poisson(1) tail probability above this count is below the resolution of a 53-bit draw.
_MAX_POISSON_COUNT = 17


def uniform_draw(seed: int, *key_cols: ColumnOrName) -> Column:
    """Hash the seed and key columns to a uniform value in [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)


def poisson_count(uniform: Column) -> Column:
    """Convert a uniform value in [0, 1) to a Poisson(1) count using the inverse CDF."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    return F.coalesce(
        *(F.when(uniform < threshold, count) for count, threshold in enumerate(cdf)),
        F.lit(_MAX_POISSON_COUNT),
    )
