"""Array expressions that run in linear or near-linear time in the length of the text.

Inside a lambda, Spark re-evaluates an expression for every element, and ``slice`` copies its whole
input. These helpers therefore bind values with ``let`` and use indexing instead of slicing.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` uses it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def find_all(text: Column | str, pattern: Column | str) -> Column:
    """Return the leftmost non-overlapping regex matches, or an empty array for null text."""
    return F.regexp_extract_all(or_empty(text), F.lit(pattern), 0)


def positions(stop: Column, step: int = 1) -> Column:
    """Return the integers in ``range(0, stop, step)`` as an array."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        F.array()
    )


def hash_elements(values: Column) -> Column:
    """Return a 64-bit hash of each element."""
    return F.transform(values, lambda value: F.xxhash64(value))


def map_sliding_windows(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` elements."""
    return let(
        values,
        lambda array: F.transform(
            positions(F.size(array) - (width - 1)),
            lambda start: combine(*(array[start + offset] for offset in range(width))),
        ),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive Hillis-Steele scan of integers. ``combine`` must be associative."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: F.when(i < stride, total).otherwise(
                combine(totals[i - stride], total)
            ),
        )

    def scan(array: Column) -> Column:
        passes = positions(F.length(F.bin(F.size(array))))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return let(values.cast("array<int>"), scan)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent.

    Spans are structs with ``start`` as their first field and an exclusive ``end``. A merged span
    takes any other fields from its first span.
    """

    def merge(sorted_spans: Column, ends: Column) -> Column:
        def starts_new_span(i: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, i)["start"] > F.get(ends, i - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(sorted_spans, lambda _, i: starts_new_span(i)),
            F.filter(ends, lambda _, i: starts_new_span(i + 1)),
            lambda first_span, end: first_span.withField("end", end),
        )

    return let(
        F.sort_array(spans),
        lambda sorted_spans: let(
            F.sort_array(sorted_spans["end"]), lambda ends: merge(sorted_spans, ends)
        ),
    )


def replace_spans(
    spans: Column,
    length: Column,
    extract: Callable[[Column, Column], Column],
    replacement: Callable[[Column], Column],
) -> Column:
    """Replace already merged spans in a text. ``extract(start, end)`` returns a substring of it."""

    def rewrite(bound_spans: Column) -> Column:
        def get_previous_end(i: Column) -> Column:
            return F.coalesce(F.get(bound_spans, i - 1)["end"], F.lit(0))

        parts = F.transform(
            bound_spans,
            lambda span, i: F.concat(
                extract(get_previous_end(i), span["start"]), replacement(span)
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            extract(get_previous_end(F.size(bound_spans)), length),
        )

    return let(spans, rewrite)
