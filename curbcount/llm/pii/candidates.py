"""Regex-based generation of candidate PII spans, and the features used to classify them.

The patterns favour recall and their matches may overlap. They use possessive quantifiers and start
only at the beginning of a run, so very long runs of letters or digits take linear time and can't
overflow the stack. Offsets are in code points, and end offsets are exclusive.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcount.llm.support.arrays import find_all, let, or_empty, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CONTEXT_CHARS = 24
_MIN_SPAN_CHARS = 5

# Context keywords that tend to precede PII, and those that precede non-PII in similar formats.
PERSONAL_CUES = (
    "call|phone|tel|mobile|fax|contact|mail|write|card|visa|pay|ssn|social|iban|account"
    "|ip|host|login|token|key|secret|password|bearer"
)
IMPERSONAL_CUES = (
    "order|invoice|tracking|serial|isbn|part|ticket|version|release|build|section|page|price|total"
    "|date|timestamp|commit|checksum|sha|figure"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & F.call_function(
        "luhn_check", _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one PII kind. Matches that pass ``certain`` are redacted regardless of score."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] | None = None
    is_spelled: bool = (
        False  # Whether the pattern can match text with no digit or colon.
    )


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
        is_spelled=True,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++"
        r"(?: ?[\[(]at[\])] ?| @ | at (?=[a-z0-9.-]++(?-i: dot | DOT | ?[\[(]dot)))"
        r"[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[a-z0-9-]++)++",
        is_spelled=True,
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator("phone", r"(?<![\w+])\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+"),
    CandidateGenerator("ssn", r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"),
)


def _extract_features(
    generator_id: Column, value: Column, before: Column, after: Column
) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    format_features = [
        generator_id,
        F.length(value),
        *map(count_matches, ("[0-9]", "[0-9]+", "[a-z]", "[A-Z]", "[g-zG-Z]")),
        *map(count_matches, (" ", r"\.", "-", ":", r"[(\[]")),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        value.rlike("^(19|20)[0-9]{2}[^0-9]"),
        value.rlike(r"(?i)\b(com|org|net|edu|gov|io|uk)$"),
    ]
    context_features = [
        before.rlike(rf"(?i)\b({PERSONAL_CUES})\b"),
        before.rlike(rf"(?i)\b({IMPERSONAL_CUES})\b"),
        before.rlike(r"(\w|[0-9)][ .,:-]|[$#+])\z"),
        after.rlike(r"^(\w|[ .,:-][0-9])"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )


def _is_certain(generator_id: Column, value: Column) -> Column:
    checks = (
        F.when(generator_id == i, g.certain(value))
        for i, g in enumerate(CANDIDATE_GENERATORS)
        if g.certain
    )
    return F.coalesce(*checks, F.lit(False))


def _find_matches(text: Column, generator_id: Column) -> Column:
    """Find a generator's matches, deriving offsets and context from the gaps in a single pass."""
    pattern = F.lit([generator.pattern for generator in CANDIDATE_GENERATORS])[
        generator_id
    ]
    kind = F.lit([generator.kind for generator in CANDIDATE_GENERATORS])[generator_id]

    def with_offsets(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                kind.alias("kind"),
                _is_certain(generator_id, values[i]).alias("certain"),
                generator_id.alias("generator"),
                values[i].alias("value"),
                F.concat(or_empty(F.get(values, i - 1)), gaps[i]).alias("before"),
                F.concat(gaps[i + 1], or_empty(F.get(values, i + 1))).alias("after"),
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(offset_deltas, operator.add), build_match)

    def locate_matches(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: with_offsets(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(find_all(text, pattern), locate_matches)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans: ``start``, ``end``, ``kind``, ``certain`` and ``features``."""
    text = or_empty(text)

    def with_features(match: Column) -> Column:
        context_chars = F.lit(CONTEXT_CHARS)
        context = F.right(match["before"], context_chars), F.left(
            match["after"], context_chars
        )
        features = _extract_features(match["generator"], match["value"], *context)
        span_fields = (
            match[name].alias(name) for name in ("start", "end", "kind", "certain")
        )
        return F.struct(*span_fields, features.alias("features"))

    # Prefilter: most texts lack the characters the patterns need, and checking is far cheaper
    # than running the patterns.
    spelled_ids = F.lit(
        [i for i, generator in enumerate(CANDIDATE_GENERATORS) if generator.is_spelled]
    )
    may_contain_email = (
        text.rlike(r"[@\[(]") | text.contains(" dot ") | text.contains(" DOT ")
    )
    generator_ids = (
        F.when(text.rlike("[0-9:]"), F.lit(list(range(len(CANDIDATE_GENERATORS)))))
        .when(may_contain_email, spelled_ids)
        .otherwise(F.array())
    )
    matches = F.flatten(F.transform(generator_ids, lambda i: _find_matches(text, i)))
    candidates = F.filter(
        matches, lambda match: match["end"] - match["start"] >= _MIN_SPAN_CHARS
    )
    return F.transform(candidates, with_features)
