"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbcount.llm.pii.boosting import BoostedTrees
from curbcount.llm.pii.detector import detect_pii, fit_detector, format_spans
from curbcount.llm.pii.examples import generate_synthetic_examples
from curbcount.llm.support.tables import read_table
from tests.llm.corpus import make_documents
from tests.support import get_physical_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_spans(text):
    spans = sorted(
        (match.start(), priority, pii_type, match.end())
        for priority, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return ",".join(f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans)


@pytest.fixture(scope="module")
def detector(spark, sample_data):
    return fit_detector(
        generate_synthetic_examples(read_table(spark, sample_data, "documents"))
    )


def test_spans_flagged_certain_match_reference_rules(spark, detector):
    fragments = "a@b.c|@|x.y|.|-| |+|(|)|1|25|256|0001|10.0.0.1|é|😀|\n|4111111111111111|+1 5550109999"
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments.split("|"), k=rng.randint(0, 25)))
        for _ in range(1500)
    ]
    result_df = detect_pii(
        make_documents(spark, enumerate([None, *texts, *texts[:3]])), detector
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    rows = result_df.select(
        "text", format_spans(F.filter("spans", lambda s: s["certain"]))
    ).collect()
    assert len(rows) == 1504 and all(
        spans == find_expected_spans(text) for text, spans in rows
    )


def test_redaction_depends_on_format_and_context(spark, detector):
    clean_texts = [
        None,
        "",
        "order 415-555-0134 shipped",
        "on 2021-03-14 we paid 1234567 in total",
    ]
    clean_texts += [
        "commit 04dbebab91f3ef4d6b27c565a0eb63815530a948",
        "v2.0, ISBN 9780306406157",
    ]
    expected = {text: text for text in clean_texts} | {
        "call 415-555-0134 now": "call [PHONE] now",
        "😀 jo [at] example [dot] org﻿!": "😀 [EMAIL]﻿!",
        'token = "04dbebab91f3ef4d6b27c565a0eb63815530a948"': 'token = "[SECRET]"',
        "SSN 078-05-1120, card 4111 1111 1111 1112": "SSN [SSN], card [CARD]",
        "to root@10.0.0.1 or fe80::1ff:fe23:4567": "to [EMAIL] or [IP]",
    }
    result_df = detect_pii(make_documents(spark, enumerate(expected)), detector)
    assert dict(result_df.select("text", "redacted").collect()) == expected


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples_df = generate_synthetic_examples(
        make_documents(spark, [(1, "Quite another kind of text.")]), 1500
    )
    rows = examples_df.withColumn("found", detector.spans(F.col("text"))).collect()
    expected, predicted = (
        {(r.text, *s[:3]) for r in rows for s in r[name]} for name in ("spans", "found")
    )
    assert len(expected & predicted) > 0.95 * len(expected) and len(
        expected & predicted
    ) > 0.9 * len(predicted)


def test_handles_very_long_runs_and_thousands_of_spans(spark, detector):
    runs = [
        "a" * 300_000,
        "1" * 300_000,
        "1-" * 100_000,
        "1." * 20_000,
        "+1" + " " * 300_000,
    ]
    texts = [*(f"{run}, a@b.cd" for run in runs), "é a@b.cd" * 5000]
    rows = detect_pii(make_documents(spark, enumerate(texts)), detector).collect()
    assert all(row.redacted.count("[EMAIL]") == row.text.count("@") for row in rows)


def test_margin_column_matches_fitted_model(spark):
    features = np.random.default_rng(0).normal(size=(400, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    trees = BoostedTrees.fit(features[:300], labels[:300], 20, 3)
    assert ((trees.margins(features[300:]) > 0) == labels[300:]).mean() > 0.9
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "row array<double>"
    )
    margins = [
        row[0]
        for row in features_df.select(trees.margin_column(F.col("row"))).collect()
    ]
    assert np.allclose(margins, trees.margins(features))
