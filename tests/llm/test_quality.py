"""Tests for document quality metrics and host-level filtering."""

import random

import numpy as np
import pyarrow as pa
import pytest

from curbcount.llm.quality import fit_beta_prior, evaluate_documents
from curbcount.llm.queries import document_quality
from tests.llm.corpus import make_documents, random_words
from tests.support import assert_matches_sql, assert_same_rows

MEASURES = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def test_edge_case_metrics_match_hand_computed_values(spark):
    def make_number_text(*counts):
        return " ".join(f"{n:03}" for count in counts for n in range(count))

    texts = [None, "", " \n\n \n", "é😀 <b>\nx\n\nx\nx\r\na b", "w " * 8, "w " * 9]
    texts += [
        make_number_text(19),
        make_number_text(20),
        make_number_text(51, 9),
        make_number_text(50, 9),
        "word " * 100_000,
    ]
    result_df = evaluate_documents(
        make_documents(spark, [*enumerate(texts), (7, texts[7]), (None, "")])
    )
    expected = [(n, 0, 0, 0, 0, 0, True, False) for n in (0, 1, 2, None)] + [
        (3, 6, 11, 2, 1, 0, True, False),
        (4, 8, 8, 0, 0, 0, True, False),
        (5, 9, 9, 0, 0, 9, True, False),
        (6, 19, 57, 0, 0, 0, True, False),
        *[(7, 20, 60, 0, 0, 0, False, True)] * 2,
        (8, 60, 180, 0, 0, 18, False, True),
        (9, 59, 177, 0, 0, 18, True, False),
        (10, 100_000, 400_000, 0, 0, 100_000, True, False),
    ]
    assert_same_rows(result_df.select(*MEASURES, "kept"), expected)


def test_host_filter_drops_good_pages_of_bad_host_and_smooths_small_host_rate(spark):
    good_text = " ".join(random_words(random.Random(0), 40))
    page_counts = {
        "https://WWW.spam.example/a": (3, 20),
        "spam.example": (0, 20),
        "small": (1, 2),
    }
    page_counts |= {None: (1, 30), **{f"fine{n}": (30, n % 4) for n in range(30)}}
    rows = [
        (0, text, "en", host)
        for host, (num_good, num_bad) in page_counts.items()
        for text in [good_text] * num_good + ["junk"] * num_bad
    ]
    base_passed_rows = (
        evaluate_documents(make_documents(spark, rows))
        .filter("NOT base_failed")
        .collect()
    )
    assert [row.host for row in base_passed_rows if not row.kept] == [
        "spam.example"
    ] * 3
    assert (
        next(row.host_failure_rate for row in base_passed_rows if row.host == "small")
        < 0.5
    )


def test_fitted_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 80, 5000)
    hosts = pa.table(
        {
            "n_docs": doc_counts,
            "n_failed": rng.binomial(doc_counts, rng.beta(3, 12, 5000)),
        }
    )
    assert fit_beta_prior(spark.createDataFrame(hosts)) == pytest.approx(
        (0.2, 15), rel=0.1
    )


def test_sample_corpus_matches_reference_sql(spark, sample_data):
    metrics_df = document_quality(spark, sample_data).select(*MEASURES)
    assert_matches_sql(metrics_df, sample_data, "text_measures")
