"""Tests for toxic spans: CRF marginals, held-out accuracy and offsets. Toxic terms are synthetic."""

import random
from itertools import pairwise, product

import numpy as np

from curbcount.llm.queries import toxic_spans
from curbcount.llm.support.tables import read_table
from curbcount.llm.toxicity.crf import forward_backward, compute_marginals
from curbcount.llm.toxicity.labelling import label_tokens
from curbcount.llm.toxicity.tagging import fit_tagger, score_toxicity
from tests.llm.corpus import make_documents, random_words
from tests.support import assert_same_rows


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 1, 10, 10, 14])
    scores = rng.normal(0, 2, 14)
    transitions = rng.normal(0, 3, (2, 2))
    marginals = compute_marginals(*forward_backward(scores, offsets, transitions))
    for start, end in pairwise(np.unique(offsets)):
        tags = np.array(list(product([0, 1], repeat=end - start)))
        weights = np.exp(
            tags @ scores[start:end] + transitions[tags[:, :-1], tags[:, 1:]].sum(1)
        )
        assert np.allclose(
            marginals[start:end], weights @ tags / weights.sum(), atol=1e-8
        )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_data):
    labels_df = read_table(spark, sample_data, "labels")
    rows = (
        toxic_spans(spark, sample_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    clean_preds, toxic_preds = (
        [row.predicted for row in rows if row.toxic == label] for label in (0, 1)
    )
    assert np.mean(toxic_preds) > 0.8 and np.mean(clean_preds) < 0.03


def test_tagger_trained_on_document_labels_detects_spans_at_any_offset(spark):
    rng = random.Random(0)
    clean_vocab = random_words(rng, 80)

    def make_text(n_toxic):
        words = rng.choices(clean_vocab, k=60) + rng.choices(
            ["grobnik", "zülp grobnik"], k=n_toxic
        )
        return " ".join(rng.sample(words, len(words)))

    rows = [(n, make_text(3 * (n % 5 == 0))) for n in range(150)]
    label_rows = [(n, int(n % 5 == 0)) for n in range(152)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    tagger = fit_tagger(
        label_tokens(make_documents(spark, [*rows, *rows[:9], (150, None)]), labels_df)
    )

    long_text = " ".join(rng.choices(clean_vocab, k=200_000))
    texts = [
        None,
        "",
        "?!",
        long_text,
        f"{long_text} grobnik",
        "😀 ZÜLP, Grobnik! then grobnik",
        "grobnik",
    ]
    scored_df = score_toxicity(
        make_documents(spark, [*enumerate(texts), (6, "grobnik")]), tagger
    )
    expected = [(n, False, []) for n in range(4)] + [
        (4, True, [(len(long_text) + 1, len(long_text) + 8)])
    ]
    expected += [(5, True, [(2, 15), (22, 29)]), *[(6, True, [(0, 7)])] * 2]
    assert_same_rows(scored_df.selectExpr("doc_id", "score >= 0.7", "spans"), expected)
