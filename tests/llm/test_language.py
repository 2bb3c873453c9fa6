"""Tests for language identification: gradients, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from curbcount.llm.language.identify import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from curbcount.llm.language.network import PADDING_ID, ByteNetwork
from curbcount.llm.support.tables import is_held_out, read_table
from tests.llm.corpus import make_documents
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def sample(spark, sample_data):
    return read_table(spark, sample_data, "documents")


@pytest.fixture(scope="module")
def model(sample):
    return fit_language_model(sample.filter(~is_held_out()))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (param.shape for param in ByteNetwork.random(3, 4, rng).weights())
    network = ByteNetwork(*(rng.normal(size=shape) for shape in shapes))
    input_ids = rng.choice([1, 2, 3, PADDING_ID], (7, 5))
    labels = rng.integers(0, 3, 5)

    def compute_loss():
        probabilities = network.label(input_ids)[labels, :, np.arange(5)].T
        return -np.log(probabilities[input_ids != PADDING_ID]).mean()

    for weights, gradient in zip(
        network.weights(), network.gradients(input_ids, labels)
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_predicts_language_of_held_out_documents(sample, model):
    rows = identify_languages(sample.filter(is_held_out()), model).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    assert all(0 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text_and_is_independent_of_batch(sample, model):
    long_docs_df = sample.filter("n_chars > 2000")
    german, french = (
        long_docs_df.filter(long_docs_df.lang == lang).first().text
        for lang in ("de", "fr")
    )
    texts = pa.array([german * 20 + french * 300, german[:70], french[:10]])
    batch_predictions = model.predict(texts).to_pylist()
    assert batch_predictions[0]["lang_pred"] == "fr"
    assert model.predict(texts[1:2])[0]["score"].as_py() == pytest.approx(
        batch_predictions[1]["score"]
    )


def test_texts_without_letters_are_undetermined_and_rejected(spark, sample, model):
    text = sample.filter("lang = 'es' AND n_chars > 500").first().text
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, text, "en"),
        (4, text, "en"),
        (None, text),
    ]
    docs_df = make_documents(spark, rows)
    expected = [(n, "und", True) for n in (1, 2, 3)] + [
        (n, "es", False) for n in (4, 4, None)
    ]
    predictions_df = identify_languages(docs_df, model).selectExpr(
        "doc_id", "lang_pred", "score = 0"
    )
    assert_same_rows(predictions_df, expected)
    assert_same_rows(
        filter_by_language_score(docs_df, model), docs_df.filter("n_chars > 100")
    )


def test_model_without_labels_predicts_undetermined_and_does_not_reject_text(spark):
    docs_df = make_documents(spark, [(1, "words"), (2, None, "en")])
    model = fit_language_model(docs_df)
    assert {row.lang_pred for row in identify_languages(docs_df, model).collect()} == {
        "und"
    }
    assert filter_by_language_score(docs_df, model).count() == 1
