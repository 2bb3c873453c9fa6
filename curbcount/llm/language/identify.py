"""Train the network on labelled documents and run inference over a corpus without a shuffle."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.llm.language.network import ByteNetwork, train_network
from curbcount.llm.support.batches import utf8_bytes
from curbcount.llm.support.tables import balanced_sample

UNDETERMINED = "und"
EXCERPT_CHARS = 512


@dataclass(frozen=True)
class LanguageModel:
    """A network and its class labels. A model fitted without training data has neither."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its mean-pooled probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.network:
            probs = self.network.pool(*utf8_bytes(texts))
            scores = np.minimum(probs.max(axis=1), 1)
            labels = np.where(
                scores > 0, np.array(self.languages, object)[probs.argmax(1)], labels
            )
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame, sample_size: int = 8000, units: int = 8, steps: int = 150
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``, ignoring rows without a label or a letter.

    Training uses one excerpt of up to ``EXCERPT_CHARS`` characters from each of at most
    ``sample_size`` documents, balanced across languages. The default hidden ``units`` per
    direction and training ``steps`` suit a handful of languages; raise both for dozens.
    """
    labelled = docs.select("text", F.col("lang").cast("string")).filter(_has_letter())
    max_start = F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))
    start = F.pmod(F.xxhash64("text"), max_start).cast("int") + 1
    excerpts = labelled.withColumn("text", F.substring("text", start, EXCERPT_CHARS))
    sample = balanced_sample(excerpts, F.col("lang"), sample_size, ["text"]).collect()
    if not sample:
        return LanguageModel()
    texts, labels = zip(*dict.fromkeys(sample))
    languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
    network = train_network(*utf8_bytes(pa.array(texts)), class_ids, units, steps)
    return LanguageModel(tuple(languages), network)


def _predict_language(model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict_language(F.when(_has_letter(), F.col("text")))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, both computed solely from the full text.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties go to the language whose name sorts first.
    """
    prediction = _predict_language(model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that contain letters and reach ``min_score`` in some language.

    A model without languages can't score texts, so it drops only those without letters.
    """
    with_letters = docs.filter(_has_letter())
    return (
        with_letters.filter(_predict_language(model)["score"] >= min_score)
        if model.network
        else with_letters
    )
