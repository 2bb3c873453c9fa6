"""Train the tagger on labelled tokens and apply it to a corpus without a shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.llm.support.arrays import or_empty
from curbcount.llm.support.batches import slice_by_size, expand_run_lengths
from curbcount.llm.support.tables import balanced_sample
from curbcount.llm.toxicity.crf import ChainModel
from curbcount.llm.toxicity.tokens import Tokens

_RESULT_SCHEMA = (
    "score double, toxic_tokens double, spans array<struct<start:int,end:int>>"
)
_BYTES_PER_BATCH = 1 << 18


def fit_tagger(
    passages: DataFrame, sample_size: int = 12_000, steps: int = 80
) -> ChainModel:
    """Train on at most ``sample_size`` short passages of ``tokens`` and per-token boolean ``tags``.

    The sample is balanced across toxic passages, clean passages and any hard negatives flagged by
    the optional ``hard`` column. A model trained without toxic tokens tags nothing.
    """
    is_hard = F.col("hard") if "hard" in passages.columns else F.lit(False)
    stratum = (
        F.when(F.array_contains("tags", True), "toxic")
        .when(is_hard, "hard")
        .otherwise("clean")
    )
    valid_passages = passages.filter(F.size("tokens") == F.size("tags"))
    sample = balanced_sample(
        valid_passages, stratum, sample_size, ["tokens", "tags"]
    ).collect()
    tags = np.array([tag for row in sample for tag in row.tags], bool)
    return ChainModel.fit(Tokens.of_lists([row.tokens for row in sample]), tags, steps)


def _tag_texts(texts: Sequence[str], model: ChainModel) -> pa.Array:
    tokens, text_offsets = Tokens.of_texts(texts)
    marginals = model.tag(tokens)
    text_ids, _ = expand_run_lengths(np.diff(tokens.offsets))
    scores = np.zeros(len(texts))
    np.maximum.at(scores, text_ids, marginals)
    expected_counts = np.bincount(text_ids, marginals, len(texts)).astype(float)

    toxic_indices = np.flatnonzero(marginals >= 0.5)
    padded_indices = (
        toxic_indices + text_ids[toxic_indices]
    )  # Gaps keep spans from crossing texts.
    first = toxic_indices[np.diff(padded_indices, prepend=-2) > 1]
    last = toxic_indices[
        np.diff(padded_indices, append=len(marginals) + len(texts) + 1) > 1
    ]
    base_offsets = text_offsets[text_ids[first]]
    bounds = [
        (offsets - base_offsets).astype(np.int32)
        for offsets in (tokens.starts[first], tokens.ends[last])
    ]
    spans = pa.ListArray.from_arrays(
        np.searchsorted(first, tokens.offsets).astype(np.int32),
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
    )
    return pa.StructArray.from_arrays(
        [scores, expected_counts, spans], ["score", "toxic_tokens", "spans"]
    )


def score_toxicity(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, the expected number of ``toxic_tokens``, and their ``spans``.

    Each text is tagged as one sequence, and no other column is used. The score is the maximum token
    marginal, so length alone doesn't raise it. Spans are runs of tokens with a marginal of at least
    0.5, as code point offsets with an exclusive end. Null text, or text without tokens, scores 0.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def tag_toxic_spans(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH)
        return pa.concat_arrays(
            [_tag_texts(texts[chunk].to_pylist(), model) for chunk in chunks]
        )

    prediction = tag_toxic_spans(or_empty("text"))
    return docs.withColumns(
        {name: prediction[name] for name in ("score", "toxic_tokens", "spans")}
    )
