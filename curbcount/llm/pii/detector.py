"""Train a PII detector and apply it as a single projection, with no Python UDFs or shuffle."""

import codecs
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.logic import all_of
from curbcount.llm.pii.boosting import (
    BoostedTrees,
    find_min_cost_threshold,
    fit_platt_scaling,
)
from curbcount.llm.pii.candidates import PII_KINDS, find_candidates
from curbcount.llm.support.arrays import let, merge_spans, replace_spans, prefix_scan
from curbcount.llm.support.learning import sigmoid
from curbcount.llm.support.tables import balanced_sample
from curbcount.sources.workspace import stage, staging_scope

_SPAN_FIELDS = ("start", "end", "kind")


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree candidate classifier with Platt scaling and a threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return the sorted PII spans: ``start``, ``end``, ``kind``, ``certain`` and ``score``.

        Spans marked ``certain`` are always included and may overlap. Any other span must meet its
        kind's threshold and not be nested in a longer, ``certain`` or higher-scoring span. Null
        text has no spans.
        """
        cutoffs = F.map_from_arrays(
            F.lit([*self.thresholds]), F.lit([*self.thresholds.values()])
        )

        def score_candidate(candidate: Column) -> Column:
            log_odds = (
                self.slope * self.trees.margin_column(candidate["features"])
                + self.intercept
            )
            fields = (
                candidate[name].alias(name) for name in (*_SPAN_FIELDS, "certain")
            )
            return F.struct(*fields, (1 / (1 + F.exp(-log_odds))).alias("score"))

        def is_pii(span: Column) -> Column:
            return span["certain"] | (span["score"] >= cutoffs[span["kind"]])

        return _drop_nested_spans(
            F.filter(F.transform(find_candidates(text), score_candidate), is_pii)
        )


def _drop_nested_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        sort_key = span["start"], -span["end"], ~span["certain"], -span["score"]
        return F.struct(*sort_key, span.alias("span"))

    def drop_nested(ordered: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return span["certain"] | (i == 0) | (span["end"] > F.get(max_ends, i - 1))

        return F.filter(ordered, should_keep)

    return let(
        F.sort_array(F.transform(spans, with_sort_key))["span"],
        lambda ordered: let(
            prefix_scan(ordered["end"], F.greatest),
            lambda ends: drop_nested(ordered, ends),
        ),
    )


def fit_detector(
    annotated: DataFrame,
    sample_size: int = 20_000,
    n_trees: int = 60,
    depth: int = 4,
    fn_cost: float = 2.0,
) -> PiiDetector:
    """Train a detector on ``text`` and its ground-truth ``spans`` (``start``, ``end``, ``kind``).

    Samples at most ``sample_size`` candidates not marked ``certain``, balancing positives and
    negatives as far as possible. A quarter of the texts is held out to calibrate the scores and
    tune each kind's threshold, with a false negative costing ``fn_cost`` times a false positive.
    """
    candidates = annotated.select(
        "spans", "text", F.inline(find_candidates(F.col("text")))
    )
    is_positive = F.exists(
        "spans", lambda span: all_of(span[name] == F.col(name) for name in _SPAN_FIELDS)
    )
    labelled = candidates.filter(~F.col("certain")).select(
        "features",
        "kind",
        is_positive.eqNullSafe(True).alias("label"),
        (F.xxhash64("text") % 4 == 0).alias("set_aside"),
        F.xxhash64("text", *_SPAN_FIELDS).alias("key"),
    )
    with staging_scope(annotated.sparkSession):
        sample = balanced_sample(
            stage(labelled), F.col("label"), sample_size, ["key"]
        ).collect()
    if len({(row.label, row.set_aside) for row in sample}) < 4:
        raise ValueError("there are too few right and wrong candidates to learn from")
    features, kinds, labels, held_out, _ = map(np.array, zip(*sample))
    model = BoostedTrees.fit(features[~held_out], labels[~held_out], n_trees, depth)
    margins, kinds, labels = (
        model.margins(features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: find_min_cost_threshold(
            probs[kinds == kind], labels[kinds == kind], fn_cost
        )
        for kind in PII_KINDS
    }
    return PiiDetector(model, slope, intercept, thresholds)


def redact(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with a tag for its first kind, e.g. ``[EMAIL]``."""

    def redact_encoded(utf32: Column, pii_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing doesn't need to scan from the start of the text.
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def format_tag(span: Column) -> Column:
            return F.format_string("[%S]", span["kind"])

        return replace_spans(
            merge_spans(pii_spans), F.length(text), slice_text, format_tag
        )

    def redact_if_needed(pii_spans: Column) -> Column:
        redacted = let(
            F.encode(text, "UTF-32"), lambda utf32: redact_encoded(utf32, pii_spans)
        )
        return F.when(F.size(pii_spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_needed)


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add columns for the PII ``spans`` (see ``PiiDetector.spans``) and the ``redacted`` text.

    Rows are processed independently, so duplicates get identical results. Null text stays null.
    """
    with_spans = docs.withColumn("spans", detector.spans(F.col("text")))
    return with_spans.withColumn("redacted", redact(F.col("text"), F.col("spans")))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, by start and then ``PII_KINDS`` order."""

    def to_sortable_entry(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(PII_KINDS)), span["kind"])
        formatted = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(span["start"], kind_rank, span["end"], formatted.alias("shown"))

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_entry))["shown"], ","
    )
