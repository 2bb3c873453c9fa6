"""Detect benchmark passages in training documents, tolerating a few word substitutions.

Spaced seeds (Ma, Tromp and Li, 2002) hash a few words and ignore the positions between them.
Documents and benchmark items are joined on those hashes, and each hit is then verified by comparing
the surrounding words. The masks are validated to be lossless: wherever the allowed substitutions
fall in a window, at least one mask avoids them all. All matching uses Spark expressions.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.llm.support.arrays import (
    find_all,
    hash_elements,
    let,
    or_empty,
    positions,
)
from curbcount.llm.support.tables import (
    document_key,
    filter_by_keys,
    staged_execution_settings,
)
from curbcount.operators.joins import broadcast_if_small
from curbcount.operators.versions import deduplicate_by_key
from curbcount.sources.workspace import stage, stage_result


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    In a mask, ``#`` marks a hashed word and ``-`` marks an ignored word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###--#-###", "##--###--##")

    def __post_init__(self) -> None:
        mask_placements = [
            {shift + offset for offset, symbol in enumerate(mask) if symbol == "#"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions)
                for placement in mask_placements
            ):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatch_positions}"
                )


def _tokenize_words(text_col: str) -> Column:
    return find_all(F.lower(or_empty(text_col)), r"[\p{L}\p{N}\p{M}]+")


def _explode_seeds(df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode ``hashes`` into one row per word position (``at``) and mask, with its ``seed``."""
    hashes, position = F.col("hashes"), F.col("at")

    def hash_seed(mask_index: int, mask: str) -> Column:
        word_hashes = (
            hashes[position + offset]
            for offset, symbol in enumerate(mask)
            if symbol == "#"
        )
        return F.when(
            position + len(mask) <= F.size(hashes),
            F.xxhash64(F.lit(mask_index), *word_hashes),
        )

    seeds = F.array(
        *(hash_seed(mask_index, mask) for mask_index, mask in enumerate(rule.masks))
    )
    return (
        df.withColumn("at", F.explode(positions(F.size(hashes))))
        .withColumn("seed", F.explode(seeds))
        .filter(F.col("seed").isNotNull())
    )


def _build_seed_index(items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Index items by seed, keeping each item's first occurrence of a seed with the same context."""
    position = F.col("at")
    context_hashes = (
        F.get("hashes", position + offset)
        for offset in range(-rule.window, rule.window)
    )
    return (
        _explode_seeds(
            items.select("item", hash_elements(F.col("words")).alias("hashes")), rule
        )
        .groupBy(
            "seed",
            "item",
            F.xxhash64(F.least(position, F.lit(rule.window)), *context_hashes),
        )
        .agg(F.min(position).alias("item_at"))
        .select("seed", "item", "item_at")
    )


def _verify_overlap(words: Column, candidate: Column, rule: OverlapRule) -> Column:
    """Return the overlap between a document and an aligned candidate passage, or null if none."""
    aligned_positions = F.transform(
        candidate["passage"],
        lambda word, i: F.when(
            F.get(words, candidate["start"] + i) == word, candidate["start"] + i
        ),
    )

    def find_matching_spans(match_positions: Column) -> Column:
        def to_span(first_match: Column, i: Column) -> Column:
            last_match = F.get(match_positions, i + candidate["needed"] - 1)
            span = F.struct(first_match.alias("start"), (last_match + 1).alias("end"))
            return F.when(last_match - first_match < rule.window, span)

        return F.array_compact(F.transform(match_positions, to_span))

    def merge_spans(spans: Column) -> Column:
        overlap = F.struct(
            F.array_min(spans["start"]).alias("start"),
            F.array_max(spans["end"]).alias("end"),
            candidate["item_id"].alias("item_id"),
        )
        return F.when(F.size(spans) > 0, overlap)

    return let(
        let(F.array_compact(aligned_positions), find_matching_spans), merge_spans
    )


def _get_candidate_passages(
    hits: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Collect the benchmark passages around each document's hits, with their start word offsets."""
    passage_start = F.greatest(F.col("first_hit") - rule.window, F.lit(0))
    candidate = F.struct(
        "item_id",
        (F.col("shift") + passage_start).alias("start"),
        F.slice(
            "words", passage_start + 1, F.col("last_hit") + rule.window - passage_start
        ).alias("passage"),
        F.least(F.size("words"), F.lit(rule.window - rule.substitutions)).alias(
            "needed"
        ),
    )
    return (
        hits.join(items, "item")
        .groupBy("key")
        .agg(F.collect_list(candidate).alias("suspects"))
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = stage(
        benchmark.groupBy(_tokenize_words("text").alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("words"))
    )
    seed_index = stage(_build_seed_index(items, rule))
    texts = docs.select("doc_id", "text")
    doc_key = document_key(texts).alias("key")
    hits = stage(
        _explode_seeds(
            texts.select(
                doc_key, hash_elements(_tokenize_words("text")).alias("hashes")
            ),
            rule,
        )
        .join(broadcast_if_small(seed_index, seed_index.count()), "seed")
        .groupBy("key", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.min("item_at").alias("first_hit"), F.max("item_at").alias("last_hit"))
    )

    def verify_candidates(words: Column) -> Column:
        overlaps = F.transform(
            "suspects", lambda candidate: _verify_overlap(words, candidate, rule)
        )
        return F.sort_array(F.array_compact(overlaps))

    candidate_docs = deduplicate_by_key(
        filter_by_keys(texts, hits, "semi").select(doc_key, "text"), ["key"]
    )
    return candidate_docs.join(
        _get_candidate_passages(hits, items, rule), "key"
    ).select("key", let(_tokenize_words("text"), verify_candidates).alias("overlaps"))


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    spark = docs.sparkSession
    with staged_execution_settings(spark):
        doc_overlaps = stage_result(
            spark, partial(_find_overlaps, docs, benchmark, rule)
        )
    return doc_overlaps.filter(F.size("overlaps") > 0)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its benchmark ``overlaps``.

    Each overlap has an ``item_id`` and ``start`` and ``end`` (exclusive) word offsets into the
    document. Words are lowercased runs of letters and digits. Items too short to fill a window must
    match in full. Items shorter than every mask never match, nor do null or empty texts. Items with
    identical words are deduplicated, keeping the lowest ID.
    """
    doc_keys = docs.select("doc_id", document_key(docs).alias("key"))
    return doc_keys.join(
        _find_contaminated_docs(docs, benchmark, rule), "key", "left"
    ).select(
        "doc_id",
        F.col("overlaps").isNotNull().alias("contaminated"),
        F.coalesce("overlaps", F.array()).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    return filter_by_keys(docs, _find_contaminated_docs(docs, benchmark, rule), "anti")
