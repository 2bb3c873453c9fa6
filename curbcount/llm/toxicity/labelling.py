"""Weak supervision: derive token labels from document-level labels.

A word or stem is a cue if it occurs in toxic documents far more often than expected by chance.
Occurrences are deduplicated by context (the previous and next word), so a repeated line or a
duplicate document counts once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.llm.support.arrays import (
    find_all,
    or_empty,
    positions,
    map_sliding_windows,
)
from curbcount.llm.support.tables import balanced_sample
from curbcount.llm.toxicity.tokens import STEM_LENGTHS
from curbcount.operators.joins import broadcast_if_small
from curbcount.operators.versions import latest_per_key
from curbcount.sources.workspace import stage

PASSAGE_TOKENS = 24

# A cue's minimum log-likelihood ratio, and its minimum lift in toxic over clean documents.
_MIN_EVIDENCE = 12.0
_MIN_LIFT = 20.0


def _extract_stems(word: Column) -> Column:
    stems = (F.left(word, F.lit(length)) for length in STEM_LENGTHS)
    return F.array_distinct(F.array(F.concat(word, F.lit(" ")), *stems))


def _sample_documents(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample documents as ``words`` and ``toxic``, deduplicated by shingle MinHash per label."""
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    doc_labels = stage(doc_labels.dropna())
    # Separating cues from noise requires many clean documents, so they get three of four strata.
    stratum = F.when(F.col("toxic"), -1).otherwise(F.pmod(F.hash("doc_id"), F.lit(3)))
    sampled_labels = broadcast_if_small(
        balanced_sample(doc_labels, stratum, size, ["doc_id"]), size
    )
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = latest_per_key(texts, ["doc_id"], ["text"])
    words = find_all(F.lower(or_empty("text")), r"[\p{L}\p{N}]+")
    minhash = F.coalesce(
        F.array_min(map_sliding_windows(F.col("words"), 3, F.xxhash64)),
        F.xxhash64("words"),
    )
    sample = texts.select("doc_id", "toxic", words.alias("words")).withColumn(
        "family", minhash
    )
    return stage(latest_per_key(sample, ["family", "toxic"], ["doc_id"]))


def _select_toxic_cues(sample: DataFrame, limit: int) -> list[str]:
    def add_context(word: Column, i: Column) -> Column:
        context = F.xxhash64(F.get("words", i - 1), F.get("words", i + 1))
        return F.struct(word.alias("word"), context.alias("context"))

    toxic, clean = F.col("toxic"), F.col("clean")
    word_counts = stage(
        sample.select("toxic", F.inline(F.transform("words", add_context)))
        .distinct()
        .groupBy("word")
        .agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean"))
    )
    total_toxic, total_clean = word_counts.agg(F.sum(toxic), F.sum(clean)).first()
    if not total_toxic or not total_clean:
        return []
    stem_counts = (
        word_counts.withColumn("stem", F.explode(_extract_stems(F.col("word"))))
        .groupBy("stem")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    )
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        F.coalesce(count * F.log(count / (pooled_rate * total)), F.lit(0))
        for count, total in ((toxic, total_toxic), (clean, total_clean))
    )
    has_min_lift = toxic / total_toxic >= _MIN_LIFT * clean / total_clean
    cues = stem_counts.filter(
        has_min_lift & (log_likelihood_ratio >= _MIN_EVIDENCE)
    ).orderBy(-log_likelihood_ratio, "stem")
    return [row.stem for row in cues.limit(limit).collect()]


def label_tokens(
    docs: DataFrame, labels: DataFrame, sample_size: int = 4000, max_cues: int = 2000
) -> DataFrame:
    """Build passages of ``tokens`` and ``tags`` from at most ``sample_size`` labelled documents.

    A token is tagged if it matches a cue and its document is toxic. Untagged passages from toxic
    documents are dropped because they may contain unknown cues. ``hard`` flags hard negatives:
    clean passages that contain a cue.

    ``labels`` has ``doc_id`` and ``toxic``. Null labels are ignored, and an id is toxic if any of
    its labels is.
    """
    sample = _sample_documents(docs, labels, sample_size)
    cues = _select_toxic_cues(sample, max_cues)
    words = F.col("words")

    def matches_cue(word: Column) -> Column:
        return F.exists(_extract_stems(word), lambda stem: stem.isin(cues))

    def extract_passage(start: Column) -> Column:
        last = F.least(start + PASSAGE_TOKENS, F.size(words)) - 1
        return F.transform(F.sequence(start, last), lambda i: words[i])

    passages = F.explode(
        F.transform(positions(F.size(words), PASSAGE_TOKENS), extract_passage)
    )
    passages_df = sample.select("toxic", passages.alias("tokens"))
    flagged_df = stage(
        passages_df.withColumn("cued", F.transform("tokens", matches_cue))
    )
    toxic = F.col("toxic")
    has_cue = F.array_contains("cued", True)
    tags = F.transform("cued", lambda flag: flag & toxic).alias("tags")
    return flagged_df.filter(has_cue | ~toxic).select(
        "tokens", tags, (has_cue & ~toxic).alias("hard")
    )
