"""Reduce documents to a small number of compact profiles for the similarity join.

A shingle found in only one distinct set is private: it adds to that set's size but to no overlap.
A profile is a set's size and its shared shingles, rarest first. Most documents have too many
private shingles to match anything, and near duplicates that differ only in private ones share a
profile.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.llm.support.arrays import (
    WORD_PATTERN,
    find_all,
    hash_elements,
    let,
    map_sliding_windows,
)
from curbcount.llm.support.tables import document_key, filter_by_keys
from curbcount.operators.versions import deduplicate_by_key
from curbcount.sources.workspace import stage


@dataclass(frozen=True)
class Similarity:
    """Texts link if the Jaccard index of their ``words``-word shingles reaches ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "expected at least one word, and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that boundary cases are compared exactly."""
        return Fraction(str(self.threshold)).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of this size needs to link with another."""
        numerator, denominator = self.ratio
        return F.call_function(
            "div", size * numerator + (denominator - 1), F.lit(denominator)
        )

    def links(self, overlap, size_sum):
        """Check whether two sets link, given their overlap and size sum as columns or arrays."""
        numerator, denominator = self.ratio
        return overlap * (numerator + denominator) >= size_sum * numerator


def shingle_set(text: Column, width: int) -> Column:
    """Return sorted, distinct 64-bit hashes of the ``width``-word shingles, ignoring ASCII case.

    A text with fewer words yields a single shingle, and a text without words yields none.
    """

    def hash_shingles(words: Column) -> Column:
        return (
            F.when(
                F.size(words) >= width, map_sliding_windows(words, width, F.xxhash64)
            )
            .when(F.size(words) > 0, F.array(F.xxhash64(words)))
            .otherwise(F.array())
        )

    # Lowercasing the bytes as Latin-1 equates only A-Z with a-z, and is much faster than translate.
    lowercased = F.lower(F.decode(text.cast("binary"), "ISO-8859-1"))
    words = hash_elements(find_all(lowercased, WORD_PATTERN))
    return F.sort_array(F.array_distinct(let(words, hash_shingles)))


def _with_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    shingles = shingle_set(F.col("text"), similarity.words).alias("shingles")
    return texts.select(document_key(texts).alias("key"), shingles).withColumns(
        {"set_id": F.xxhash64("shingles"), "size": F.size("shingles").cast("long")}
    )


def screen_documents(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``key``, ``set_id``, ``size`` and whether it ``may_link`` with another set.

    Linked sets can differ in only a small fraction of their shingles. To prove that a set has more
    private shingles than that, it is enough to count those in twice that fraction of the hash
    range. Sets that can't be ruled out remain candidates, so there are no false negatives.
    """
    max_sampled_hash = int(min(2 * (1 - similarity.threshold), 1) * 2**64) - 2**63 - 1
    sampled = F.filter(
        "shingles", lambda shingle: shingle <= max(max_sampled_hash, -(2**63))
    )
    sets = stage(_with_shingle_sets(texts, similarity).withColumn("shingles", sampled))
    private_counts = (
        sets.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
        .filter("set_id = last")
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )
    max_shared = F.col("size") - F.coalesce("private", F.lit(0))
    may_link = (max_shared > 0) & (
        max_shared >= similarity.least_overlap(F.col("size"))
    )
    with_counts = sets.join(private_counts, "set_id", "left")
    return with_counts.select("key", "set_id", "size", may_link.alias("may_link"))


def build_set_profiles(
    texts: DataFrame, screened: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build the ``profile`` of each distinct set that shares enough shingles to link with another.

    Two sets can link only if the first ``prefix`` of their ``shared`` shingles overlap. Sets with
    the same size and prefix form a ``group``. ``home`` is the blocking key: the minimum hash among
    the prefix's more frequent shingles, which tends to be the same for near duplicates.
    """
    candidate_keys = (
        screened.filter("may_link").groupBy("set_id").agg(F.min("key").alias("key"))
    )
    texts = filter_by_keys(texts, stage(candidate_keys), "semi")
    sets = stage(
        deduplicate_by_key(
            _with_shingle_sets(texts, similarity).drop("key"), ["set_id"]
        )
    )
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shingle_counts = stage(postings.groupBy("shingle").count().filter("count > 1"))
    sorted_sets = (
        postings.join(shingle_counts, "shingle")
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ordered")
        )
        .withColumn(
            "prefix", F.size("ordered") - similarity.least_overlap(F.col("size")) + 1
        )
        .filter("prefix > 0")
    )
    prefix = F.slice("ordered", 1, F.col("prefix").cast("int"))
    max_count = F.col("ordered")[F.col("prefix") - 1]["count"]
    frequent_shingles = F.filter(prefix, lambda entry: 2 * entry["count"] > max_count)
    return sorted_sets.select(
        "set_id",
        "size",
        "prefix",
        F.col("ordered.shingle").alias("shared"),
        F.xxhash64("size", "ordered.shingle").alias("profile"),
        F.xxhash64("size", prefix["shingle"]).alias("group"),
        F.array_min(frequent_shingles["shingle"]).alias("home"),
    )
