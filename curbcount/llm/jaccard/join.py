"""Grouped prefix-filter join (Bouros, Ge and Mamoulis, 2012) and near-duplicate clustering.

Profiles with the same blocking key (``home``) form a family, which is split into blocks of bounded
size. Two blocks are compared only if their families' prefixes share a shingle that passes the size
and positional filters. Each block pair is a tile, in which a task filters pairs of groups and
verifies their members. Document pairs are never materialised as rows.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.llm.jaccard.profiles import (
    Similarity,
    build_set_profiles,
    screen_documents,
)
from curbcount.llm.jaccard.tiles import LINKS_SCHEMA, join_tile
from curbcount.llm.support.arrays import positions
from curbcount.llm.support.batches import coalesce_batches
from curbcount.llm.support.tables import (
    document_key,
    filter_by_keys,
    staged_execution_settings,
)
from curbcount.operators.graph.components import with_connected_components
from curbcount.operators.joins import with_aggregates
from curbcount.operators.versions import deduplicate_by_key
from curbcount.sources.workspace import stage, stage_result

BLOCK_SHINGLES = 1 << 17

# Each profile counts as at least this many shingles, capping a block at about a thousand profiles.
_MIN_PROFILE_WEIGHT = 128


def _assign_blocks(profiles: DataFrame, block_shingles: int) -> DataFrame:
    """Add a ``family`` per (``home``, ``known``), its block count ``parts`` and index ``part``."""
    total_weight = F.sum(F.greatest(F.size("shared"), F.lit(_MIN_PROFILE_WEIGHT)))
    families = profiles.withColumn("family", F.xxhash64("home", "known"))
    with_block_counts = with_aggregates(
        families, ["family"], parts=F.ceil(total_weight / block_shingles).cast("int")
    )
    return stage(
        with_block_counts.withColumn("part", F.pmod("profile", "parts").cast("int"))
    )


def _build_intra_family_tiles(placed: DataFrame) -> DataFrame:
    """Pair each block with itself and its family's first block; linear in the family size."""
    return (
        placed.select("family", "part")
        .distinct()
        .withColumn("other_family", F.col("family"))
        .withColumn(
            "other_part", F.explode(F.array_distinct(F.array("part", F.lit(0))))
        )
    )


def _build_candidate_tiles(placed: DataFrame, similarity: Similarity) -> DataFrame:
    """Return block pairs that may contain a link, skipping those in the same ``known`` cluster."""
    numerator, denominator = similarity.ratio
    prefix = F.posexplode(F.slice("shared", 1, F.col("prefix").cast("int"))).alias(
        "at", "shingle"
    )
    # Positional filter: if this is the first common shingle, only those from here on can overlap.
    remaining = (F.col("length") - F.col("at")).cast("long")
    max_match_size = remaining * (numerator + denominator) / numerator - F.col("size")
    postings = stage(
        placed.select(
            "family", "parts", "known", "size", F.size("shared").alias("length"), prefix
        )
        .groupBy("shingle", "family", "parts", "known")
        .agg(
            F.min("size").alias("smallest"),
            F.max(max_match_size).alias("largest_partner"),
        )
    )
    other_postings = postings.select("shingle", F.struct("*").alias("other"))
    family_pairs = (
        postings.join(other_postings, "shingle")
        .filter("family <= other.family AND (known = other.known) IS NOT TRUE")
        .filter(
            "smallest <= other.largest_partner AND other.smallest <= largest_partner"
        )
        .selectExpr(
            "family",
            "parts",
            "other.family AS other_family",
            "other.parts AS other_parts",
        )
        .distinct()
    )
    return (
        family_pairs.withColumn("part", F.explode(positions(F.col("parts"))))
        .withColumn("other_part", F.explode(positions(F.col("other_parts"))))
        .filter("family < other_family OR part <= other_part")
    )


def _join_tiles(
    placed: DataFrame, tiles: DataFrame, similarity: Similarity
) -> DataFrame:
    members = F.collect_list(
        F.struct("profile", "group", "size", "prefix", "docs", "shared")
    )
    blocks = stage(placed.groupBy("family", "part").agg(members.alias("host")))
    other_blocks = blocks.toDF("other_family", "other_part", "guest")
    is_cross_block = F.expr("family != other_family OR part != other_part")
    block_pairs = (
        tiles.join(other_blocks, ["other_family", "other_part"])
        .withColumn("guest", F.when(is_cross_block, F.col("guest")))
        .join(blocks, ["family", "part"])
        .filter(is_cross_block | (F.size("host") > 1))
    )

    def join_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair for batch in batches for pair in zip(batch["host"], batch["guest"])
        )
        link_batches = (
            join_tile(left.values, right.values, similarity.links)
            for left, right in pairs
        )
        return coalesce_batches(link_batches, 10_000)

    return stage(
        block_pairs.select("host", "guest").mapInArrow(join_block_pairs, LINKS_SCHEMA)
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Return the connected ``component`` and total ``partners`` of each linked profile."""
    profiles = links.groupBy("profile").agg(F.sum("partners").alias("partners"))
    edges = links.selectExpr("profile AS source", "root AS target")
    return stage(with_connected_components(profiles, "profile", edges))


def _link_profiles(
    profiles: DataFrame, similarity: Similarity, count_links: bool, block_shingles: int
) -> DataFrame:
    """Cluster profiles. Unless counting links, a first pass finds large clusters to prune."""
    placed = _assign_blocks(
        profiles.withColumn("known", F.lit(None).cast("long")), block_shingles
    )
    if count_links or placed.filter("parts > 1").isEmpty():
        return _find_components(
            _join_tiles(placed, _build_candidate_tiles(placed, similarity), similarity)
        )
    multi_block = placed.filter("parts > 1")
    initial_links = _join_tiles(
        multi_block, _build_intra_family_tiles(multi_block), similarity
    )
    clusters = with_aggregates(
        _find_components(initial_links), ["component"], members=F.count("*")
    )
    large_clusters = clusters.filter(
        F.col("members") * _MIN_PROFILE_WEIGHT * 4 >= block_shingles
    )
    known_clusters = large_clusters.select("profile", F.col("component").alias("known"))
    regrouped = multi_block.select(profiles.columns).join(
        known_clusters, "profile", "left"
    )
    placed = placed.filter("parts = 1").unionByName(
        _assign_blocks(regrouped, block_shingles)
    )
    return _find_components(
        initial_links.union(
            _join_tiles(placed, _build_candidate_tiles(placed, similarity), similarity)
        )
    )


def _similarity_join(
    docs: DataFrame, similarity: Similarity, count: bool, block_shingles: int
) -> DataFrame:
    texts = docs.select("doc_id", "text")
    screened = stage_result(
        docs.sparkSession, partial(screen_documents, texts, similarity)
    )
    copy_counts = screened.groupBy("set_id").agg(F.count("*").alias("copies"))
    sets = stage(
        build_set_profiles(texts, screened, similarity).join(copy_counts, "set_id")
    )
    doc_counts = sets.groupBy("profile").agg(F.sum("copies").alias("docs"))
    distinct_profiles = deduplicate_by_key(sets.drop("set_id", "copies"), ["profile"])
    profiles = stage(distinct_profiles.join(doc_counts, "profile"))
    components = _link_profiles(profiles, similarity, count, block_shingles)

    # Two sets with the same profile overlap in exactly that profile's shared shingles.
    links_within_profile = similarity.links(
        F.size("shared").cast("long"), 2 * F.col("size")
    )
    by_profile = profiles.select("profile", "docs", links_within_profile.alias("alike"))
    intra_profile_count = F.when(
        F.col("alike"), F.col("docs") - F.col("copies")
    ).otherwise(0)
    by_set = sets.join(
        by_profile.join(components, "profile", "left"), "profile"
    ).select(
        "set_id",
        F.coalesce("component", F.when(F.col("alike"), F.col("profile"))).alias(
            "component"
        ),
        (intra_profile_count + F.coalesce("partners", F.lit(0))).alias("partners"),
    )
    has_words = F.col("size") > 0
    cluster_id = F.when(has_words, F.coalesce("component", "set_id")).otherwise(
        F.xxhash64("key")
    )
    link_count = F.when(
        has_words, F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    ).otherwise(0)
    # A set with many copies skews this join, and Spark can only split it against a staged side.
    rows = screened.join(stage(copy_counts.join(by_set, "set_id", "left")), "set_id")
    rows = stage(
        rows.select(
            "key", "size", cluster_id.alias("class"), link_count.alias("n_links")
        )
    )
    canonical_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("first")
    return rows.join(stage(rows.groupBy("class").agg(canonical_key)), "class")


def _materialize_similarity_join(docs: DataFrame, *join_args) -> DataFrame:
    with staged_execution_settings(docs.sparkSession):
        return stage_result(
            docs.sparkSession, partial(_similarity_join, docs, *join_args)
        )


def find_similarity_clusters(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's lowest id).

    No link is missed, barring a 64-bit hash collision. ``count_links`` adds ``n_links``, the number
    of rows each row links with. This requires verifying every pair in a cluster, which clustering
    alone does not. ``block_shingles`` bounds task memory and doesn't affect the result.
    ``docs`` is read twice, so it should be materialised.

    Null texts and texts without words have no links. Duplicate rows link like any identical texts.
    Rows with the same id but different texts are treated separately, and null ids sort last.
    """
    return _materialize_similarity_join(
        docs, similarity, count_links, block_shingles
    ).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one full row per cluster, the one with the lowest id, and all rows without words."""
    clustered = _materialize_similarity_join(
        docs, similarity, False, BLOCK_SHINGLES
    ).filter("size > 0")
    duplicate_keys = (
        clustered.filter("key = first")
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    duplicate_keys = stage(duplicate_keys)
    excluded_keys = clustered.filter("key != first").select("key").union(duplicate_keys)
    unique_docs = filter_by_keys(docs, excluded_keys, "anti")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = filter_by_keys(docs, duplicate_keys, "semi")
    keyed = duplicates.select(
        document_key(duplicates).alias("key"), F.struct("*").alias("row")
    )
    return unique_docs.union(deduplicate_by_key(keyed, ["key"]).select("row.*"))
