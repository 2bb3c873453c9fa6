"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import string

import pyarrow.parquet as pq
import pytest

from curbcount.llm.jaccard import join
from curbcount.llm.jaccard.join import drop_near_duplicates, find_similarity_clusters
from curbcount.llm.jaccard.profiles import Similarity
from curbcount.llm.queries import similar_documents
from tests.llm.corpus import make_documents, random_words
from tests.support import assert_same_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_brute_force_matches(rows, shingle_size, threshold_pct):
    def get_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        starts = range(max(len(words) - shingle_size + 1, 1))
        return {" ".join(words[i : i + shingle_size]) for i in starts} - {""}

    def is_similar(a, b):
        return a and 100 * (overlap := len(a & b)) >= threshold_pct * (
            len(a) + len(b) - overlap
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    adjacency = [[] for _ in rows]
    components = [{i} for i in range(len(rows))]
    for i, shingles in enumerate(shingle_sets):
        for j in (j for j in range(i) if is_similar(shingles, shingle_sets[j])):
            adjacency[i].append(j), adjacency[j].append(i)
            if components[i] is not components[j]:
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
    return [
        (row[0], len(shingles), min(rows[j][0] for j in members), len(neighbors))
        for row, shingles, members, neighbors in zip(
            rows, shingle_sets, components, adjacency
        )
    ]


def apply_random_edits(rng, words, num_edits, replacements):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            replacements, k=rng.randint(0, 1)
        )
    return words


def make_edge_case_rows():
    rng = random.Random(3)
    replacements, base_doc, chained_doc, long_doc = (
        random_words(rng, n) for n in (3, 110, 90, 30_000)
    )
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "É",
        "é",
        "a b c d",
        "a b c d a b c d",
    ]
    texts += [
        " ".join(apply_random_edits(rng, base_doc, rng.randint(0, 5), replacements))
        for _ in range(150)
    ]
    texts += [
        " ".join(chained_doc := apply_random_edits(rng, chained_doc, 2, replacements))
        for _ in range(40)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(3, 60))) for _ in range(60)]
    texts += [
        " ".join(apply_random_edits(rng, long_doc, num_edits, replacements))
        for num_edits in (0, 50, 4000)
    ]
    # With four-word shingles, sharing 17 of 20 falls exactly on the 0.85 threshold.
    texts += [" ".join(map(str, range(count))) for count in (23, 20, 16)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *[(-1, "a repeated row")] * 2,
        (-1, "the same id with another text"),
    ]


@pytest.mark.parametrize("width, percent, count_links", [(4, 85, False), (5, 80, True)])
def test_edge_case_texts_in_small_blocks_match_brute_force(
    spark, width, percent, count_links
):
    rows = make_edge_case_rows()
    config = Similarity(width, percent / 100)
    result_df = find_similarity_clusters(
        make_documents(spark, rows), config, count_links, 2048
    )
    expected = compute_brute_force_matches(rows, width, percent)
    assert_same_rows(result_df, [row if count_links else row[:3] for row in expected])


def test_sample_corpus_matches_brute_force(spark, sample_data):
    table = pq.read_table(f"{sample_data}/documents.parquet").to_pydict()
    expected = compute_brute_force_matches(
        list(zip(table["doc_id"], table["text"])), 4, 85
    )
    assert_same_rows(similar_documents(spark, sample_data), expected)


def test_counts_all_edges_within_connected_component(spark, tmp_path):
    # Nested sets of 20, 20, 19, 17 and 15 shingles. Sharing 17 of 20 just meets the threshold.
    texts = [" ".join(map(str, range(count))) for count in (23, 23, 22, 20, 18)]
    rows = enumerate([*texts, "alone", None, None])
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    connected = [
        (0, 20, 0, 3),
        (1, 20, 0, 3),
        (2, 19, 0, 3),
        (3, 17, 0, 4),
        (4, 15, 0, 1),
    ]
    singletons = [(5, 1, 5, 0), (6, 0, 6, 0), (7, 0, 7, 0)]
    assert_same_rows(similar_documents(spark, str(tmp_path)), connected + singletons)


def test_tile_count_scales_linearly_with_component_size(spark, monkeypatch):
    rng = random.Random(5)
    counts = []
    original_join_tiles = join._join_tiles
    replacements = random_words(rng, 2)
    base_doc = random_words(rng, 120)
    rows = [
        (n, " ".join(apply_random_edits(rng, base_doc, n % 3, replacements)))
        for n in range(3000)
    ]

    def spy_join_tiles(blocks_df, tiles_df, config):
        counts.append(
            (tiles_df.count(), blocks_df.select("family", "part").distinct().count())
        )
        return original_join_tiles(blocks_df, tiles_df, config)

    monkeypatch.setattr(join, "_join_tiles", spy_join_tiles)
    result_df = find_similarity_clusters(
        make_documents(spark, rows), Similarity(4, 0.8), block_shingles=4096
    )
    assert {row.component_id for row in result_df.collect()} == {0}
    assert all(
        num_blocks > 25 and num_tiles < 6 * num_blocks
        for num_tiles, num_blocks in counts
    ), counts


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = " ".join(random_words(random.Random(7), 200))
    rows = [
        (None, text),
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, "alone"),
    ]
    docs_df = make_documents(spark, [*rows, (1, None), (2, None), (4, "")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2, 3, 4, 9]
