"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from curbcount.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import make_documents, random_words, make_partitioned_df
from tests.support import assert_same_rows


def make_benchmark(spark, texts):
    return make_partitioned_df(
        spark, pa.table({"item_id": range(len(texts)), "text": texts, "words": texts})
    )


def overlaps(text, item):
    words, item = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    for offset in range(-len(item), len(words)) if len(item) >= 7 else ():
        matches = [
            0 <= offset + i < len(words) and words[offset + i] == w
            for i, w in enumerate(item)
        ]
        min_matches = min(11, len(item))
        if sum(matches) >= min_matches and any(
            sum(matches[i : i + 13]) >= min_matches for i in range(len(item))
        ):
            return True
    return False


def test_contamination_results_match_brute_force(spark):
    rng = random.Random(1)
    items = [random_words(rng, count) for count in (13, 40, 25, 9, 4)] + [
        ["la", "li"] * 20
    ]

    def embed_in_document(words, replaced_positions):
        words = [
            "swapped" if i in replaced_positions else word
            for i, word in enumerate(words)
        ]
        padding = random_words(rng, rng.randint(0, 6))
        return rng.choice([" ", ", ", "!\n"]).join([*padding, *words, *padding]).title()

    texts = [
        embed_in_document(items[0], positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    for _ in range(150):
        words = rng.choice(items)[rng.randint(0, 3) :][: rng.randint(5, 40)]
        texts.append(
            embed_in_document(words, rng.choices(range(40), k=rng.randint(0, 9)))
        )
    rows = [
        *enumerate([*texts, None, ""]),
        (0, texts[0]),
        (0, "clean"),
        (None, texts[1]),
    ]
    items = [*map(" ".join, items), None, ""]

    result_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, [*items, items[1].upper()])
    )
    expected = [
        (doc_id, any(hits), ",".join(str(i) for i, hit in enumerate(hits) if hit))
        for doc_id, text in rows
        for hits in [[overlaps(text, item) for item in items]]
    ]
    item_ids_expr = "array_join(array_distinct(overlaps.item_id)::array<string>, ',')"
    assert_same_rows(
        result_df.selectExpr("doc_id", "contaminated", item_ids_expr), expected
    )


def test_locates_overlap_at_end_of_long_text_and_drops_document(spark):
    rng = random.Random(2)
    item, long_text = (" ".join(random_words(rng, count)) for count in (30, 100_000))
    docs_df = make_documents(
        spark, [(1, f"{long_text} {item}"), (2, long_text), (3, None), (1, "clean")]
    )
    (row,) = (
        find_contamination(docs_df, make_benchmark(spark, [item]))
        .filter("contaminated")
        .collect()
    )
    assert row.overlaps == [(100_000, 100_030, 0)]
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [item]))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "n_chars"), [(1, 5), (2, len(long_text)), (3, None)]
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("#######",))
