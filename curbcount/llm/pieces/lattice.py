"""Segment words by finding the best path through a piece lattice, with a join and an aggregation.

A BPE model's scores are merge ranks, so summing them would give a different segmentation from the
one used in training. Instead, a path's cost is the sorted list of the merges that build its pieces,
compared lexicographically. This cost accumulates along a path, so the Viterbi algorithm applies,
and the lowest-cost path matches the result of greedy merging by rank.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.llm.pieces.vocabulary import Vocabulary
from curbcount.operators.joins import broadcast_if_small

# Sentinel that ends every merge list, so that an additional merge lowers a path's cost.
_END_OF_MERGES = 2**31 - 1


def _byte_ids(character: Column, first_byte_id: int) -> Column:
    byte_values = (
        F.conv(F.substring(F.hex(character), 2 * i + 1, 2), 16, 10) for i in range(4)
    )
    ids = F.array(*(value.cast("int") + first_byte_id for value in byte_values))
    return F.slice(ids, 1, F.octet_length(character))


def _offset_merges(merges: Column, start: Column, max_merges: int) -> Column:
    """Shift a piece's merges by its offset in the word. Avoids a lambda, which has no codegen."""
    shifted = F.array(*(F.get(merges, i) + start for i in range(max_merges)))
    return F.when(F.size(merges) > 0, F.slice(shifted, 1, F.size(merges))).otherwise(
        F.array()
    )


def _build_lattice_edges(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build an edge for each substring that is a piece, with byte fallback for other characters."""
    start, end = F.col("_start"), F.col("_end")
    min_start = F.greatest(end - vocabulary.longest_piece, F.lit(0))
    substring = F.substring("word", start + 1, end - start)
    pieces = words.sparkSession.createDataFrame(vocabulary.table)
    is_piece = pieces["id"].isNotNull()
    fallback = _byte_ids(substring, vocabulary.first_byte_id)
    edge = F.struct(
        end.alias("end"),
        start.alias("start"),
        F.when(is_piece, F.array(pieces["id"])).otherwise(fallback).alias("ids"),
        _offset_merges(pieces["merges"], start, vocabulary.longest_piece - 1).alias(
            "merges"
        ),
    )
    return (
        words.withColumn("_end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("_start", F.explode(F.sequence(min_start, end - 1)))
        .join(
            broadcast_if_small(pieces, len(vocabulary.table)),
            substring == pieces["piece"],
            "left",
        )
        .filter(is_piece | (end - start == 1))
        .select(words["*"], edge.alias("_edge"))
    )


def _find_best_path(edges: Column) -> Column:
    """Run Viterbi over edges sorted by end position and return the best full path's piece ids."""

    def make_path(merges: Column, ids: Column) -> Column:
        return F.struct(merges.alias("merges"), ids.alias("ids"))

    def relax_edge(paths: Column, edge: Column) -> Column:
        prev_path = paths[edge["start"]]
        edge_merges = edge["merges"]
        # Most edges add at most one merge, and appending is much faster than concatenating.
        merges = (
            F.when(F.size(edge_merges) == 0, prev_path["merges"])
            .when(
                F.size(edge_merges) == 1,
                F.sort_array(F.array_append(prev_path["merges"], edge_merges[0])),
            )
            .otherwise(F.sort_array(F.concat(prev_path["merges"], edge_merges)))
        )
        new_path = make_path(merges, F.array_append(prev_path["ids"], edge["ids"]))
        return (
            F.when(F.size(paths) == edge["end"], F.array_append(paths, new_path))
            .when(paths[edge["end"]]["merges"] <= merges, paths)
            .otherwise(F.array_append(F.slice(paths, 1, edge["end"]), new_path))
        )

    initial_paths = F.array(make_path(F.lit([_END_OF_MERGES]), F.array()))
    initial_paths = initial_paths.cast(
        "array<struct<merges:array<int>,ids:array<array<int>>>>"
    )
    return F.flatten(
        F.element_at(F.aggregate(edges, initial_paths, relax_edge), -1)["ids"]
    )


def segment_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the piece ``ids`` to distinct rows with a ``word`` of 1 to ``MAX_WORD_CHARS`` characters.

    If the input comes from a ``groupBy``, edges are aggregated within partitions without a shuffle.
    """
    # Presort the words so that edges are generated in grouping key order.
    edges = _build_lattice_edges(words.sortWithinPartitions(*words.columns), vocabulary)
    best_path_ids = _find_best_path(F.sort_array(F.collect_list("_edge")))
    return edges.groupBy(*words.columns).agg(best_path_ids.alias("ids"))
