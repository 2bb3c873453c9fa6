"""Join two bounded blocks of profiles within a task, without emitting a row per pair."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from curbcount.llm.support.batches import expand_run_lengths

# One row per linked profile, with its component root and linked document count within the tile.
LINKS_SCHEMA = "profile long, root long, partners long"

_SHINGLES_PER_BATCH = 2048


class _ProfileBlock:
    """A block of profiles and their group assignments, stored as NumPy arrays."""

    def __init__(self, profiles: pa.StructArray) -> None:
        field_names = "profile", "size", "prefix", "docs", "group"
        columns = (profiles.field(name).to_numpy() for name in field_names)
        self.ids, self.sizes, self.prefixes, self.docs, groups = columns
        shared = profiles.field("shared")
        self._offsets = shared.offsets.to_numpy()
        self._shingles = shared.values.to_numpy()
        self.lengths = np.diff(self._offsets).astype(np.int64)
        _, self.leaders, self.groups = np.unique(
            groups, return_index=True, return_inverse=True
        )

    def entries(
        self, members: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the members' leading shingles, sorted, and each one's index into ``members``."""
        rows, positions = expand_run_lengths(lengths[members])
        shingles = self._shingles[self._offsets[members][rows] + positions]
        order = np.argsort(shingles)
        return shingles[order], rows[order]


def _count_shared_shingles(*sides: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Count the shingles that each left row has in common with each right row."""
    shape = [rows.max() + 1 for _, rows in sides]
    common = np.intersect1d(sides[0][0], sides[1][0])
    overlaps = np.zeros(shape, np.int64)
    for start in range(0, len(common), _SHINGLES_PER_BATCH):
        batch = common[start : start + _SHINGLES_PER_BATCH]
        matrices = []
        for (shingles, rows), num_rows in zip(sides, shape):
            end = shingles.searchsorted(batch[-1], "right")
            span = slice(shingles.searchsorted(batch[0]), end)
            columns = batch.searchsorted(shingles[span])
            is_match = batch[columns] == shingles[span]
            matrices.append(np.zeros((num_rows, len(batch)), np.float32))
            matrices[-1][rows[span][is_match], columns[is_match]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _find_linked_pairs(
    left: _ProfileBlock, right: _ProfileBlock, is_similar: Callable
) -> np.ndarray:
    """Filter pairs of groups by size and prefix, then expand them and verify their members."""
    left_idx, right_idx = left.leaders, right.leaders
    max_overlap = np.minimum.outer(left.lengths[left_idx], right.lengths[right_idx])
    is_candidate = is_similar(
        max_overlap, np.add.outer(left.sizes[left_idx], right.sizes[right_idx])
    )
    is_candidate &= (
        _count_shared_shingles(
            left.entries(left_idx, left.prefixes),
            right.entries(right_idx, right.prefixes),
        )
        > 0
    )

    linked = is_candidate[np.ix_(left.groups, right.groups)] & np.not_equal.outer(
        left.ids, right.ids
    )
    left_idx = np.flatnonzero(linked.any(axis=1))
    right_idx = np.flatnonzero(linked.any(axis=0))
    if len(left_idx):
        overlaps = _count_shared_shingles(
            left.entries(left_idx, left.lengths),
            right.entries(right_idx, right.lengths),
        )
        linked[np.ix_(left_idx, right_idx)] &= is_similar(
            overlaps, np.add.outer(left.sizes[left_idx], right.sizes[right_idx])
        )
    return linked


def _find_component_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[sources] != roots[targets]
        sources = roots[sources[unmerged]]
        targets = roots[targets[unmerged]]
    return roots


def join_tile(
    left_profiles: pa.StructArray,
    right_profiles: pa.StructArray | None,
    is_similar: Callable,
) -> pa.RecordBatch:
    """Join two blocks, or self-join one, returning one ``LINKS_SCHEMA`` row per linked profile."""
    left = _ProfileBlock(left_profiles)
    right = left if right_profiles is None else _ProfileBlock(right_profiles)
    linked = _find_linked_pairs(left, right, is_similar)
    ids = np.union1d(left.ids, right.ids)
    left_idx = ids.searchsorted(left.ids)
    right_idx = ids.searchsorted(right.ids)
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[left_idx], link_counts[right_idx] = (
        linked @ right.docs,
        left.docs @ linked,
    )
    rows, columns = np.nonzero(linked)
    roots = ids[_find_component_roots(len(ids), left_idx[rows], right_idx[columns])]
    result = pa.record_batch({"profile": ids, "root": roots, "partners": link_counts})
    return result.filter(link_counts > 0)
