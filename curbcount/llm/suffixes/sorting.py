"""Multikey quicksort (Bentley and Sedgewick, 1997) of the suffixes in one bucket."""

import numpy as np

KEY_BYTES = 8


def sliding_uint64_keys(data: np.ndarray, byte_order: str = ">") -> np.ndarray:
    """Return a view whose element ``i`` is the eight bytes at offset ``i``, read as a uint64."""
    return np.ndarray(len(data) - KEY_BYTES + 1, f"{byte_order}u8", data, strides=(1,))


def multikey_ranks(
    data: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Rank suffixes by their first ``length`` bytes. ``length`` must be at least 8.

    Ties share the minimum rank. If ``groups`` is given, suffixes are ordered by group first. Each
    pass three-way partitions all unsorted ranges at once around random pivots, and only the
    partition equal to the pivot advances to the next eight bytes.
    """
    ranks = np.zeros(len(starts), np.int64)
    if not len(starts):
        return ranks
    keys = sliding_uint64_keys(data)
    suffix_ids = np.random.default_rng(0).permutation(len(starts))
    groups = ranks if groups is None else groups
    _, range_ids, sizes = np.unique(
        groups[suffix_ids], return_inverse=True, return_counts=True
    )
    range_starts = np.cumsum(sizes) - sizes
    depths = np.zeros(len(sizes), np.int64)
    while True:
        is_unsorted = (sizes > 1) & (depths < length)
        is_active = is_unsorted[range_ids]
        finished = np.flatnonzero(~is_active)
        ranks[suffix_ids[finished]] = range_starts[range_ids[finished]]
        suffix_ids = suffix_ids[is_active]
        range_ids = (np.cumsum(is_unsorted) - 1)[range_ids[is_active]]
        if not len(suffix_ids):
            return ranks
        range_starts = range_starts[is_unsorted]
        depths = depths[is_unsorted]

        key_offsets = np.minimum(depths, length - KEY_BYTES)
        key = keys[starts[suffix_ids] + key_offsets[range_ids]].astype(np.uint64)
        pivots = np.empty(len(range_starts), np.uint64)
        pivots[range_ids] = key
        pivot = pivots[range_ids]
        range_ids = 3 * range_ids + (key >= pivot) + (key > pivot)

        sizes = np.bincount(range_ids, minlength=3 * len(range_starts))
        partition_sizes = sizes.reshape(-1, 3)
        range_starts = (
            range_starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        depths = (depths[:, None] + [0, KEY_BYTES, 0]).ravel()


def has_duplicate_rank(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes whose rank is not unique."""
    return np.bincount(ranks)[ranks] > 1


def has_earlier_duplicate(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes whose rank also occurs at a lower index."""
    indices = np.arange(len(ranks))
    first_indices = np.full(len(ranks), len(ranks))
    np.minimum.at(first_indices, ranks, indices)
    return first_indices[ranks] < indices
