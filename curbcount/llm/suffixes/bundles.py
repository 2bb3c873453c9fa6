"""Group adjacent suffixes into bundles for the shuffle, and find duplicates within each bucket.

Only a suffix's first ``length`` bytes, its "window", are compared. Shuffling every window would
move 100 times the corpus size. Instead, each window is anchored at its minimizer, the substring
with the smallest hash (Roberts et al., 2004). Equal windows have equal minimizers, and about 40
adjacent windows share one, so they are shuffled as a single bundle keyed by the minimizer's bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from curbcount.llm.suffixes.sorting import (
    KEY_BYTES,
    has_earlier_duplicate,
    has_duplicate_rank,
    sliding_uint64_keys,
    multikey_ranks,
)
from curbcount.llm.support.batches import slice_by_size, mix_bits, utf8_bytes

# A span with a null window is a confirmed duplicate. The rest still need a cross-bucket check.
SPANS_SCHEMA = "id long, variant int, start int, end int, window binary"

_WINDOWS_PER_BATCH = 1 << 17


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def as_binary(rows: np.ndarray) -> pa.Array:
    """Convert a byte matrix to a fixed-size binary Arrow array with one value per row."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(rows).ravel())]
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)


@dataclass(frozen=True)
class BundleLayout:
    """The layout of bundles for windows of ``length`` bytes.

    A bundle contains the windows that start ``near`` to ``far`` bytes before its ``anchor``. Its
    ``context`` is the text around the anchor, with bytes outside those windows zeroed.
    """

    length: int

    @property
    def lead(self) -> int:
        """The minimizer length in bytes, used to select and sort anchors."""
        return max(KEY_BYTES, self.length // 4 // KEY_BYTES * KEY_BYTES)

    @property
    def reach(self) -> int:
        """The maximum distance in bytes from a window's start to its anchor."""
        return self.length - self.lead

    @property
    def width(self) -> int:
        """The context size in bytes."""
        return self.reach + self.length

    def bundles(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield batches of bundles that cover every window of the documents exactly once."""
        data, offsets = utf8_bytes(docs["text"])
        columns = np.arange(self.width)
        shifts = np.arange(self.reach + 1)[:, None]
        after_start = columns >= self.reach - shifts
        before_end = columns < self.width - shifts
        for base in range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH):
            chunk = data[base : base + _WINDOWS_PER_BATCH + self.length - 1]
            anchor, first, last = (
                base + positions for positions in self._anchor_runs(chunk)
            )
            doc = np.searchsorted(offsets, anchor, "right") - 1
            first = np.maximum(first, offsets[doc])
            last = np.minimum(last, offsets[doc + 1] - self.length)
            doc, anchor, first, last = (
                arr[first <= last] for arr in (doc, anchor, first, last)
            )
            near, far = anchor - last, anchor - first
            context = sliding_window_view(np.pad(chunk, self.reach), self.width)[
                anchor - base
            ]
            context *= (after_start[far] & before_end[near]).view(np.uint8)
            yield pa.record_batch(
                {
                    "id": docs["id"].take(doc),
                    "variant": docs["variant"].take(doc),
                    "anchor": (anchor - offsets[doc]).astype(np.int32),
                    "near": near.astype(np.min_scalar_type(self.reach)),
                    "far": far.astype(np.min_scalar_type(self.reach)),
                    "context": as_binary(context),
                }
            )

    def sort_keys(self, bundles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort keys (minimizer plus a pseudorandom tie-breaking salt) and the salts."""
        ids, anchors = (
            bundles[name].to_numpy().astype(np.uint64) for name in ("id", "anchor")
        )
        variants = bundles["variant"].to_numpy().astype(np.uint64)
        salts = mix_bits(mix_bits(ids + (variants << np.uint64(32))) + anchors)
        minimizers = self._contexts(bundles)[:, self.reach : self.reach + self.lead]
        return (
            np.hstack([minimizers, salts.astype("<u8")[:, None].view(np.uint8)]),
            salts,
        )

    def repeats(self, bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Sort a bucket and yield ``SPANS_SCHEMA`` batches for windows with an earlier duplicate.

        Bundles are ranked by minimizer, then by full context. Only those that share a minimizer
        and aren't exact copies are ranked window by window. ``straddles`` marks minimizers that
        also occur in other buckets.
        """
        bucket = bucket.sort_by(
            [(name, "ascending") for name in ("id", "variant", "anchor")]
        )
        data = self._contexts(bucket).ravel()
        starts = np.arange(len(bucket)) * self.width
        near, far = (
            bucket[name].to_numpy().astype(np.int64) for name in ("near", "far")
        )
        is_cross_bucket = bucket["straddles"].to_numpy(zero_copy_only=False)
        shifts = np.arange(self.reach + 1)

        key_rank = multikey_ranks(data, starts + self.reach, self.lead)
        rows = np.flatnonzero(has_duplicate_rank(key_rank) | is_cross_bucket)
        group_keys = (key_rank[rows] * len(shifts) + near[rows]) * len(shifts) + far[
            rows
        ]
        is_copy = has_earlier_duplicate(
            multikey_ranks(data, starts[rows], self.width, group_keys)
        )
        copies, rows = rows[is_copy], rows[~is_copy]
        yield self._spans(bucket, copies, near[copies], far[copies])

        rows = rows[has_duplicate_rank(key_rank[rows]) | is_cross_bucket[rows]]
        window_mask = (near[rows, None] <= shifts) & (shifts <= far[rows, None])
        dup_mask = np.zeros_like(window_mask)
        for shift_slice in slice_by_size(window_mask.sum(axis=0), _WINDOWS_PER_BATCH):
            mask_row, shift = np.nonzero(window_mask[:, shift_slice])
            row = rows[mask_row]
            shift = shift + shift_slice.start
            suffixes = starts[row] + self.reach - shift
            ranks = multikey_ranks(
                data, suffixes, self.length, key_rank[row] * len(shifts) + shift
            )
            dup_mask[mask_row, shift] = is_duplicate = has_earlier_duplicate(ranks)
            pending = is_cross_bucket[row] & ~is_duplicate
            windows = sliding_window_view(data, self.length)[suffixes[pending]]
            yield self._spans(
                bucket, row[pending], shift[pending], shift[pending], windows
            )

        # All windows in a bundle overlap, so its duplicate windows merge into a single span.
        has_dup = dup_mask.any(axis=1)
        min_shift = dup_mask[has_dup].argmax(1)
        max_shift = self.reach - dup_mask[has_dup, ::-1].argmax(1)
        yield self._spans(bucket, rows[has_dup], min_shift, max_shift)

    def _anchor_runs(
        self, chunk: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's offset in a chunk, with the starts of its first and last windows."""
        keys = sliding_uint64_keys(chunk, "<").copy()
        n_hashes = len(chunk) - self.lead + 1
        hashes = keys[:n_hashes]
        for start in range(KEY_BYTES, self.lead, KEY_BYTES):
            hashes = hashes * np.uint64(1_000_003) + keys[start : start + n_hashes]
        offset_mask = np.uint64(0xFFFFFFFF)
        packed = mix_bits(hashes) & ~offset_mask | np.arange(n_hashes, dtype=np.uint64)
        minima = _sliding_minimum(packed, self.reach + 1)
        last = np.append(np.flatnonzero(minima[1:] != minima[:-1]), len(minima) - 1)
        return (
            (minima[last] & offset_mask).astype(np.int64),
            np.append(0, last[:-1] + 1),
            last,
        )

    def _contexts(self, bundles: pa.RecordBatch) -> np.ndarray:
        column = bundles["context"]
        size = len(column) * self.width
        offset = column.offset * self.width
        return np.frombuffer(column.buffers()[1], np.uint8, size, offset).reshape(
            -1, self.width
        )

    def _spans(
        self,
        bucket: pa.RecordBatch,
        rows: np.ndarray,
        near: np.ndarray,
        far: np.ndarray,
        windows: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        anchor = bucket["anchor"].to_numpy()[rows]
        window = pa.nulls(len(rows)) if windows is None else as_binary(windows)
        return pa.record_batch(
            {
                "id": bucket["id"].take(rows),
                "variant": bucket["variant"].take(rows),
                "start": (anchor - far).astype(np.int32),
                "end": (anchor - near + self.length).astype(np.int32),
                "window": window.cast(pa.binary()),
            }
        )
