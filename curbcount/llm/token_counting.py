"""Token counting with a byte-level BPE vocabulary.

No token spans a visible ASCII character and a following space or newline. Texts are split into
"words" at those boundaries, so each distinct word is encoded only once per batch.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcount.llm.support.arrays import or_empty
from curbcount.llm.support.batches import (
    slice_by_size,
    lengths_to_offsets,
    iter_releasing_memory,
    utf8_bytes,
)

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RUN_LENGTH = 16_384

_BYTES_PER_BATCH = 12 << 20


def _split_long_runs(text: str) -> list[str]:
    """Split very long runs of whitespace or non-whitespace, which would stall the tokenizer."""
    if len(text) <= MAX_RUN_LENGTH:
        return [text]
    long_run_pattern = rf"(?<!\S)\S{{{MAX_RUN_LENGTH},}}|(?<!\s)\s{{{MAX_RUN_LENGTH},}}"
    runs = re.finditer(long_run_pattern, text)
    boundaries = [
        offset for run in runs for offset in range(*run.span(), MAX_RUN_LENGTH)[1:]
    ]
    return [
        text[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(text)])
    ]


def _is_word_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    is_visible = (before >= ord("!")) & (before <= ord("~"))
    return is_visible & ((after == ord(" ")) | (after == ord("\n")))


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and each text's offset into them."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _is_word_boundary(data[:-1], data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(boundaries, offsets)


class _TokenCounter:
    """A per-task encoder with a lookup table of token lengths in bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._encode = tiktoken.Encoding(
            "counting", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def per_text(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text."""
        words, text_offsets = _split_words(texts)
        counts = self._per_word(words.dictionary)[words.indices.to_numpy()]
        return np.diff(lengths_to_offsets(counts)[text_offsets])

    def _per_word(self, words: pa.Array) -> np.ndarray:
        """Count the tokens in each word.

        Most words keep their boundaries when concatenated in any order, so one call encodes them.
        """
        data, offsets = utf8_bytes(words)
        sizes = np.diff(offsets)
        counts = np.zeros(len(words), np.int32)
        batchable = _is_word_boundary(data[offsets[1:] - 1], data[offsets[:-1]]) & (
            sizes <= MAX_RUN_LENGTH
        )
        tokens = self._encode(data[np.repeat(batchable, sizes)].tobytes().decode())
        token_starts = lengths_to_offsets(self._token_bytes[np.array(tokens, np.int32)])
        counts[batchable] = np.diff(
            np.searchsorted(token_starts, lengths_to_offsets(sizes[batchable]))
        )
        remaining_words = map(_split_long_runs, words.filter(~batchable).to_pylist())
        counts[~batchable] = [
            sum(len(self._encode(part)) for part in parts) for parts in remaining_words
        ]
        return counts


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE vocabulary. Its ``version`` changes whenever its file does."""

    version: str
    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path) -> "Tokenizer":
        """Read a ``.tiktoken`` rank file. The file only needs to exist on the driver."""
        content = Path(path).read_bytes()
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls(
            f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:8]}", ranks
        )

    def count(self, text: Column) -> Column:
        """Count tokens in ``text``, splitting long runs every ``MAX_RUN_LENGTH`` characters."""
        ranks = self.ranks

        @F.arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = _TokenCounter(ranks)
            for texts in iter_releasing_memory(batches):
                counts = np.zeros(len(texts), np.int64)
                for chunk in slice_by_size(
                    pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
                ):
                    counts[chunk] = counter.per_text(texts[chunk])
                yield pa.array(counts)

        return count_tokens(or_empty(text))
