"""Vectorized tokenization and feature hashing for batches of text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from curbcount.llm.support.batches import lengths_to_offsets, mix_bits

# Each token's features are the full word, its prefixes (stems) and its suffix.
STEM_LENGTHS = (4, 5, 6)
SUFFIX_LENGTH = 4

_HASH_BASE = 0x9E3779B97F4A7C15


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _normalize_code_points(codes: np.ndarray) -> np.ndarray:
    """Lowercase alphanumeric code points and map all others to 0."""
    lookup = np.bincount(codes)
    for code in np.flatnonzero(lookup):
        lookup[code] = ord(chr(code).lower()[0]) if chr(code).isalnum() else 0
    return lookup[codes].view(np.uint64)


@dataclass(frozen=True)
class Tokens:
    """A batch of token sequences, stored as spans over a shared character array.

    ``offsets`` holds the index of each sequence's first token, followed by the total token count.
    """

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: Sequence[str]) -> tuple["Tokens", np.ndarray]:
        """Split texts into alphanumeric tokens and also return each text's character offset."""
        characters = _normalize_code_points(
            _code_points("".join(f" {text}" for text in [*texts, ""]))
        )
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        boundaries = np.flatnonzero(np.diff(characters > 0)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        return (
            cls(characters, starts, ends, np.searchsorted(starts, text_offsets)),
            text_offsets,
        )

    @classmethod
    def of_lists(cls, sequences: Sequence[Sequence[str]]) -> "Tokens":
        """Build a batch from pre-tokenized sequences."""
        words = [word or "" for sequence in sequences for word in sequence]
        bounds = lengths_to_offsets([len(word) for word in words])
        characters = _normalize_code_points(_code_points("".join(words) + " "))
        return cls(
            characters,
            bounds[:-1],
            bounds[1:],
            lengths_to_offsets([len(s) for s in sequences]),
        )

    def features(self) -> np.ndarray:
        """Return 64-bit rolling hashes with shape (feature, token), computed from prefix sums."""
        powers, inverse_powers = (
            np.full(len(self.characters), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), (self.characters * powers).cumsum()]
        )
        spans = [
            (self.starts, self.ends),
            *(
                (self.starts, np.minimum(self.starts + n, self.ends))
                for n in STEM_LENGTHS
            ),
            (np.maximum(self.ends - SUFFIX_LENGTH, self.starts), self.ends),
        ]
        hashes = [
            mix_bits((prefix_sums[end] - prefix_sums[start]) * inverse_powers[start])
            + np.uint64(i)
            for i, (start, end) in enumerate(spans)
        ]
        return np.array(hashes)
