"""Load a SentencePiece vocabulary and the per-piece metadata needed to build the lattice."""

from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# A merge is encoded as ``rank * MAX_WORD_CHARS + offset``, so lower values are merged first.
MAX_WORD_CHARS = 256


@dataclass(frozen=True)
class Vocabulary:
    """A BPE model with byte fallback and no text normalisation. Spaces are stored literally.

    ``table`` holds each text ``piece``, its ``id`` and the ``merges`` that build it from
    characters. ``surfaces`` maps each id to its bytes. ``joinable[a, b]`` is true if any piece
    contains byte ``a`` immediately followed by byte ``b``.
    """

    table: pa.Table
    surfaces: tuple[bytes, ...]
    first_byte_id: int
    longest_piece: int
    joinable: np.ndarray


def _get_merge_sequence(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the merges that build a piece, or None if the piece is unreachable."""
    symbols, merges = list(piece), []
    while len(symbols) > 1:
        offsets = accumulate(map(len, symbols), initial=0)
        candidates = [
            (ranks[left + right] * MAX_WORD_CHARS + offset, i)
            for i, ((left, right), offset) in enumerate(zip(pairwise(symbols), offsets))
            if left + right in ranks
        ]
        if not candidates:
            return None
        merge, i = min(candidates)
        merges.append(merge)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return merges


@cache
def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a ``.model`` file. It only needs to exist on the machine that submits the job."""
    model = SentencePieceProcessor(model_file=model_file)
    all_ids = range(model.get_piece_size())
    first_byte_id = model.piece_to_id("<0x00>")
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    normal_ids = (
        piece_id
        for piece_id in all_ids
        if not any(check(piece_id) for check in special_checks)
    )
    piece_to_id = {
        model.id_to_piece(piece_id).replace("▁", " "): piece_id
        for piece_id in normal_ids
    }
    scores = np.array([model.get_score(piece_id) for piece_id in piece_to_id.values()])
    is_bpe = not (scores % 1).any()
    preserves_text = model.normalize("ﬁ  A") == "▁ﬁ▁▁A"
    if not (is_bpe and preserves_text and model.is_byte(first_byte_id)):
        raise ValueError(
            "expected a BPE model with byte fallback and without normalisation"
        )

    ranks = dict(zip(piece_to_id, np.unique(-scores, return_inverse=True)[1].tolist()))
    rows = [
        {
            "piece": piece,
            "id": piece_to_id[piece],
            "merges": _get_merge_sequence(piece, ranks),
        }
        for piece in piece_to_id
    ]
    schema = pa.schema(
        {"piece": pa.string(), "id": pa.int32(), "merges": pa.list_(pa.int32())}
    )
    surfaces = [b""] * len(all_ids)
    joinable = np.zeros((256, 256), bool)
    surfaces[first_byte_id : first_byte_id + 256] = (
        bytes([byte]) for byte in range(256)
    )
    for piece, piece_id in piece_to_id.items():
        surfaces[piece_id] = piece.encode()
        for pair in pairwise(surfaces[piece_id]):
            joinable[pair] = True
    table = pa.Table.from_pylist(rows, schema).drop_null()
    return Vocabulary(
        table, tuple(surfaces), first_byte_id, max(map(len, piece_to_id)), joinable
    )
