"""Load a SentencePiece BPE vocabulary into the structures used for encoding and token counting.

BPE starts from single characters and repeatedly merges the adjacent pair that forms the lowest-ranked piece, leftmost
first. A piece is always built from the same two parts, regardless of context. Each piece therefore has a fixed merge
tree, and these trees fully determine which pieces can be adjacent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2 as model_format

from sparkintake.llm.arrays import to_byte_buffer

SPACE_MARK = "▁"

# Symbol 0 marks the end of a text. Symbols 1 to 4 represent out-of-vocabulary characters by UTF-8 byte length.
END = 0
FIRST_KNOWN_SYMBOL = 5
_UTF8_LIMITS = (0, 0x80, 0x800, 0x10000, 0x110000)


@dataclass
class PieceModel:
    """Sorted reachable BPE pieces, with space marks replaced by spaces. Lists align with ``pieces`` unless noted."""

    pieces: list[str]
    ids: list[int]
    ranks: list[float]
    parts: list[
        tuple[int, int] | None
    ]  # Indices of the two pieces merged into this one; None for a single character.
    byte_ids: list[int]  # Indexed by byte value.
    surfaces: list[bytes]  # Decoded bytes, indexed by token id.

    @property
    def alphabet(self) -> list[str]:
        """The in-vocabulary characters, in symbol order."""
        return [piece for piece in self.pieces if len(piece) == 1]

    def symbol_table(self) -> np.ndarray:
        """Build a lookup table from code point to symbol, preserving the order of in-vocabulary characters."""
        table = np.repeat(
            np.arange(1, FIRST_KNOWN_SYMBOL, dtype=np.uint16), np.diff(_UTF8_LIMITS)
        )
        known_code_points = list(map(ord, self.alphabet))
        table[known_code_points] = FIRST_KNOWN_SYMBOL + np.arange(
            len(known_code_points)
        )
        return table


def load_piece_model(path: str) -> PieceModel:
    """Load a ``.model`` file. It must be BPE with byte fallback and no normalization other than a leading space."""
    model = model_format.ModelProto.FromString(Path(path).read_bytes())
    types = model.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    entries = [
        (entry.piece.replace(SPACE_MARK, " "), entry.type, -entry.score)
        for entry in model.pieces
    ]
    piece_to_id = {
        piece: i
        for i, (piece, piece_type, _) in enumerate(entries)
        if piece_type == types.NORMAL
    }
    ranks = {piece: entries[token_id][2] for piece, token_id in piece_to_id.items()}
    merges = {
        piece: parts for piece in piece_to_id if (parts := _last_merge(piece, ranks))
    }

    requirements = {
        "be BPE with byte fallback": trainer.model_type == trainer.BPE
        and trainer.byte_fallback,
        "not normalise text": not normalizer.precompiled_charsmap
        and not normalizer.remove_extra_whitespaces,
        "start each text with a space": normalizer.add_dummy_prefix
        and not trainer.treat_whitespace_as_suffix,
        "have no user-defined or unused pieces": not {types.USER_DEFINED, types.UNUSED}
        & {e[1] for e in entries},
        "have no piece that spans two words": not any(
            " " in piece.lstrip(" ") for piece in piece_to_id
        ),
        "have a piece for each character that it uses": set("".join(piece_to_id))
        <= piece_to_id.keys(),
        "rank no piece before its parts": all(
            len(part) == 1 or ranks[part] <= ranks[piece]
            for piece, parts in merges.items()
            for part in parts
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model {path} must {' and '.join(unmet)}")

    def decode_piece(piece: str, piece_type: int) -> bytes:
        if piece_type == types.BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        return (
            {types.NORMAL: piece, types.UNKNOWN: trainer.unk_surface}
            .get(piece_type, "")
            .encode()
        )

    pieces = sorted(
        piece for piece in piece_to_id if len(piece) == 1 or piece in merges
    )
    piece_to_index = {piece: i for i, piece in enumerate(pieces)}
    surfaces = [decode_piece(piece, piece_type) for piece, piece_type, _ in entries]
    return PieceModel(
        pieces=pieces,
        ids=[piece_to_id[piece] for piece in pieces],
        ranks=[ranks[piece] for piece in pieces],
        parts=[
            tuple(map(piece_to_index.get, merges[piece])) if piece in merges else None
            for piece in pieces
        ],
        byte_ids=sorted(
            (i for i, entry in enumerate(entries) if entry[1] == types.BYTE),
            key=surfaces.__getitem__,
        ),
        surfaces=surfaces,
    )


def _last_merge(piece: str, ranks: dict[str, float]) -> list[str] | None:
    """Return the two parts that BPE merges into ``piece``, or None if it is a single character or unreachable."""
    parts = list(piece)
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            return None
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts if len(parts) == 2 else None


def normalize(texts: pa.Array) -> pa.Array:
    """Normalize texts as the model does: replace space marks with spaces and prepend a space to non-empty texts."""
    prefixed = pc.binary_replace_slice(
        pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
    )
    return pc.if_else(pc.equal(texts, ""), texts, prefixed)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text in code points."""
    joined = str(to_byte_buffer(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), pc.utf8_length(
        texts
    ).to_numpy().astype(np.int64)
