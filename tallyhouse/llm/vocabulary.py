"""Load a SentencePiece model into the lookup arrays used for encoding and decoding."""

from __future__ import annotations

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyhouse.llm.merges import MergeRules

_WORD_BOUNDARY_MARKER = "▁"
_Piece = ModelProto.SentencePiece
# Unigram models score an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class Trie(NamedTuple):
    """An array-backed trie of vocabulary pieces.

    Node ``i`` has parent ``parents[i]``, code point ``codes[i]`` and piece id ``pieces[i]``.
    A parent of -1 denotes the root, and a piece id of -1 denotes a prefix that is not a piece.
    """

    parents: np.ndarray
    codes: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, piece_to_id: dict[str, int]) -> Trie:
        """Build a trie from a piece-to-id mapping."""
        prefixes = list(
            dict.fromkeys(p[: n + 1] for p in piece_to_id for n in range(len(p)))
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        rows = [
            (prefix_to_node.get(p[:-1], -1), ord(p[-1]), piece_to_id.get(p, -1))
            for p in prefixes
        ]
        return cls(*np.array(rows, np.int64).T.copy())

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of code points that are adjacent in at least one piece."""
        has_parent = self.parents >= 0
        return self.codes[self.parents[has_parent]], self.codes[has_parent]


class Vocabulary(NamedTuple):
    """Lookup tables for a BPE model, or for a unigram model if ``merge_rules`` is None.

    ``byte_ids`` is indexed by byte value, and the other arrays by token id. ``surfaces`` holds each
    token's decoded bytes. ``padded`` flags tokens whose leading space is a dummy prefix when they
    start a text.
    """

    serialized: bytes
    surfaces: pa.Array
    padded: pa.Array
    lengths: np.ndarray
    scores: np.ndarray
    merge_rules: MergeRules | None
    unknown: int
    byte_ids: np.ndarray
    trie: Trie
    longest_piece: int


def default_model_path() -> str:
    """Return the path to the 32,000-piece model under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model file on the driver; executors receive the vocabulary in task closures.

    The model must use byte fallback and have no user-defined or unused pieces.
    """
    serialized = Path(path or default_model_path()).read_bytes()
    model = ModelProto.FromString(serialized)
    trainer_spec = model.trainer_spec
    supported_types = (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
    if trainer_spec.model_type not in supported_types or not trainer_spec.byte_fallback:
        raise ValueError("only unigram and BPE models with byte fallback are supported")
    if any(
        piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")

    piece_to_id = {
        p.piece: i for i, p in enumerate(model.pieces) if p.type == _Piece.NORMAL
    }
    pieces = [piece.piece for piece in model.pieces]
    scores = np.array([piece.score for piece in model.pieces])
    unk_id = next(
        i for i, piece in enumerate(model.pieces) if piece.type == _Piece.UNKNOWN
    )
    scores[unk_id] = scores[list(piece_to_id.values())].min() - _UNKNOWN_PENALTY
    add_dummy_prefix = model.normalizer_spec.add_dummy_prefix
    return Vocabulary(
        serialized=serialized,
        surfaces=pa.array(
            [_decode_piece(piece, trainer_spec) for piece in model.pieces],
            pa.large_binary(),
        ),
        padded=pa.array(
            [
                add_dummy_prefix and piece.startswith(_WORD_BOUNDARY_MARKER)
                for piece in pieces
            ]
        ),
        lengths=np.array(
            [len(piece) if piece in piece_to_id else 1 for piece in pieces]
        ),
        scores=scores,
        merge_rules=(
            MergeRules.of(piece_to_id, scores)
            if trainer_spec.model_type == TrainerSpec.BPE
            else None
        ),
        unknown=unk_id,
        byte_ids=np.array(
            [pieces.index(f"<0x{value:02X}>") for value in range(256)], np.int32
        ),
        trie=Trie.of(piece_to_id),
        longest_piece=max(map(len, piece_to_id)),
    )


def _decode_piece(piece: ModelProto.SentencePiece, trainer_spec: TrainerSpec) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    if piece.type == _Piece.UNKNOWN:
        return trainer_spec.unk_surface.encode()
    return (
        b""
        if piece.type == _Piece.CONTROL
        else piece.piece.replace(_WORD_BOUNDARY_MARKER, " ").encode()
    )
