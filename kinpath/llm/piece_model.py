"""Read the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path

# The marker that represents a space within a piece.
SPACE_MARK = "▁"

# Protobuf field numbers in a model file, grouped by message: model, piece, trainer spec and
# normaliser spec.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE, _END_PIECE = 46, 47
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_TRIM_SPACES = 4
_MARK_SPACES = 5

_BPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """Piece texts, scores and types, indexed by id. ``adds_prefix`` prepends a space to the input."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_prefix: bool
    begin_piece: str
    end_piece: str
    unknown_surface: str

    @classmethod
    def read(cls, path: str | Path) -> PieceModel:
        """Load a BPE model with byte fallback and no normalisation; reject any other model."""
        model = _fields(Path(path).read_bytes())
        pieces = list(map(_parse_scalar_fields, model[_PIECES]))
        trainer, normaliser, denormaliser = (
            _parse_scalar_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        piece_types = tuple(
            piece.get(_KIND, PieceType.NORMAL.value) for piece in pieces
        )
        error_conditions = {
            "is not BPE": trainer.get(_MODEL_TYPE) != _BPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
            "leaves spaces unmarked": not normaliser.get(_MARK_SPACES, True),
            "removes white space": normaliser.get(_TRIM_SPACES, True),
            "maps characters": normaliser.get(_CHARACTER_MAP)
            or denormaliser.get(_CHARACTER_MAP),
            "has user-defined or unused pieces": {
                PieceType.USER_DEFINED,
                PieceType.UNUSED,
            }
            & set(piece_types),
        }
        if errors := [
            reason for reason, applies in error_conditions.items() if applies
        ]:
            raise ValueError(
                f"cannot encode with {path}: the model {' and '.join(errors)}"
            )
        return cls(
            pieces=tuple(piece[_TEXT].decode() for piece in pieces),
            scores=tuple(piece.get(_SCORE, 0.0) for piece in pieces),
            kinds=piece_types,
            adds_prefix=bool(normaliser.get(_ADD_PREFIX, True)),
            begin_piece=trainer.get(_BEGIN_PIECE, b"<s>").decode(),
            end_piece=trainer.get(_END_PIECE, b"</s>").decode(),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }

    def byte_ids(self) -> list[int]:
        """Return the piece id for each of the 256 byte values."""
        ids = self.ids_of(PieceType.BYTE)
        return [ids[f"<0x{byte:02X}>"] for byte in range(256)]


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message of only varints, floats and bytes into values by field number."""
    stream = BytesIO(message)
    fields = defaultdict(list)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    readers = {
        0: read_varint,
        2: lambda: stream.read(read_varint()),
        5: lambda: struct.unpack("<f", stream.read(4))[0],
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("not a SentencePiece model")
        fields[field_number].append(readers[wire_type]())
    return fields


def _parse_scalar_fields(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }
