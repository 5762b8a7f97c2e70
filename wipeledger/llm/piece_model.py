"""Reads the vocabulary and settings from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Piece types, model type and field numbers, as defined by the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by token id. Pieces use plain spaces instead of the space mark, as both encode the same."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    adds_leading_space: bool
    unknown_surface: str


def read_piece_model(path: str | None = None) -> PieceModel:
    """Read a SentencePiece model file, defaulting to `$TOKENIZER_DIR/piece_bpe_32k.model`.

    Exact encoding requires a BPE model with byte fallback that does not rewrite text. Other models raise ValueError.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    messages = [
        (field_number, dict(_fields(content)))
        for field_number, content in _fields(Path(path).read_bytes())
    ]
    entries = [message for field_number, message in messages if field_number == _PIECES]
    settings = dict(messages)
    trainer = settings[_TRAINER]
    normalizer = settings[_NORMALIZER]
    kinds = [entry.get(_KIND, NORMAL) for entry in entries]
    error_conditions = {
        "is not a merge model": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": kinds.count(BYTE) != 256,
        "has user-defined or unused pieces": not set(kinds)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or settings.get(_DENORMALIZER, {}).get(_CHARACTER_MAP),
        "drops spaces": normalizer.get(_SQUEEZE_SPACES, True),
        "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_MARK_SPACES, True),
    }
    if errors := [error for error, applies in error_conditions.items() if applies]:
        raise ValueError(f"{path} cannot be used: it {' and '.join(errors)}")
    pieces = [entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
    return PieceModel(
        pieces=pieces,
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        kinds=kinds,
        begin_id=pieces.index(trainer.get(_BEGIN_PIECE, b"<s>").decode()),
        end_id=pieces.index(trainer.get(_END_PIECE, b"</s>").decode()),
        adds_leading_space=bool(normalizer.get(_LEADING_SPACE, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised Protocol Buffers message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
