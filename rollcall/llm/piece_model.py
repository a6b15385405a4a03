"""Reading the vocabulary of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary: ``surfaces`` holds each id's decoded bytes, and ``pieces`` each normal piece's text and score."""

    surfaces: list[bytes]
    pieces: dict[int, tuple[str, float]]
    byte_ids: list[int]
    is_bpe: bool
    prefix: bytes

    @classmethod
    def read(cls, path: str | Path) -> PieceModel:
        """Load a lossless unigram or BPE model: one with byte fallback and without normalization rules."""
        model = _fields(Path(path).read_bytes())
        trainer, normalizer = (
            _parse_singular_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALIZER)
        )
        if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE) or trainer.get(
            _SPACE_AS_SUFFIX
        ):
            raise ValueError(
                f"{path} is not a unigram or BPE model whose spaces precede their words"
            )
        if normalizer.get(_CHARACTER_MAP) or normalizer.get(_REMOVE_EXTRA_SPACES, True):
            raise ValueError(
                f"{path} normalizes its input, so texts could not be restored"
            )

        surfaces, pieces, byte_ids = [], {}, {}
        for piece_id, entry in enumerate(map(_parse_singular_fields, model[_PIECES])):
            text = entry[_TEXT].decode().replace(_SPACE_MARK, " ")
            piece_type = entry.get(_KIND, _NORMAL)
            if piece_type == _NORMAL:
                pieces[piece_id] = (
                    text,
                    struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0],
                )
                surfaces.append(text.encode())
            elif piece_type == _BYTE:
                byte_ids[byte := int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes([byte]))
            elif piece_type in (_UNKNOWN, _CONTROL):
                surfaces.append(b"")
            else:
                raise ValueError(
                    f"{path} has the user-defined or unused piece {text!r}"
                )
        if len(byte_ids) < 256:
            raise ValueError(f"{path} has no byte fallback")
        prefix = b" " if normalizer.get(_ADD_DUMMY_PREFIX, True) else b""
        return cls(
            surfaces,
            pieces,
            [byte_ids[byte] for byte in range(256)],
            trainer.get(_MODEL_TYPE) == _BPE,
            prefix,
        )


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) & 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: ints for varints, bytes otherwise."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[number].append(_read_varint(stream))
        else:
            fields[number].append(
                stream.read(
                    _read_varint(stream) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
                )
            )
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {number: values[-1] for number, values in _fields(message).items()}
