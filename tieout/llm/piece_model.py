"""Parse a SentencePiece model file from its protobuf format."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# SentencePiece's space marker, and its enum values for piece types and model types.
SPACE_MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with space markers decoded to spaces. A piece's id is its index in `pieces`.

    Scores are BPE merge ranks if `by_merges` is true, and log probabilities otherwise.
    """

    pieces: list[Piece]
    by_merges: bool
    adds_leading_space: bool
    rewrites_text: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            _piece(dict(_iter_protobuf_fields(value)))
            for number, value in fields
            if number == 1
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (2, 3)
        )
        model_type = trainer.get(3, UNIGRAM)
        if model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if any(piece.kind in (USER_DEFINED, UNUSED) for piece in pieces):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        character_map = normalizer.get(2)
        remove_extra_whitespaces = normalizer.get(4, True)
        return cls(
            pieces,
            by_merges=model_type == BPE,
            adds_leading_space=bool(normalizer.get(3, True)),
            rewrites_text=bool(character_map or remove_extra_whitespaces),
        )


def _piece(fields: dict[int, bytes | int]) -> Piece:
    [score] = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(
        fields[1].decode().replace(SPACE_MARKER, " "), score, fields.get(3, NORMAL)
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, bytes | int]]:
    """Yield (field number, value) pairs. Varints are decoded to ints; other values stay bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
