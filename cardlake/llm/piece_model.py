"""Parser for SentencePiece model files, which are serialized protocol buffers."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import SparkSession

from cardlake.session import ship_module_to_executors

ship_module_to_executors(__name__)

_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class SentencePieceModel:
    """The vocabulary, ordered by token id, and the settings needed for encoding."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    [score] = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, PieceType(fields.get(3, PieceType.NORMAL)))


def parse_model(content: bytes) -> SentencePieceModel:
    """Parse a unigram or BPE model that marks whitespace as a prefix. Reject any other model."""
    fields = list(_fields(content))
    pieces = tuple(
        _parse_piece(value) for field_number, value in fields if field_number == 1
    )
    trainer_spec, normalizer_spec = (
        dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (2, 3)
    )
    model_type = trainer_spec.get(3, _UNIGRAM)
    space_is_suffix = trainer_spec.get(24, False)
    if (
        model_type not in (_UNIGRAM, _BPE)
        or space_is_suffix
        or not normalizer_spec.get(5, True)
    ):
        raise ValueError(
            "only unigram and BPE models that mark leading spaces are supported"
        )
    if any(piece.kind == PieceType.UNUSED for piece in pieces):
        raise ValueError("models with unused pieces are not supported")
    return SentencePieceModel(
        pieces,
        is_bpe=model_type == _BPE,
        unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
        character_map=normalizer_spec.get(2, b""),
        add_dummy_prefix=bool(normalizer_spec.get(3, True)),
        remove_extra_spaces=bool(normalizer_spec.get(4, True)),
    )


def read_model(spark: SparkSession, path: str) -> SentencePieceModel:
    """Load a model from a Spark-readable URL or a local path on the submitting machine."""
    if "://" in path:
        return parse_model(
            bytes(spark.read.format("binaryFile").load(path).first().content)
        )
    with open(path, "rb") as file:
        return parse_model(file.read())
