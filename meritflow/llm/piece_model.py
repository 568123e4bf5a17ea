"""Reading a SentencePiece model file, which is a protocol buffer."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from io import BytesIO

from meritflow.errors import InputError
from meritflow.llm.piece_table import MergeHistory, build_merge_histories
from meritflow.llm.tokens import tokenizer_path

# SentencePiece's whitespace marker. Replaced with a plain space when pieces are loaded.
SPACE_MARK = "▁"

# Field numbers and enum values from the public schema, sentencepiece_model.proto.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_START_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_BPE_MODEL_TYPE = 2

# The varint and length-delimited wire types, and the byte sizes of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback. ``surfaces`` maps each token id to its decoded bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    histories: dict[str, MergeHistory]
    byte_ids: list[int]
    surfaces: list[bytes]
    start_id: int | None
    end_id: int | None
    prefix: str


def load_piece_model(file: str, folder: str | os.PathLike | None = None) -> PieceModel:
    """Load a ``.model`` file from ``folder``, which defaults to ``TOKENIZER_DIR``.

    The file is only needed on the driver. Raises ``InputError`` if the model's token ids cannot be
    reproduced exactly, as with unigram models or models that normalize characters.
    """
    path = tokenizer_path(file, folder)
    try:
        return _parse_model(path.read_bytes())
    except (LookupError, TypeError, UnicodeError, struct.error) as error:
        raise InputError(f"{path} is not a SentencePiece model") from error


@cache
def _parse_model(serialized: bytes) -> PieceModel:
    fields = list(_iter_protobuf_fields(serialized))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == _PIECES
    ]
    trainer, normalizer, denormalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(value for number, value in fields if number == spec_field)
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    ids_by_kind = {kind: {} for kind in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE)}
    is_supported = {
        "type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "unknown characters": trainer.get(_BYTE_FALLBACK),
        "special pieces": all(
            piece.get(_KIND, _NORMAL) in ids_by_kind for piece in pieces
        ),
        "character map": not (
            normalizer.get(_CHARACTER_MAP) or denormalizer.get(_CHARACTER_MAP)
        ),
        "white space": normalizer.get(_MARKS_SPACES, True)
        and not (
            normalizer.get(_SQUEEZES_SPACES, True) or trainer.get(_SPACE_AS_SUFFIX)
        ),
    }
    if unsupported := [feature for feature, ok in is_supported.items() if not ok]:
        raise InputError(f"the model's {', '.join(unsupported)} cannot be reproduced")

    for id_, piece in enumerate(pieces):
        ids_by_kind[piece.get(_KIND, _NORMAL)][piece[_TEXT]] = id_
    ids = {
        text.decode().replace(SPACE_MARK, " "): id_
        for text, id_ in ids_by_kind[_NORMAL].items()
    }
    scores = {
        t: struct.unpack("<f", pieces[i].get(_SCORE, bytes(4)))[0]
        for t, i in ids.items()
    }
    byte_ids = [ids_by_kind[_BYTE][b"<0x%02X>" % byte] for byte in range(256)]
    surfaces = {
        **dict.fromkeys(
            ids_by_kind[_UNKNOWN].values(),
            trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        ),
        **{id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)},
        **{id_: text.encode() for text, id_ in ids.items()},
    }
    return PieceModel(
        ids=ids,
        scores=scores,
        histories=build_merge_histories(scores),
        byte_ids=byte_ids,
        surfaces=[surfaces.get(id_, b"") for id_ in range(len(pieces))],
        start_id=ids_by_kind[_CONTROL].get(trainer.get(_START_PIECE, b"<s>")),
        end_id=ids_by_kind[_CONTROL].get(trainer.get(_END_PIECE, b"</s>")),
        prefix=" " if normalizer.get(_DUMMY_PREFIX, True) else "",
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == _VARINT:
            yield field_number, read_varint()
        else:
            size = (
                read_varint()
                if wire_type == _DELIMITED
                else _FIXED_WIRE_TYPE_SIZES[wire_type]
            )
            yield field_number, stream.read(size)
