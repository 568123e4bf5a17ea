"""Encoding documents into the ids of a SentencePiece model, and back.

Texts are cut wherever two characters stand side by side that no piece holds, which leaves
*stretches* of about a word. A task splits each distinct stretch once, see :mod:`.piece_table`, and
puts the texts' ids together from those. Nothing is shuffled.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritflow.errors import InputError
from meritflow.llm.batches import (
    BoundedCache,
    block_ranges,
    lengths_to_bounds,
    to_flat_bytes,
    from_flat_bytes,
    is_run_start,
    iter_text_blocks,
)
from meritflow.llm.piece_model import SPACE_MARK, PieceModel
from meritflow.llm.piece_table import PrefixTable

_BLOCK_BYTES = 2**22
_BLOCK_IDS = 2**20
_ID_TYPE = np.dtype(np.int32)

# The surrogateescape error handler maps each invalid UTF-8 byte to a code point in this range.
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    text: Column, model: PieceModel, *, add_start: bool = False, add_end: bool = False
) -> Column:
    """Encode the full text as an array of token ids, optionally adding the BOS and EOS ids.

    Null is treated as empty. Out-of-vocabulary characters fall back to byte tokens.
    """
    bos_eos_ids = _get_bos_eos_ids(model, add_start, add_end)

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            _Encoder(model, *bos_eos_ids).encode,
            iter_text_blocks(batches, _BLOCK_BYTES),
        )

    return encode_texts(F.make_valid_utf8(text))


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text, stripping the leading space added by encoding.

    A null array decodes to an empty string. Null, out-of-vocabulary and control ids are skipped.
    Each invalid UTF-8 byte is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for batch in batches:
            yield from decoder.decode(batch)

    return decode_ids(F.coalesce(ids.cast("array<int>"), F.array()))


def piece_round_trip(
    docs: DataFrame,
    model: PieceModel,
    *,
    add_start: bool = False,
    add_end: bool = False
) -> DataFrame:
    """Encode and decode each row in one pass, returning ``doc_id``, ``ids`` and ``decoded``.

    Rows are processed independently and never truncated, so duplicate rows give identical output
    and a null ``doc_id`` stays null. A null or empty text yields only the requested BOS/EOS ids and
    decodes to an empty string. Merges with equal scores are applied leftmost first. Other columns
    are ignored, and empty input gives empty output.
    """
    bos_eos_ids = _get_bos_eos_ids(model, add_start, add_end)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model, *bos_eos_ids)
        decoder = _Decoder(model)
        for ids in map(encoder.encode, iter_text_blocks(batches, _BLOCK_BYTES)):
            decoded = pa.concat_arrays(decoder.decode(ids))
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    round_trip = docs.select(
        "doc_id", encode_and_decode(F.make_valid_utf8("text")).alias("coded")
    )
    return round_trip.select("doc_id", "coded.*")


def _get_bos_eos_ids(
    model: PieceModel, add_start: bool, add_end: bool
) -> tuple[list[int], list[int]]:
    bos_ids = [model.start_id] * add_start
    eos_ids = [model.end_id] * add_end
    if None in bos_ids + eos_ids:
        raise InputError("the model has no such start or end id")
    return bos_ids, eos_ids


class _Encoder:
    """Per-task encoder with a bounded cache of encoded pre-tokens."""

    def __init__(
        self, model: PieceModel, bos_ids: list[int], eos_ids: list[int]
    ) -> None:
        self._model = model
        self._opening = bos_ids
        self._closing = eos_ids
        self._table = PrefixTable(model.scores, model.histories)
        self._remembered = BoundedCache(self._encode_stretches)
        # A byte pair can be split if its second byte starts a character and no piece has the pair.
        self._may_cut = np.tile(np.arange(256) & 0xC0 != 0x80, (256, 1))
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in model.ids), np.uint8
        )
        self._may_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixed = pc.binary_replace_slice(normalized, 0, 0, self._model.prefix)
        data, bounds = to_flat_bytes(pc.if_else(pc.equal(normalized, ""), "", prefixed))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._may_cut[data[:-1], data[1:]]
        is_split[bounds] = True
        split_points = np.flatnonzero(is_split)

        encoded = self._remembered.look_up(
            from_flat_bytes(data, split_points, pa.string())
        )
        packed, packed_bounds = to_flat_bytes(encoded)
        id_bounds = (
            packed_bounds[np.searchsorted(split_points, bounds)] // _ID_TYPE.itemsize
        )
        ids = packed.view(_ID_TYPE)
        row_indices = np.arange(len(bounds))
        for special_ids, side in (
            (self._opening, slice(-1)),
            (self._closing, slice(1, None)),
        ):
            if special_ids:
                ids = np.insert(ids, id_bounds[side], *special_ids)
                id_bounds = id_bounds + row_indices
        return pa.ListArray.from_arrays(id_bounds.astype(np.int32), ids)

    def _encode_stretches(self, pretokens: pa.Array) -> pa.Array:
        vocab = self._model.ids
        byte_ids = self._model.byte_ids
        ids, bounds = [], [0]
        for pretoken in pretokens.to_pylist():
            for piece in self._table.split(pretoken):
                if piece in vocab:
                    ids.append(vocab[piece])
                else:
                    ids += [byte_ids[byte] for byte in piece.encode()]
            bounds.append(len(ids) * _ID_TYPE.itemsize)
        return from_flat_bytes(np.array(ids, _ID_TYPE), np.array(bounds), pa.binary())


class _Decoder:
    """Per-task decoder."""

    def __init__(self, model: PieceModel) -> None:
        self._silent = len(model.surfaces)
        surfaces = [*model.surfaces, b""]
        unprefixed_surfaces = surfaces.copy()
        for piece, token_id in model.ids.items():
            unprefixed_surfaces[token_id] = piece.removeprefix(model.prefix).encode()
        self._surfaces = pa.array(surfaces + unprefixed_surfaces, pa.binary())
        self._is_audible = np.array([bool(surface) for surface in surfaces])
        self._is_high_byte = np.isin(np.arange(len(surfaces)), model.byte_ids[0x80:])

    def decode(self, encoded: pa.ListArray) -> Iterator[pa.Array]:
        """Decode each row of token ids, yielding the texts in blocks."""
        lengths = encoded.value_lengths().to_numpy()
        for row_slice in block_ranges(lengths_to_bounds(lengths), _BLOCK_IDS):
            ids = encoded[row_slice].flatten().fill_null(-1).to_numpy()
            sanitized_ids = np.where(
                (ids < 0) | (ids > self._silent), self._silent, ids
            )
            yield self._texts(sanitized_ids, lengths_to_bounds(lengths[row_slice]))

    def _texts(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        surface_ids = ids.copy()
        non_empty = np.append(np.flatnonzero(self._is_audible[ids]), len(ids))
        first_positions = non_empty[np.searchsorted(non_empty, bounds[:-1])]
        surface_ids[first_positions[first_positions < bounds[1:]]] += self._silent + 1

        # Decode each run of non-ASCII bytes as a unit and emit it at its first byte's position.
        positions = np.flatnonzero(self._is_high_byte[ids])
        row_indices = np.searchsorted(bounds, positions, "right")
        starts = np.flatnonzero(
            is_run_start(positions - np.arange(len(positions)))
            | is_run_start(row_indices)
        )
        raw = to_flat_bytes(self._surfaces.take(ids[positions]))[0]
        runs = from_flat_bytes(
            raw, np.append(starts, len(raw)), pa.binary()
        ).dictionary_encode()
        surface_ids[positions] = self._silent
        surface_ids[positions[starts]] = len(self._surfaces) + runs.indices.to_numpy()
        escaped = (
            run.decode(errors="surrogateescape") for run in runs.dictionary.to_pylist()
        )
        decoded_runs = pa.array(
            [_ESCAPED_BYTE_PATTERN.sub("�", run) for run in escaped], pa.binary()
        )

        data, data_bounds = to_flat_bytes(
            pa.concat_arrays([self._surfaces, decoded_runs]).take(surface_ids)
        )
        return from_flat_bytes(data, data_bounds[bounds], pa.string())
