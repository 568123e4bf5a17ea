"""Split texts into word chunks with prefix-free parsing, and count the phrases in those chunks.

A sliding *window* of words is a *trigger* if its hash is divisible by the period. A chunk spans
from one trigger to the end of the next, so a repeated passage always produces the same chunks, and
adjacent chunks overlap by one window. A chunk *owns* the word positions before its closing trigger.
Every phrase up to one word longer than the window therefore starts at a position owned by exactly
one chunk and is fully contained in it. See Boucher et al., "Prefix-free parsing for building big
BWTs", 2019.

Every word in a chunk or phrase is stored with a trailing space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meritflow.llm.batches import (
    lengths_to_bounds,
    to_flat_bytes,
    from_flat_bytes,
    coalesce_batches,
    bounds_to_parent_indices,
    expand_ranges,
    iter_row_blocks,
    mix64,
)

# Phrases never span a delimiter. Spaces and tabs separate the words within a phrase.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"

_SPACE = ord(" ")
_IS_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
_NORMALIZATION_TABLE = np.array(
    [
        _SPACE if b in PHRASE_DELIMITERS + BLANKS else b
        for b in bytes(range(256)).lower()
    ],
    "u1",
)

_PARSING_BLOCK_BYTES = 2**21
_COUNTING_BLOCK_BYTES = 2**23
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """The flattened words of rows tagged with a ``lang``. ``firsts`` holds the row offsets."""

    def __init__(
        self, data: np.ndarray, row_bounds: np.ndarray, langs: pa.Array
    ) -> None:
        bounds = np.append(0, np.flatnonzero(data == _SPACE) + 1)
        self.firsts = np.searchsorted(bounds, row_bounds)
        self.rows = bounds_to_parent_indices(self.firsts)
        self.langs = langs.dictionary_encode()
        self._words = from_flat_bytes(data, bounds, pa.string())

        # Hashing a word's length and its first and last eight bytes is sufficient: collisions
        # only add work, because counts are grouped by text.
        uint64_view = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(8, "u1")), strides=1
        )
        lengths = np.diff(bounds)
        read_sizes = np.minimum(lengths, 8)
        unused_bits = (64 - 8 * read_sizes).astype(np.uint64)
        head = uint64_view[bounds[:-1]] << unused_bits
        tail = uint64_view[bounds[1:] - read_sizes] << unused_bits
        seeds = np.array(
            [crc32(lang.encode()) for lang in self.langs.dictionary.to_pylist()], int
        )
        seeded_lengths = (
            lengths + seeds[self.langs.indices.to_numpy()][self.rows]
        ).astype(np.uint64)
        self._hashes = mix64(head ^ mix64(tail + seeded_lengths))

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Words":
        return cls(*to_flat_bytes(batch["text"]), batch["lang"])

    def phrase_hashes(self, size: int) -> np.ndarray:
        """Hash the ``size`` words starting at each position. Invalid where fewer words remain."""
        hashes = self._hashes
        for offset in range(1, size):
            hashes = hashes * _ODD_MULTIPLIER + np.roll(self._hashes, -offset)
        return mix64(hashes)

    def phrases(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        data, bounds = to_flat_bytes(self._words.take(expand_ranges(starts, sizes)))
        return from_flat_bytes(data, bounds[lengths_to_bounds(sizes)], pa.string())


@dataclass(frozen=True)
class PhraseFilter:
    """A blocked Bloom filter. Each phrase sets three bits in one of the 64-bit ``cells``."""

    cells: np.ndarray

    @staticmethod
    def marks(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell index and bitmask for each hash."""
        first, second, third = (
            np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12)
        )
        return ((hashes >> 32) * n_cells >> 32).view(np.int64), (
            first | second | third
        ).view("i8")

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cell_indices, bitmasks = self.marks(hashes, len(self.cells))
        return self.cells[cell_indices] & bitmasks == bitmasks


def parse(
    batches: Iterator[pa.RecordBatch], window: int, period: int
) -> Iterator[pa.RecordBatch]:
    """Split ``(lang, text)`` rows into chunks, each with its number of ``owned`` word positions.

    On average, one in ``period`` windows is a trigger. Delimiters also end a chunk, with no overlap.
    """
    for batch in iter_row_blocks(batches, _PARSING_BLOCK_BYTES):
        words, segment_bounds = _split_segments(batch)
        segment_ends = np.repeat(segment_bounds[1:], np.diff(segment_bounds))
        is_full_window = np.arange(len(segment_ends)) + window <= segment_ends
        is_chunk_start = is_full_window & (words.phrase_hashes(window) % period == 0)
        is_chunk_start[segment_bounds[:-1]] = True
        starts = np.flatnonzero(is_chunk_start)
        n_owned = np.diff(starts, append=len(segment_ends))
        chunks = words.phrases(
            starts, np.minimum(n_owned + window, segment_ends[starts] - starts)
        )
        langs = batch["lang"].take(words.rows[starts])
        yield pa.record_batch(
            {"lang": langs, "text": chunks, "owned": n_owned.astype(np.int32)}
        )


def count_phrases(
    batches: Iterator[pa.RecordBatch], size: int, shorter: PhraseFilter | None
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the ``size``-word phrases owned by chunks, weighted by ``count``.

    If the Bloom filter ``shorter`` is given, a phrase is pruned unless both its prefix and its
    suffix of ``size - 1`` words pass the filter.
    """
    for chunks in coalesce_batches(batches, _COUNTING_BLOCK_BYTES):
        words = _Words.of(chunks)
        n_phrases = np.maximum(np.diff(words.firsts) - size + 1, 0)
        starts = expand_ranges(
            words.firsts[:-1], np.minimum(n_phrases, chunks["owned"].to_numpy())
        )
        if shorter:
            is_frequent = shorter.may_hold(words.phrase_hashes(size - 1))
            starts = starts[is_frequent[starts] & is_frequent[starts + 1]]
        occurrences = {
            "lang": words.langs.indices.take(words.rows[starts]),
            "text": words.phrases(starts, np.full(len(starts), size)),
            "count": chunks["count"].take(words.rows[starts]),
        }
        by_phrase = pa.table(occurrences).group_by(["lang", "text"], use_threads=False)
        for sums in by_phrase.aggregate([("count", "sum")]).to_batches():
            langs = words.langs.dictionary.take(sums["lang"])
            yield pa.record_batch(
                {"lang": langs, "text": sums["text"], "count": sums["count_sum"]}
            )


def filter_marks(
    batches: Iterator[pa.RecordBatch], size: int, n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Yield the Bloom filter ``cell`` and ``bits`` to set for each ``size``-word phrase."""
    for phrases in iter_row_blocks(batches, _COUNTING_BLOCK_BYTES):
        words = _Words.of(phrases)
        cell_indices, bitmasks = PhraseFilter.marks(
            words.phrase_hashes(size)[words.firsts[:-1]], n_cells
        )
        yield pa.record_batch({"cell": cell_indices, "bits": bitmasks})


def _split_segments(batch: pa.RecordBatch) -> tuple[_Words, np.ndarray]:
    """Return the lowercased words and the word offsets of the segments between delimiters."""
    raw, bounds = to_flat_bytes(
        pc.binary_join_element_wise(batch["text"].cast(pa.string()), ".", "")
    )
    normalized = _NORMALIZATION_TABLE[raw]
    in_word = normalized != _SPACE
    keep_indices = np.flatnonzero(in_word | np.roll(in_word, 1))
    words = _Words(
        normalized[keep_indices], np.searchsorted(keep_indices, bounds), batch["lang"]
    )
    word_ends = np.flatnonzero(in_word & ~np.roll(in_word, -1))
    segment_ends = np.searchsorted(word_ends, np.flatnonzero(_IS_DELIMITER[raw]))
    return words, np.append(0, segment_ends[np.diff(segment_ends, prepend=0) > 0])
