"""Working on Arrow batches with NumPy, for the code that runs inside tasks.

Many strings or lists are held as one flat array and its *bounds*: item ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_REMEMBERED_BYTES = 2**24


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of items of these lengths laid end to end."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element of a flat array, the item that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values mixed one to one, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary array, without copying the bytes."""
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    bounds = bounds[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_flat_bytes(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The inverse of :func:`flat_bytes`, for ``pa.string()`` or ``pa.binary()``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def block_ranges(bounds: np.ndarray, block_size: int) -> Iterator[slice]:
    """Consecutive items that together hold up to ``block_size``; a larger item comes alone."""
    first = 0
    while first < len(bounds) - 1:
        end = max(
            first + 1,
            int(np.searchsorted(bounds, bounds[first] + block_size, "right")) - 1,
        )
        yield slice(first, end)
        first = end


def iter_text_blocks(
    batches: Iterable[pa.Array], block_bytes: int
) -> Iterator[pa.Array]:
    """The same texts, whole and in order, in blocks of bounded size. Nulls become empty."""
    for batch in batches:
        if len(batch):
            texts = batch.fill_null("") if batch.null_count else batch
            yield from (
                texts[rows]
                for rows in block_ranges(to_flat_bytes(texts)[1], block_bytes)
            )


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks whose column ``text`` is of bounded size."""
    for batch in batches:
        if batch.num_rows:
            bounds = to_flat_bytes(batch["text"])[1]
            yield from (batch[rows] for rows in block_ranges(bounds, block_bytes))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, with small batches joined until they hold about ``block_bytes``."""
    waiting, size = [], 0
    for batch in iter_row_blocks(batches, block_bytes):
        waiting.append(batch)
        if (size := size + batch.nbytes) >= block_bytes:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Make a task give Arrow's freed memory back, which an idle worker would keep."""

    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return run


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Re-cut batches sorted by integer ``keys`` so that no group is split, with their bounds."""
    unfinished = None
    for batch in batches:
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        firsts = np.flatnonzero(
            np.any([is_run_start(rows[key].to_numpy()) for key in keys], axis=0)
        )
        if len(firsts) > 1:
            yield rows[: firsts[-1]], firsts
        if len(firsts):
            unfinished = rows[firsts[-1] :]
    if unfinished is not None:
        yield unfinished, np.array([0, unfinished.num_rows])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space in all the texts, and each text's bounds among them."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_bounds(is_word)[parts.offsets.to_numpy()],
    )


class BoundedCache:
    """The results of a function of strings, of which a bounded amount is kept for later calls."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], pa.binary())

    def look_up(self, strings: pa.Array) -> pa.Array:
        while self._keys.nbytes + self._values.nbytes > _REMEMBERED_BYTES:
            # Frequent strings tend to be met early, so the older half is the one worth keeping.
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        known = len(self._keys)
        numbered = (
            pa.chunked_array([self._keys, strings]).dictionary_encode().combine_chunks()
        )
        self._keys = numbered.dictionary
        self._values = pa.concat_arrays(
            [self._values, self._compute(self._keys[known:])]
        )
        return self._values.take(numbered.indices[known:])
