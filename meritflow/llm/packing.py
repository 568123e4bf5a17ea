"""Pack tokenized documents into fixed-length training sequences with little padding.

Only the histogram of piece lengths is collected to the driver, where :mod:`.packing_plan` builds
the plan. Each piece is then assigned to a sequence by its index among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.errors import InputError, require_positive
from meritflow.functions.constants import constant_table
from meritflow.llm.batches import (
    to_flat_bytes,
    from_flat_bytes,
    expand_ranges,
    releasing_memory,
    iter_row_blocks,
)
from meritflow.llm.packing_plan import Layout, plan_layouts
from meritflow.llm.tables import count_rows_by_group, row_hash, with_hash_ordered_index
from meritflow.llm.tokens import ID_TYPE, Vocabulary
from meritflow.storage.scratch import materialize

WINDOW = 2048

_BLOCK_BYTES = 2**21


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, *, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``window`` tokens.

    Returns one row per piece with ``doc_id``, its ``start`` offset in the document, ``length``,
    ``ids`` and the document's total token count ``doc_tokens``. A null or empty text yields only
    ``end_id``, and texts may have any length. Duplicate rows are chunked separately and null ids
    are preserved. Other columns are ignored, and empty input produces empty output.
    """
    require_positive(window=window)

    @releasing_memory
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.task_encoder()
        for batch in iter_row_blocks(batches, _BLOCK_BYTES):
            doc_ids = batch["doc_id"]
            for encoded in encode(batch["text"]):
                yield _split_into_pieces(
                    doc_ids[: len(encoded)], encoded, end_id, window
                )
                doc_ids = doc_ids[len(encoded) :]

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        chunk_batches, schema
    )


def pack_pieces(
    pieces: DataFrame, *, window: int = WINDOW, depth: int = 3, max_classes: int = 256
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a token ``offset`` within that sequence.

    Sequences are numbered from 0 and filled contiguously from offset 0. ``depth`` is the number of
    lengths that the least-squares step combines; sequences with leftover pieces may hold more. That
    step buckets lengths into ``max_classes`` classes; set it to ``window`` to disable rounding.

    Pieces of equal length are assigned in row hash order, so the result is deterministic and mixes
    the corpus. Duplicate rows get distinct positions. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all others are passed through. Raises ``InputError`` if a ``length``
    is null or outside 1 to ``window``. Empty input produces empty output.
    """
    require_positive(window=window, depth=depth, max_classes=max_classes)
    pieces = pieces.drop("sequence_id", "offset")
    length = F.when(F.col("length").between(1, window), F.col("length")).otherwise(0)
    hashed_pieces = materialize(
        pieces.select(
            F.struct("*").alias("piece"),
            length.cast("int").alias("length"),
            row_hash(pieces).alias("lot"),
        )
    )
    histogram = count_rows_by_group(hashed_pieces, "length", window + 1)
    if histogram[0]:
        raise InputError(
            f"{histogram[0]} pieces do not have a length from 1 to {window}"
        )
    # Each layout exhausts a length or a combination, so the plan size is bounded by the window.
    plan = constant_table(
        pieces.sparkSession,
        list(_iter_placements(plan_layouts(histogram, depth, max_classes))),
        "length int, first bigint, end bigint, times bigint, sequence bigint, offset bigint",
    )
    return (
        with_hash_ordered_index(hashed_pieces, "length", histogram)
        .join(F.broadcast(plan), "length")
        .filter("place >= first AND place < end")
        .selectExpr(
            "piece.*",
            "sequence + (place - first) div times AS sequence_id",
            "offset + (place - first) % times * length AS offset",
        )
    )


def build_sequences(
    packed: DataFrame, *, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id`` with exactly ``window`` ``ids``.

    Sequences are right-padded with ``pad_id``, and ``lengths`` lists the piece lengths in order for
    building attention masks. Expects the output of :func:`pack_pieces`, where an empty text has one
    piece, a long text has several, and pieces never overlap. Other columns are ignored, and empty
    input produces empty output.
    """
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            F.rpad(token_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, end_id: int, window: int
) -> pa.RecordBatch:
    data, byte_bounds = to_flat_bytes(encoded)
    token_ids = np.insert(
        data.view(ID_TYPE), byte_bounds[1:] // ID_TYPE.itemsize, end_id
    )
    token_counts = np.diff(byte_bounds) // ID_TYPE.itemsize + 1
    piece_counts = -(-token_counts // window)
    doc_indices = np.arange(len(token_counts)).repeat(piece_counts)
    starts = window * expand_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[doc_indices] - starts, window)
    piece_bounds = ID_TYPE.itemsize * np.append(0, lengths.cumsum())
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": from_flat_bytes(token_ids.view(np.uint8), piece_bounds, pa.binary()),
            "doc_tokens": token_counts[doc_indices],
        }
    )


def _iter_placements(layouts: Sequence[Layout]) -> Iterator[dict[str, int]]:
    """Yield the piece index range, first sequence id and offset for each length in each layout."""
    assigned_counts, sequence_id = Counter(), 0
    for length_counts, n_sequences in layouts:
        offset = 0
        for length, count in length_counts.items():
            start = assigned_counts[length]
            end = assigned_counts[length] + count * n_sequences
            yield dict(
                length=length,
                first=start,
                end=end,
                times=count,
                sequence=sequence_id,
                offset=offset,
            )
            assigned_counts[length], offset = end, offset + count * length
        sequence_id += n_sequences
