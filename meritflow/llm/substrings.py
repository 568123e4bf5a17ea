"""Removing long passages that stand more than once in a corpus, by run-length indexes.

No machine could hold an index of the whole corpus, so Spark deals it out:

1. Texts are cut into segments whose anchors bring equal windows together (:mod:`.anchors`). A
   segment with an anchor of its own cannot hold a repeat, and its bytes are never fetched.
2. The other segments are counted by content and sent to tasks by anchor. An anchor with too many
   different segments is split, exactly, by lengthening the core that they share.
3. Each task builds run-length indexes of its segments and streams their matching statistics
   (:mod:`.run_index`).
4. The long matches are carried back to every place where their segment stands.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritflow.errors import require_positive
from meritflow.llm.anchors import find_anchored_segments, get_core_length
from meritflow.llm.batches import (
    block_ranges,
    to_flat_bytes,
    bounds_to_parent_indices,
    iter_row_blocks,
    rebatch_by_group,
)
from meritflow.llm.run_index import find_long_matches
from meritflow.llm.tables import (
    document_key,
    bloom_prefilter,
    self_cleaning,
    split_by_bloom_filter,
    text_or_empty,
    unique_column_name,
)
from meritflow.operators.joins import lookup_join, measure_table_bytes
from meritflow.storage.scratch import materialize

_TEXT_BLOCK_BYTES = 2**21
_INDEX_BYTES = 2**18
_PLACE = ("anchor", "start", "length", "core", "overhang")
_DIGEST = "unhex(sha2(segment, 256))"


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for finding repeats: substrings of ``min_length`` bytes that occur more than once.

    ``anchor_bytes`` limits the total size of one anchor's distinct segments, which must be indexed
    together. It only affects performance.
    """

    min_length: int = 200
    anchor_bytes: int = 2**17

    def __post_init__(self) -> None:
        require_positive(min_length=self.min_length, anchor_bytes=self.anchor_bytes)


def find_repeats(docs: DataFrame, repeats: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` and remaining bytes, ``rest``.

    Texts are compared as UTF-8 bytes. Spans are the sorted, maximal ``(start, end)`` byte ranges
    covered by repeats. Every occurrence counts, including the first, overlapping ones and those
    within the same text. Repeats never cross document boundaries.

    Null texts are treated as empty, and texts may have any length. Duplicate rows count as repeats
    of each other, and null ids stay null. Other columns are ignored, and empty input gives empty
    output.
    """
    doc_spans = _find_repeated_spans(docs, repeats)
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    unaffected, candidates = split_by_bloom_filter(
        texts, F.col("doc"), doc_spans.select("doc")
    )
    remainder = _remove_spans(F.col("text"), F.col("spans"), whole_characters=False)
    cleaned = candidates.join(doc_spans, "doc", "left").withColumn("rest", remainder)
    unchanged = unaffected.withColumn("rest", F.col("text").cast("binary"))
    return cleaned.unionByName(unchanged, allowMissingColumns=True).select(
        "doc.doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        "rest",
    )


def remove_repeats(
    docs: DataFrame,
    repeats: RepeatConfig = RepeatConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Return ``docs`` with the spans found by :func:`find_repeats` removed from ``text``.

    Partially covered characters are removed entirely, so texts stay valid UTF-8. Rows whose text is
    fully covered are dropped. For other modified rows, ``length_column`` is set to the new
    character count if ``docs`` has it. Rows without repeats, including null texts, are unchanged.
    """
    key_col = unique_column_name(docs, "doc")
    spans_col = unique_column_name(docs, "spans")
    doc_spans = _find_repeated_spans(docs, repeats)
    unaffected, candidates = split_by_bloom_filter(
        docs, document_key(), doc_spans.select("doc")
    )
    remainder = _remove_spans(
        F.col("text"), F.col(spans_col), whole_characters=True
    ).cast("string")
    fully_covered = F.col(spans_col)[0]["end"] - F.col(spans_col)[0][
        "start"
    ] == F.octet_length("text")
    cleaned = (
        candidates.withColumn(key_col, document_key())
        .join(doc_spans.toDF(key_col, spans_col), key_col, "left")
        .filter(F.isnull(spans_col) | ~fully_covered)
        .withColumn("text", remainder)
    )
    if length_column in docs.columns:
        length = F.when(F.isnull(spans_col), F.col(length_column)).otherwise(
            F.length("text")
        )
        cleaned = cleaned.withColumn(length_column, length)
    return unaffected.union(cleaned.drop(key_col, spans_col))


@self_cleaning
def _find_repeated_spans(docs: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return the repeated ``spans`` of each ``doc``, omitting documents that have none."""
    texts = docs.select(document_key().alias("doc"), "text")
    segments = _find_shared_segments(
        texts.filter(F.octet_length("text") >= repeats.min_length), repeats
    )
    occurrences = segments.drop("segment").join(
        _find_matches(segments, repeats), "digest"
    )
    return _merged(
        occurrences.selectExpr(
            "doc", "start + match_start AS start", "start + match_end + overhang AS end"
        )
    )


@self_cleaning
def _find_shared_segments(texts: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """The place and the bytes of each segment whose anchor occurs more than once."""
    schema = ", ".join(
        [texts.select("doc").schema.toDDL(), *(f"{c} bigint" for c in _PLACE)]
    )
    copies = F.expr("if(overhang > 0, 2L, 1L)")
    locations = materialize(
        texts.mapInArrow(partial(_locate_segments, window=repeats.min_length), schema)
    )
    anchor_counts = locations.groupBy("anchor").agg(F.sum(copies).alias("copies"))
    shared_anchors = materialize(anchor_counts.filter("copies > 1").select("anchor"))
    # Both sides are materialized so AQE can split partitions skewed by a frequent anchor.
    doc_locations = materialize(
        locations.join(shared_anchors, "anchor", "semi")
        .groupBy("doc")
        .agg(F.collect_set(F.struct(*_PLACE)).alias("places"))
    )
    matched_docs = bloom_prefilter(texts, doc_locations, "doc").join(
        doc_locations, "doc"
    )
    segments = matched_docs.mapInArrow(_extract_segments, f"{schema}, segment binary")
    return segments.withColumns({"copies": copies, "digest": F.expr(_DIGEST)})


def _find_matches(segments: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return the long matches within each segment, keyed by segment ``digest``."""
    leaf_segments, splits = _split_skewed_anchors(segments, repeats)
    leaf_matches = materialize(_index_and_search(leaf_segments, repeats.min_length))
    by_level = [
        leaf_matches.filter(f"level = {level}").drop("level")
        for level in range(len(splits) + 1)
    ]
    matches = by_level.pop()
    for child_segments in reversed(splits):
        parent_matches = child_segments.join(matches, "digest").selectExpr(
            "parent", "shift + match_start", "shift + match_end"
        )
        matches = by_level.pop().union(parent_matches)
    return matches


def _split_skewed_anchors(
    segments: DataFrame, repeats: RepeatConfig
) -> tuple[DataFrame, list[DataFrame]]:
    """Count segments by content and bisect those of skewed anchors until no anchor is too large.

    Returns the segments to index, each tagged with its split ``level``, and one table per level
    that maps child segments to their parents.
    """
    core_length = get_core_length(repeats.min_length)
    finalized = []
    splits = []
    while True:
        counts = segments.groupBy("anchor", "core", "segment").agg(
            F.sum("copies").alias("copies")
        )
        distinct = materialize(counts).withColumn("level", F.lit(len(splits)))
        anchor_sizes = distinct.groupBy("anchor").agg(
            F.sum(F.length("segment")).alias("size")
        )
        skewed = materialize(anchor_sizes.filter(F.col("size") > repeats.anchor_bytes))
        n_bytes = measure_table_bytes(skewed)
        # Once the core fills the window, an anchor's segments are identical and cannot be split.
        if not n_bytes or core_length == repeats.min_length:
            return reduce(DataFrame.unionByName, finalized, distinct), splits
        finalized.append(
            lookup_join(distinct, skewed, ["anchor"], "anti", known_bytes=n_bytes)
        )
        to_split = lookup_join(
            distinct, skewed, ["anchor"], "semi", known_bytes=n_bytes
        )
        growth = (repeats.min_length - core_length + 1) // 2
        segments = materialize(
            _bisect_segments(to_split, core_length, growth, repeats.min_length)
        )
        splits.append(segments)
        core_length += growth


def _bisect_segments(
    segments: DataFrame, core_length: int, growth: int, window: int
) -> DataFrame:
    """Split each segment's windows by the side on which their core can extend by ``growth`` bytes.

    The core extends left if there is room, and right otherwise. The choice depends only on the
    window's own bytes, so equal windows still get equal anchors.
    """
    left = (
        f"0L, core - {growth}, substring(segment, 1, int(core) - {growth} + {window})"
    )
    right = "turn, core - turn, substring(segment, int(turn) + 1)"
    return (
        segments.withColumn("turn", F.expr(f"greatest(core - {growth} + 1, 0)"))
        .selectExpr(
            f"{_DIGEST} AS parent",
            "copies",
            f"stack(2, {left}, {right}) AS (shift, core, segment)",
        )
        .filter(f"length(segment) >= {window}")
        .selectExpr(
            "*",
            f"xxhash64(substring(segment, int(core) + 1, {core_length + growth})) AS anchor",
            f"{_DIGEST} AS digest",
        )
    )


def _index_and_search(segments: DataFrame, min_length: int) -> DataFrame:
    partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned.withColumn("digest", F.expr(_DIGEST)).mapInArrow(
        partial(_search_indexes, min_length=min_length),
        "digest binary, level int, match_start bigint, match_end bigint",
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and collect them into a sorted array."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Spans of duplicate rows are deduplicated before the shuffle, so text length bounds group size.
    return (
        spans.groupBy("doc")
        .agg(F.collect_set(F.struct("start", "end")).alias("distinct"))
        .select("doc", F.inline("distinct"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("doc", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside ``spans``.

    Texts with null spans are not sent to the Python worker.
    """

    def strip_spans(raw: bytes, ranges: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in ranges for field in ("start", "end")),
            len(raw),
        ]
        parts = (raw[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        rows = zip(texts, all_spans)
        cleaned = [
            strip_spans(raw.as_py(), ranges.as_py()) if ranges.is_valid else None
            for raw, ranges in rows
        ]
        return pa.array(cleaned, pa.binary())

    raw = text.cast("binary")
    return F.coalesce(strip_spans_udf(F.when(spans.isNotNull(), raw), spans), raw)


def _locate_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_blocks(batches, _TEXT_BLOCK_BYTES):
        locations = find_anchored_segments(*to_flat_bytes(batch["text"]), window)
        yield pa.record_batch(
            {"doc": batch["doc"].take(locations.pop("text")), **locations}
        )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_blocks(batches, _TEXT_BLOCK_BYTES):
        data, bounds = to_flat_bytes(batch["text"])
        row_indices = bounds_to_parent_indices(batch["places"].offsets.to_numpy())
        locations = dict(zip(_PLACE, batch["places"].flatten().flatten()))
        starts = bounds[row_indices] + locations["start"].to_numpy()
        slices = map(
            slice, starts.tolist(), (starts + locations["length"].to_numpy()).tolist()
        )
        segments = pa.array(map(data.tobytes().__getitem__, slices), pa.binary())
        yield pa.record_batch(
            {"doc": batch["doc"].take(row_indices), **locations, "segment": segments}
        )


def _search_indexes(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch, anchor_bounds in rebatch_by_group(batches, ["anchor"]):
        byte_bounds = to_flat_bytes(batch["segment"])[1][anchor_bounds]
        for anchor_slice in block_ranges(byte_bounds, _INDEX_BYTES):
            block = batch[
                anchor_bounds[anchor_slice.start] : anchor_bounds[anchor_slice.stop]
            ]
            copies = block["copies"].to_numpy().astype(np.int64)
            row_indices, starts, ends = find_long_matches(
                *to_flat_bytes(block["segment"]), copies, min_length
            )
            segment_keys = {
                name: block[name].take(row_indices) for name in ("digest", "level")
            }
            yield pa.record_batch(
                {**segment_keys, "match_start": starts, "match_end": ends}
            )
