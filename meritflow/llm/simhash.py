"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

Distinct fingerprints are bucketed so that any pair within the Hamming distance threshold shares a
bucket (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). Each bucket
is loaded into a trie and self-joined, and the resulting edges define the connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat
from math import comb, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritflow.errors import InputError, require_positive
from meritflow.functions.constants import constant, constant_table
from meritflow.llm.batches import (
    to_flat_bytes,
    bounds_to_parent_indices,
    expand_ranges,
    split_words,
    iter_text_blocks,
    rebatch_by_group,
)
from meritflow.llm.bit_trie import BitTrie
from meritflow.llm.tables import document_key, filter_kept_documents, self_cleaning
from meritflow.operators.components import connected_components
from meritflow.operators.joins import lookup_join
from meritflow.storage.scratch import materialize

_BITS = 64
_BLOCK_BYTES = 2**20

# A single-block key is so short that a large cluster of near-duplicates would share one bucket.
_MIN_KEY_BLOCKS = 2

# Per-row cost of bucketing, relative to a per-row trie cost of about sqrt(bucket size).
_BUCKETING_COST = 8


@dataclass(frozen=True)
class SimHashConfig:
    """Matching and bucketing settings for SimHash deduplication.

    Texts are near-duplicates if their fingerprints, computed over shingles of ``shingle_words``
    words, are within Hamming distance ``max_distance``.

    ``key_blocks`` and ``bucket_rows`` only affect performance. Fingerprints are split into
    ``max_distance + key_blocks`` blocks and bucketed by every combination of ``key_blocks`` blocks.
    By default, ``key_blocks`` scales with corpus size: from 15 keys of 21 bits for millions of
    fingerprints to 70 keys of 32 bits for a hundred billion. Buckets with more than ``bucket_rows``
    rows are split on additional bits.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    key_blocks: int | None = None
    bucket_rows: int = 50_000

    def __post_init__(self) -> None:
        key_blocks = _MIN_KEY_BLOCKS if self.key_blocks is None else self.key_blocks
        require_positive(
            shingle_words=self.shingle_words,
            key_blocks=key_blocks,
            bucket_rows=self.bucket_rows,
        )
        if not 0 <= self.max_distance <= _BITS - key_blocks:
            raise InputError(f"max_distance must be from 0 to {_BITS - key_blocks}")

    def cheapest_key_blocks(self, n_fingerprints: int) -> int:
        """Return the lowest-cost ``key_blocks``, trading off trie size against row replication."""

        def estimate_cost(key_blocks: int) -> float:
            n_blocks = self.max_distance + key_blocks
            bucket_size = n_fingerprints / 2 ** (_BITS * key_blocks / n_blocks)
            return comb(n_blocks, key_blocks) * (_BUCKETING_COST + sqrt(bucket_size))

        return min(
            range(_MIN_KEY_BLOCKS, _BITS - self.max_distance + 1), key=estimate_cost
        )


def near_duplicate_groups(
    docs: DataFrame, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and a ``kept`` flag for each row.

    Each connected component of near-duplicates is identified by its smallest id, and that row is
    kept. Null ids sort last, and only one copy of a duplicate row is kept. Null texts and texts
    without words have fingerprint 0 and are matched as usual. Texts may have any length. Other
    columns are ignored, and empty input gives empty output.
    """
    return _compute_dedup_decisions(docs, method).drop("doc")


def drop_near_duplicates(
    docs: DataFrame, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with all their columns."""
    return filter_kept_documents(docs, _compute_dedup_decisions(docs, method))


def fingerprint(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the SimHash: the bits set in more than half of the text's XXH64 shingle hashes.

    The text is split on ASCII whitespace and A to Z are lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all words if there are fewer. Duplicate shingles are
    counted each time they occur.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, _BLOCK_BYTES):
            yield pa.array(_majority_bits(*_shingle_hashes(texts, shingle_words, seed)))

    return simhash(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of near-duplicate pairs.
    """
    return (
        _bucket_fingerprints(fingerprints, method)
        .repartition("mask", "bucket")
        .sortWithinPartitions("mask", "bucket")
        .mapInArrow(
            partial(_join_tries, max_distance=method.max_distance), "a bigint, b bigint"
        )
        .distinct()
    )


@self_cleaning
def _compute_dedup_decisions(docs: DataFrame, method: SimHashConfig) -> DataFrame:
    row_key = F.struct(
        document_key().alias("doc"), F.monotonically_increasing_id().alias("row_id")
    )
    simhash = fingerprint(F.col("text"), method.shingle_words, method.seed)
    hashed_docs = materialize(
        docs.select(row_key.alias("claim"), simhash.alias("fingerprint"))
    )
    distinct = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("claim").alias("best"))
    )

    labels = connected_components(find_near_duplicate_edges(distinct, method)).toDF(
        "fingerprint", "component"
    )
    members = materialize(distinct.join(labels, "fingerprint"))
    representatives = materialize(
        members.groupBy("component").agg(F.min("best").alias("leader"))
    )
    representative_lookup = members.join(representatives, "component").select(
        "fingerprint", "leader"
    )
    canonical_keys = distinct.join(
        representative_lookup, "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(leader, best) AS best")
    # Materialize both sides so AQE can split partitions skewed by a frequent fingerprint.
    return hashed_docs.join(materialize(canonical_keys), "fingerprint").selectExpr(
        "claim.doc AS doc",
        "claim.doc.doc_id AS doc_id",
        "fingerprint",
        "best.doc.doc_id AS component_id",
        "claim.row_id = best.row_id AS kept",
    )


def _bucket_fingerprints(fingerprints: DataFrame, method: SimHashConfig) -> DataFrame:
    """Assign fingerprints to size-bounded buckets, returning ``(mask, bucket, fingerprint)`` rows.

    Every near-duplicate pair shares at least one bucket.
    """
    key_cols = ["mask", "bucket"]
    columns = ("mask", "fingerprint & mask AS bucket", "fingerprint")
    key_blocks = method.key_blocks or method.cheapest_key_blocks(fingerprints.count())
    masks = constant(_refine_mask(0, method.max_distance, key_blocks), "array<bigint>")
    bucketed = fingerprints.withColumn("mask", F.explode(masks)).selectExpr(*columns)
    # With at most max_distance unmasked bits, a bucket is tiny and all its pairs match.
    can_split = f"bit_count(~mask) > {method.max_distance}"
    finalized = []
    while True:
        sizes = bucketed.groupBy(*key_cols).count()
        oversized = materialize(
            sizes.filter(f"count > {method.bucket_rows} AND {can_split}")
        )
        refinements = [
            {"mask": mask, "finer": _refine_mask(mask, method.max_distance, 1)}
            for (mask,) in oversized.select("mask").distinct().collect()
        ]
        if not refinements:
            return reduce(DataFrame.unionByName, finalized, bucketed)
        finalized.append(lookup_join(bucketed, oversized, key_cols, "anti"))
        refined_masks = constant_table(
            bucketed.sparkSession, refinements, "mask bigint, finer array<bigint>"
        )
        to_rebucket = lookup_join(bucketed, oversized, key_cols, "semi").join(
            F.broadcast(refined_masks), "mask"
        )
        to_rebucket = to_rebucket.select(
            F.explode("finer").alias("mask"), "fingerprint"
        ).distinct()
        bucketed = materialize(to_rebucket).selectExpr(*columns)


def _refine_mask(mask: int, max_distance: int, key_blocks: int) -> list[int]:
    """Return extensions of ``mask`` such that near-duplicates equal under it share at least one."""
    free_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    n_blocks = max_distance + key_blocks
    # The sign bit has a negative weight, matching Spark's signed integers.
    weights = [-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in free_bits]
    block_masks = [sum(weights[block::n_blocks]) for block in range(n_blocks)]
    return [mask + sum(selected) for selected in combinations(block_masks, key_blocks)]


def _join_tries(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, ["mask", "bucket"]):
        values = batch["fingerprint"].to_numpy().view(np.uint64)
        edges = (
            BitTrie(values, bounds_to_parent_indices(bounds))
            .spanning_links(max_distance)
            .view(np.int64)
        )
        yield pa.record_batch({"a": edges.min(axis=1), "b": edges.max(axis=1)})


def _shingle_hashes(
    texts: pa.Array, shingle_words: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes in text order, and the shingle count per text."""
    words, bounds = split_words(pc.ascii_lower(texts))
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    data, word_starts = to_flat_bytes(pc.binary_join_element_wise(words, empty, space))
    n_words = np.diff(bounds)
    counts = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    first_words = expand_ranges(bounds[:-1], counts)
    end_words = np.minimum(first_words + shingle_words, bounds[1:].repeat(counts))
    slices = map(
        slice, word_starts[first_words].tolist(), (word_starts[end_words] - 1).tolist()
    )
    shingles = map(data.tobytes().__getitem__, slices)
    return (
        np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8"),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using a histogram per byte position."""
    byte_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = 256 * np.arange(len(counts)).repeat(counts)
    bit_counts = [
        np.bincount(bin_offsets + lane, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_bits
        for lane in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(is_majority, axis=1, bitorder="little").view("<i8").ravel()
