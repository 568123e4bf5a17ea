"""Test sequence packing: the NNLS solver, layout planning and lossless round trips."""

from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from meritflow import InputError
from meritflow.llm.packing import build_sequences, chunk_documents, pack_pieces
from meritflow.llm.packing_plan import nonnegative_least_squares, plan_layouts
from meritflow.llm.tokens import load_vocabulary
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    create_documents_df,
    normalise_row_order,
    edge_case_documents,
    generate_text,
)
from tests.llm.test_tokens import TOKENIZER_FILES, tokenize_reference


def assert_valid_packing(chunks, window: int) -> int:
    """Assert sequences are numbered from 0 and have no gaps or overlaps. Return their count."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *np.cumsum(lengths)] and sum(
            lengths
        ) <= window
    return len(sequences)


@pytest.mark.parametrize("seed", range(5))
def test_nnls_satisfies_optimality_conditions(seed):
    rows = {tuple(sorted((a, b, 12 - a - b))) for a in range(13) for b in range(13 - a)}
    combinations = np.array(sorted(rows))
    matrix = np.array([np.bincount(row, minlength=13)[1:] for row in combinations]).T
    target_counts = np.random.default_rng(seed).integers(0, 1000, 12).astype(float)
    repeats = nonnegative_least_squares(combinations, target_counts)
    negative_gradient = matrix.T @ (target_counts - matrix @ repeats)
    assert repeats.min() >= 0 and negative_gradient.max() < 1e-5
    assert np.allclose(negative_gradient[repeats > 0], 0, atol=1e-5)


def test_finds_perfect_packing_missed_by_longest_first():
    histogram = [0] * 11
    histogram[4], histogram[3] = 1000, 2000
    assert plan_layouts(histogram) == [({4: 1, 3: 2}, 1000)]


@pytest.mark.parametrize("seed", range(20))
def test_plan_is_within_one_sequence_of_optimal(seed):
    @cache
    def find_min_sequences(remaining: tuple[int, ...]) -> int:
        candidates = product(*(range(count + 1) for count in remaining))
        feasible = (
            counts for counts in candidates if 0 < np.dot(counts, lengths) <= 12
        )
        return min(
            (
                1 + find_min_sequences(tuple(np.subtract(remaining, counts)))
                for counts in feasible
            ),
            default=0,
        )

    rng = np.random.default_rng(seed)
    histogram = np.zeros(13, int)
    lengths = 1 + rng.choice(11, 4, replace=False)
    histogram[lengths] = rng.integers(1, 4, 4)
    n_sequences = sum(layout.repeats for layout in plan_layouts(histogram.tolist()))
    assert 0 <= n_sequences - find_min_sequences(tuple(histogram[lengths])) <= 1


@pytest.mark.parametrize("window", [1, 7, 300, 2048])
@pytest.mark.parametrize("scale", [1, 10**9])
@pytest.mark.parametrize("typical", [0.01, 0.25])
def test_plan_packs_all_chunks_with_low_padding(window, scale, typical):
    lengths = (
        np.random.default_rng(1)
        .lognormal(np.log(typical * window), 1, 20_000)
        .astype(int)
    )
    histogram = (
        scale * np.bincount(1 + lengths % window, minlength=window + 1)
    ).tolist()
    layouts = plan_layouts(histogram)
    packed_counts = Counter()
    for chunk_counts, repeats in layouts:
        assert (
            0 < sum(length * count for length, count in chunk_counts.items()) <= window
        )
        packed_counts.update(
            {length: count * repeats for length, count in chunk_counts.items()}
        )
    assert packed_counts == Counter(dict(enumerate(histogram)))
    n_tokens = sum(length * count for length, count in packed_counts.items())
    assert n_tokens > 0.99 * window * sum(layout.repeats for layout in layouts)
    assert len(layouts) <= 4 * window


def test_length_bucketing_adds_negligible_padding():
    lengths = (
        1
        + np.random.default_rng(2).lognormal(np.log(512), 1, 200_000).astype(int) % 2048
    )
    layouts = plan_layouts(np.bincount(lengths, minlength=2049).tolist())
    assert lengths.sum() > 0.998 * 2048 * sum(layout.repeats for layout in layouts)


def test_documents_round_trip_through_packed_sequences(spark, as_if_large):
    documents = [
        *edge_case_documents(),
        *((100 + i, generate_text(i, i)) for i in range(120)),
    ]
    chunks_df = chunk_documents(
        create_documents_df(spark, documents),
        load_vocabulary(TOKENIZER_FILES[0]),
        end_id=1,
        window=256,
    )
    packed_df = pack_pieces(chunks_df, window=256)
    sequences = {
        row[0]: row
        for row in build_sequences(packed_df, pad_id=7, window=256).collect()
    }
    rows = packed_df.collect()
    assert assert_valid_packing(rows, 256) == len(sequences)

    actual, expected = [], []
    for chunk in rows:
        ids = sequences[chunk.sequence_id].ids[4 * chunk.offset :][: 4 * chunk.length]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, ids))
    for (doc_id, _), (ids, _) in zip(
        documents, tokenize_reference(TOKENIZER_FILES[0], [t for _, t in documents])
    ):
        ids += b"\1\0\0\0"
        n_tokens = len(ids) // 4
        expected += [
            (doc_id, start, n_tokens, ids[4 * start :][:1024])
            for start in range(0, n_tokens, 256)
        ]
    assert normalise_row_order(actual) == normalise_row_order(expected)
    for _, ids, lengths in sequences.values():
        assert ids[4 * sum(lengths) :] == b"\7\0\0\0" * (256 - sum(lengths))


def test_packing_preserves_columns_and_is_independent_of_partitioning(spark):
    def pack_and_collect(n_partitions: int) -> list:
        documents_df = create_documents_df(
            spark, [(i // 2, None) for i in range(90)], n_partitions
        )
        chunks_df = documents_df.withColumns(
            {"length": 1 + F.col("doc_id") % 9, "offset": F.lit("old")}
        )
        return pack_pieces(chunks_df, window=10).collect()

    rows = pack_and_collect(1)
    assert assert_valid_packing(rows, 10) == 45
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES)
    assert normalise_row_order(rows) == normalise_row_order(pack_and_collect(5))


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(InputError, match="3 pieces"):
        pack_pieces(
            spark.sql("SELECT explode(array(0, 5, 6, NULL)) AS length"), window=5
        )


def test_empty_input_returns_no_rows(spark):
    chunks_df = chunk_documents(
        create_documents_df(spark, []), load_vocabulary(TOKENIZER_FILES[0]), end_id=1
    )
    packed_df = pack_pieces(chunks_df)
    assert packed_df.collect() == build_sequences(packed_df, pad_id=0).collect() == []
