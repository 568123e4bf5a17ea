"""Test the run-length index and substring deduplication against brute-force window counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from meritflow.llm.anchors import find_anchored_segments
from meritflow.llm.batches import lengths_to_bounds
from meritflow.llm.run_index import RunLengthIndex
from meritflow.llm.substrings import RepeatConfig, find_repeats, remove_repeats
from tests.llm.corpora import (
    assert_preserves_columns,
    create_documents_df,
    normalise_row_order,
    edge_case_documents,
    generate_text,
)


def find_repeats_reference(documents, min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in documents]
    counts = Counter(
        hash(t[i : i + min_length])
        for t in texts
        for i in range(len(t) - min_length + 1)
    )
    rows = []
    for (doc_id, _), text in zip(documents, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[hash(text[i : i + min_length])] > 1:
                mask[i : i + min_length] = b"\1" * min_length
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        rows.append(
            (doc_id, len(text), spans, bytes(b for b, m in zip(text, mask) if not m))
        )
    return rows


def assert_matches_reference(rows, documents, min_length: int) -> None:
    actual = [
        (i, size, list(map(tuple, spans)), bytes(remaining))
        for i, size, spans, remaining in rows
    ]
    assert normalise_row_order(actual) == normalise_row_order(
        find_repeats_reference(documents, min_length)
    )


def flat(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(strings), np.uint8), lengths_to_bounds(
        list(map(len, strings))
    )


@pytest.mark.parametrize("seed", range(25))
def test_matching_statistics_return_longest_repeat_at_each_position(seed):
    rng = random.Random(seed)
    alphabet = b"\0\xffab"[: 1 + seed % 4]
    strings = [
        bytes(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(1 + seed // 3)
    ]
    copy_counts = [rng.choice([1, 1, 1, 3]) for _ in strings]
    counts = Counter()
    for string, n_copies in zip(strings, copy_counts):
        substrings = [string[i:j] for j in range(len(string) + 1) for i in range(j)]
        counts.update(substrings * n_copies)
    expected = {
        (string_id, i): sum(
            counts[string[i : j + 1]] > 1 for j in range(i, len(string))
        )
        for string_id, string in enumerate(strings)
        for i in range(len(string))
    }
    steps = RunLengthIndex(*flat(strings), np.array(copy_counts)).matching_statistics()
    assert {(s, i): length for step in steps for s, i, length in zip(*step)} == expected


def test_index_stays_compact_for_near_duplicates():
    text = generate_text(1, 300).encode()
    near_duplicates = [text[: 40 * i] + b"!" + text[40 * i :] for i in range(40)]
    single_text_index = RunLengthIndex(*flat([text]), np.array([10**9]))
    assert (
        RunLengthIndex(*flat(near_duplicates), np.ones(40, int)).n_runs
        < 2 * single_text_index.n_runs
    )


def test_periodic_text_yields_few_segments():
    for period in (b"a", b"ab", b"a line that comes again and again\n"):
        assert len(find_anchored_segments(*flat([period * 50_000]), 200)["start"]) <= 3


def test_repeats_match_reference_on_edge_cases(spark):
    passage = generate_text(30, 200).encode("ascii", "ignore").decode()
    documents = [
        *edge_case_documents(),
        (20, f"A{passage[:200]}B"),
        (21, f"C{passage[:200]}D"),
        (22, f"E{passage[300:499]}F"),
        (23, f"G{passage[300:499]}H"),
        (24, passage[600:700]),
        (25, passage[700:800]),
        (26, passage[600:800]),
        (27, f"{generate_text(31, 50)} between {generate_text(31, 50)}"),
        (28, "z" * 200),
        (29, "start " + "y" * 201),
        (30, "é" + "ab" * 3000 + "ü" + "xyz " * 70),
        (31, generate_text(6, 200_000)[700_000:700_300]),
    ]
    assert_matches_reference(
        find_repeats(create_documents_df(spark, documents)).collect(), documents, 200
    )


def test_splitting_skewed_anchors_preserves_all_repeats(spark):
    rng = random.Random(3)

    def generate_noise(length: int) -> str:
        return "".join(rng.choices("abc", k=length))

    documents = [
        (i, f"{generate_noise(i % 13)}common{generate_noise(30)}") for i in range(150)
    ]
    config = RepeatConfig(min_length=11, anchor_bytes=60)
    assert_matches_reference(
        find_repeats(create_documents_df(spark, documents), config).collect(),
        documents,
        11,
    )


def test_remove_repeats_keeps_valid_utf8_and_drops_only_emptied_rows(spark):
    passage = generate_text(32, 60)
    unique_text = generate_text(33, 60)
    # In UTF-8, the characters before the passage share their last byte; those after it, their first.
    documents = [
        (1, f"aé{passage}èb"),
        (2, f"cũ{passage}êd"),
        (3, passage),
        (4, unique_text),
        (5, None),
    ]
    result_df = remove_repeats(create_documents_df(spark, [*documents, (None, "")]))
    assert_preserves_columns(
        result_df, [(1, "ab"), (2, "cd"), (4, unique_text), (5, None), (None, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(create_documents_df(spark, [])).collect() == []
