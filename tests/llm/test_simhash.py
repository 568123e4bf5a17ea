"""Test SimHash fingerprints and the trie self-join against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from meritflow.llm import bit_trie
from meritflow.llm.bit_trie import BitTrie
from meritflow.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    assert_preserves_columns,
    create_documents_df,
    normalise_row_order,
    edge_case_documents,
    generate_text,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_close_pairs(values, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_components(values, edges) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in values}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def generate_clustered_values(seed: int, count: int) -> list[int]:
    """Generate fingerprints by random walks, producing dense clusters, chains and near misses."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 20))]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values.append(rng.choice([values[2], rng.choice(values)]) ^ flip_mask)
    return sorted(set(values))


@pytest.fixture(scope="module")
def documents():
    base = generate_text(20, 1500)
    edited = [
        (30 + i, base.replace(base.split()[99 * i], "changed", 1)) for i in range(8)
    ]
    return [
        *edge_case_documents(),
        *edited,
        (29, base.title()),
        (28, "One"),
        (27, "ONE two  three"),
    ]


@pytest.fixture(scope="module")
def expected(documents) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in documents]
    groups = reference_components(fingerprints, reference_close_pairs(fingerprints, 4))
    ordered = sorted(
        zip(documents, fingerprints),
        key=lambda row: (row[0][0] is None, row[0][0] or 0),
    )
    canonical_ids, rows = {}, []
    for (doc_id, text), value in ordered:
        is_canonical = groups[value] not in canonical_ids
        rows.append(
            (
                doc_id,
                value,
                canonical_ids.setdefault(groups[value], doc_id),
                is_canonical,
                text,
            )
        )
    return rows


@pytest.mark.parametrize("max_distance", [0, 1, 4, 9])
def test_trie_components_match_brute_force(max_distance, monkeypatch):
    monkeypatch.setattr(bit_trie, "_PAIRS_AT_ONCE", 500)
    values = generate_clustered_values(max_distance, 900)
    trie = BitTrie(np.array(values, np.uint64), np.zeros(len(values), int))
    edges = trie.spanning_links(max_distance).tolist()
    expected_components = reference_components(
        values, reference_close_pairs(values, max_distance)
    )
    assert reference_components(values, edges) == expected_components
    assert len(edges) == len(values) - len(set(expected_components.values()))


def test_trie_never_links_across_buckets():
    trie = BitTrie(np.array([1, 2, 3, 1], np.uint64), np.array([0, 1, 1, 2]))
    assert np.sort(trie.spanning_links(4)).tolist() == [[2, 3]]


def test_dense_cluster_yields_only_spanning_tree_edges():
    cluster = [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)]
    trie = BitTrie(np.array(cluster, np.uint64), np.zeros(len(cluster), int))
    assert len(trie.spanning_links(4)) == len(cluster) - 1 > 40_000


def test_key_length_scales_with_corpus_to_bound_bucket_size():
    sizes = [0, *(10**power for power in range(3, 13))]
    key_blocks = [SimHashConfig().cheapest_key_blocks(size) for size in sizes]
    assert key_blocks == sorted(key_blocks) and (key_blocks[0], key_blocks[-2]) == (
        2,
        4,
    )
    assert all(
        size < 200 * 2 ** (64 * k / (4 + k)) for size, k in zip(sizes, key_blocks)
    )


@pytest.mark.parametrize(
    "method",
    [
        SimHashConfig(bucket_rows=40),
        SimHashConfig(key_blocks=3),
        SimHashConfig(key_blocks=5),
    ],
)
def test_bucket_splitting_and_longer_keys_preserve_components(spark, method):
    values = generate_clustered_values(5, 400)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint bigint"
    )
    signed_edges = find_near_duplicate_edges(fingerprints_df, method).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in signed_edges]
    assert reference_components(values, edges) == reference_components(
        values, reference_close_pairs(values, 4)
    )


def test_near_duplicate_groups_match_brute_force(spark, documents, expected):
    rows = near_duplicate_groups(create_documents_df(spark, documents)).collect()
    actual = [
        (doc_id, value % 2**64, canonical_id, is_canonical)
        for doc_id, value, canonical_id, is_canonical in rows
    ]
    assert normalise_row_order(actual) == normalise_row_order(
        row[:-1] for row in expected
    )
    assert (
        len({value for _, value, canonical_id, _ in actual if canonical_id == 30}) > 1
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, documents, expected):
    canonical_docs = [
        (doc_id, text) for doc_id, _, _, is_canonical, text in expected if is_canonical
    ]
    assert_preserves_columns(
        drop_near_duplicates(create_documents_df(spark, documents)), canonical_docs
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
