"""Test chunk-based exact deduplication against a reference that groups by full text."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from meritflow import InputError
from meritflow.llm import exact
from meritflow.llm.exact import (
    ChunkingConfig,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.corpora import (
    assert_preserves_columns,
    create_documents_df,
    normalise_row_order,
    edge_case_documents,
    generate_text,
)

BASE_TEXT = generate_text(10, 900)
DUPLICATE_DOCUMENTS = [
    (20, BASE_TEXT),
    (21, BASE_TEXT.replace(" ", "  ")),
    (22, BASE_TEXT.replace(" ", "\t\r")),
    (23, BASE_TEXT.replace(" ", "\u00a0")),
    (24, BASE_TEXT.upper()),
    (25, BASE_TEXT + "."),
    (26, BASE_TEXT[3000:] + BASE_TEXT[:3000]),
    (None, "o n e"),
    (27, "on\ne "),
    *((100 + i, "a third of all rows") for i in range(12)),
]


def reference_groups(documents) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text))
    results = []
    for content, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        digest = sha256(content.encode()).hexdigest()
        results += [
            (doc_id, members[0][0], len(members), rank == 0, digest, text)
            for rank, (doc_id, text) in enumerate(members)
        ]
    return results


def test_duplicate_groups_match_full_text_grouping(spark):
    documents = [*edge_case_documents(), *DUPLICATE_DOCUMENTS]
    groups_df = exact_duplicate_groups(create_documents_df(spark, documents)).drop(
        "n_chunks"
    )
    expected = [row[:-1] for row in reference_groups(documents)]
    assert normalise_row_order(groups_df.collect()) == normalise_row_order(expected)


def test_verification_resolves_chunk_hash_collisions(spark, as_if_large):
    documents = [
        *DUPLICATE_DOCUMENTS,
        *((200 + i, f"short {i // 2}") for i in range(40)),
    ]
    collision_config = ChunkingConfig(
        min_bytes=64, boundary_bits=5, max_bytes=200, hash_bits=1
    )
    groups_df = exact_duplicate_groups(
        create_documents_df(spark, documents), collision_config
    ).drop("n_chunks")
    expected = [row[:-1] for row in reference_groups(documents)]
    assert normalise_row_order(groups_df.collect()) == normalise_row_order(expected)


def test_detects_collisions_when_most_chunks_skip_verification(spark):
    documents = [(i, f"short {i % 400}") for i in range(420)]
    groups_df = exact_duplicate_groups(
        create_documents_df(spark, documents), ChunkingConfig(hash_bits=10)
    )
    expected = [row[:-1] for row in reference_groups(documents)]
    assert normalise_row_order(
        groups_df.drop("n_chunks").collect()
    ) == normalise_row_order(expected)


def test_most_unique_chunks_skip_verification(spark, monkeypatch):
    verified_ids = set()
    original_variants = exact._variants

    def spy_variants(chunks_df):
        verified_ids.update(row.doc.doc_id for row in chunks_df.collect())
        return original_variants(chunks_df)

    monkeypatch.setattr(exact, "_variants", spy_variants)
    exact_duplicate_groups(
        create_documents_df(
            spark, [(i, generate_text(i % 290, 500)) for i in range(300)]
        )
    )
    assert verified_ids >= {*range(10), *range(290, 300)} and len(verified_ids) < 40


def test_deduplication_keeps_one_row_per_group(spark):
    documents = [*edge_case_documents(), *DUPLICATE_DOCUMENTS]
    expected = [
        (doc_id, text)
        for doc_id, _, _, is_kept, _, text in reference_groups(documents)
        if is_kept
    ]
    assert_preserves_columns(
        drop_exact_duplicates(create_documents_df(spark, documents)), expected
    )


def test_chunks_cover_text_and_are_stable_after_insertion(spark):
    text = generate_text(11, 20_000) + "🎓" * 5000
    config = ChunkingConfig()
    documents_df = create_documents_df(spark, [(1, text), (2, "inserted " + text)])
    chunks = dict(documents_df.select("doc_id", config.chunks(F.col("text"))).collect())
    assert b"".join(chunks[1]) == text.encode()
    assert all(
        config.min_bytes <= len(chunk) <= config.max_bytes for chunk in chunks[1][:-1]
    )
    assert len(set(chunks[1]) & set(chunks[2])) >= 0.9 * len(chunks[1]) > 50


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(InputError, match="min_bytes"):
        ChunkingConfig(min_bytes=100, max_bytes=99)
