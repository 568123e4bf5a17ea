"""Test Merkle manifests against a pure Python reference. All documents are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meritflow.errors import InputError
from meritflow.llm.merkle import (
    MerkleConfig,
    audit_copy,
    build_manifest,
    proof_digest,
    verify_documents,
)
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    normalise_row_order,
    edge_case_documents,
)

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "source": "string",
        "lang": "string",
        "n_chars": "int64",
        "text": "string",
    }
)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's inclusion proof (left and right siblings per level)."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group, offset = divmod(leaf_index // span, fan_out)
            proof.append(
                ("".join(groups[group][:offset]), "".join(groups[group][offset + 1 :]))
            )
        nodes, span = [digest(*siblings) for siblings in groups], span * fan_out
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fan_out: int = 8) -> list[tuple]:
    by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], plain_leaf(row))
    ):
        by_lang[row[2]].append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [
        reference_tree([*map(plain_leaf, by_lang[lang])], fan_out) for lang in langs
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (row[0], plain_leaf(row), subroot, root, proof + subroot_proof)
        for lang, (subroot, proofs), subroot_proof in zip(langs, trees, subroot_proofs)
        for row, proof in zip(by_lang[lang], proofs)
    ]


def table(spark, rows: list[tuple]):
    arrow_table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    extra_cols = (F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES)
    return spark.createDataFrame(arrow_table).repartition(3).select("*", *extra_cols)


def collect_manifest(manifest_df) -> list[tuple]:
    return normalise_row_order(
        (*row[:4], [*map(tuple, row.proof)]) for row in manifest_df.collect()
    )


def skewed_corpus() -> list[tuple]:
    """Return rows with language counts near tree depth boundaries, plus 150 copies of one row."""
    sizes = {
        "en": 65,
        "de": 64,
        "fr": 9,
        "es": 8,
        "": 1,
        None: 2,
        "～": 3,
        "😀": 1,
        "EN": 7,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [(7 * i % 500, "web", lang, i, f"text {i}") for i, lang in enumerate(langs)]
    edge_case_rows = [
        (doc_id, None, "odd", None, text) for doc_id, text in edge_case_documents()
    ]
    return rows + edge_case_rows + [(3, "-", "copies", -1, "1:a")] * 150


@pytest.mark.parametrize("fan_out", [8, 3])
def test_manifest_matches_reference(spark, as_if_large, fan_out):
    manifest_df = build_manifest(
        table(spark, skewed_corpus()), MerkleConfig(fan_out=fan_out)
    )
    assert collect_manifest(manifest_df) == normalise_row_order(
        reference_manifest(skewed_corpus(), fan_out)
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    manifest_df = build_manifest(table(spark, [(12, None, "é", 0, "")]))
    leaf = digest("2:12", "-", "2:é", "1:0", "0:")
    actual = manifest_df.withColumn("proof", proof_digest("proof")).collect()
    assert actual == [(12, leaf, leaf, leaf, digest(""))]
    assert build_manifest(table(spark, [])).collect() == []


def test_only_unchanged_documents_are_verified(spark):
    rows = [(i, "web", "ab"[i % 2], 6, f"Text {i}" if i else None) for i in range(30)]
    root = reference_manifest(rows)[0][3]
    documents_df = table(spark, rows)
    copy_col = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(
        F.col("text")
    )
    audit_df = audit_copy(documents_df.withColumn("copy", copy_col), {"text": "copy"})
    failed_rows = [row for row in audit_df.collect() if not row.verified]
    assert sorted(row.doc_id for row in failed_rows) == [5, 10, 15, 20, 25]
    assert len({root, *(row.folded_root for row in failed_rows)}) == 6

    received_df = table(
        spark, [rows[0], rows[7], rows[7], (8, "web", "a", 6, "text 8"), (None,) * 5]
    )
    expected = [(0, True), (7, True), (7, True), (8, False), (None, False)]
    assert (
        normalise_row_order(verify_documents(received_df, audit_df, root).collect())
        == expected
    )
    forged_manifest_df = build_manifest(received_df)
    assert (
        verify_documents(received_df, forged_manifest_df, root)
        .filter("verified")
        .isEmpty()
    )


def test_rejects_invalid_config():
    with pytest.raises(InputError, match="fan_out"):
        MerkleConfig(fan_out=1)
    with pytest.raises(InputError, match="unknown column"):
        MerkleConfig().leaf({"title": "copy"})
