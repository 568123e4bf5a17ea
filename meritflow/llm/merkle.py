"""Merkle manifests: one root digest for a corpus, and a short inclusion proof for each document.

Each group of documents (by default, each language) has its own tree, whose root is a *subroot*.
The subroots are the leaves of a top-level tree, which yields the corpus *root*. Given a trusted
root, any document can be verified from its proof alone. See Merkle, "A Digital Signature Based on a
Conventional Encryption Function", 1987.

Each level is computed for all trees with a single window. Consecutive nodes form sibling groups
(``run``), and ``slot`` is a node's index in its run. Siblings are read with lag and lead, masked by
slot and run length, and the first node's row hashes the run to produce the parent. Digests are
hex-encoded SHA-256.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritflow.errors import InputError, require_known
from meritflow.llm.tables import with_group_row_number
from meritflow.operators.joins import lookup_join, salted_join
from meritflow.storage.scratch import materialize

# One step per level, holding a node's concatenated left siblings and concatenated right siblings.
PROOF_TYPE = "array<struct<before: string, after: string>>"

_RUNS_PER_WINDOW = 8


@dataclass(frozen=True)
class MerkleConfig:
    """Merkle tree settings.

    Leaves are hashes of ``columns``, ordered by ``doc_id`` within each ``group``. Each parent has
    up to ``fan_out`` children.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fan_out: int = 8

    def __post_init__(self) -> None:
        if self.fan_out < 2 or not self.columns:
            raise InputError(
                "a Merkle tree needs some columns and a fan_out of at least 2"
            )

    def leaf(self, overrides: Mapping[str, str] | None = None) -> Column:
        """Return a row's leaf digest. ``overrides`` maps hashed columns to replacement columns.

        Nulls are encoded as ``-``, and all other values as ``<byte length>:<string value>``.
        """
        overrides = overrides or {}
        require_known("column", overrides, self.columns)
        texts = (
            F.col(overrides.get(name, name)).cast("string") for name in self.columns
        )
        fields = (
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
            for text in texts
        )
        return _digest(*(F.coalesce(field, F.lit("-")) for field in fields))


def build_manifest(docs: DataFrame, config: MerkleConfig = MerkleConfig()) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and leaf-to-root ``proof``.

    Null ids and the null group sort first, and groups are ordered bytewise as strings. Rows with
    the same id are ordered by leaf digest, and each duplicate row gets its own leaf. Null and empty
    texts hash differently. Texts of any length are hashed in full and never shuffled. A group's
    only leaf is also its subroot, and a sole subroot is also the root. Other columns are ignored,
    and empty input produces empty output.
    """
    return _build_manifest(docs, config)


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    config: MerkleConfig = MerkleConfig(),
) -> DataFrame:
    """Verify each row against the trusted ``root``, returning ``doc_id`` and ``verified``.

    ``docs`` may be any subset of a corpus. The manifest only supplies proofs and need not be
    trusted. Modified or added rows have no proof in it and fail verification.
    """
    leaves = materialize(docs.select("doc_id", config.leaf().alias("leaf")))
    proofs = manifest.select("leaf", "proof").dropDuplicates(["leaf"])
    verified = fold_proof("leaf", "proof").eqNullSafe(root).alias("verified")
    return salted_join(leaves, proofs, ["leaf"], "left").select("doc_id", verified)


def audit_copy(
    docs: DataFrame,
    copy_columns: Mapping[str, str],
    config: MerkleConfig = MerkleConfig(),
) -> DataFrame:
    """Build a manifest like :func:`build_manifest` and verify each row's copy against its proof.

    ``copy_columns`` maps some of the hashed columns to columns of the same row that hold the copy's
    values. ``folded_root`` is computed from the copy's leaf and the original's proof, and the copy
    is ``verified`` if it equals the root. A single scan reads both the original and the copy.
    """
    return (
        _build_manifest(docs, config, config.leaf(copy_columns).alias("folded_root"))
        .withColumn("folded_root", fold_proof("folded_root", "proof"))
        .withColumn("verified", F.expr("folded_root = root"))
    )


def fold_proof(leaf: str | Column, proof: str | Column) -> Column:
    """Recompute the root from a leaf and its proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step.before, node, step.after)
    )


def proof_digest(proof: str | Column) -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step.before, step.after))
    return _digest(F.array_join(siblings, ""))


def _build_manifest(
    docs: DataFrame, config: MerkleConfig, *extra_columns: Column
) -> DataFrame:
    # Encode the group as a non-null string so it works as a join key and keeps its sort order.
    tree_key = F.coalesce(
        F.concat(F.lit("+"), F.col(config.group).cast("string")), F.lit("")
    )
    leaves = docs.select(
        "doc_id", config.leaf().alias("node"), tree_key.alias("tree"), *extra_columns
    )
    leaf_proofs, subroots = _build_trees(
        materialize(leaves), ["doc_id", "node"], config.fan_out
    )
    subroot_leaves = materialize(
        subroots.selectExpr("'' AS tree", "node", "tree AS branch")
    )
    subroot_proofs, _ = _build_trees(subroot_leaves, ["branch"], config.fan_out)
    subroot_proofs = materialize(
        subroot_proofs.selectExpr("branch AS tree", "top AS root", "proof AS onward")
    )
    return lookup_join(leaf_proofs, subroot_proofs, ["tree"]).selectExpr(
        "doc_id",
        "node AS leaf",
        "top AS subroot",
        "root",
        "concat(proof, onward) AS proof",
        *leaves.columns[3:],
    )


def _build_trees(
    leaves: DataFrame, order_by: Sequence[str], fan_out: int
) -> tuple[DataFrame, DataFrame]:
    """Build each ``tree``; return the leaves with ``proof`` and root (``top``), and the roots."""
    nodes = with_group_row_number(leaves, "tree", order_by)
    max_group_size = nodes.selectExpr("coalesce(max(group_size), 0)").first()[0]
    levels = [materialize(_with_siblings(nodes, fan_out))]
    while fan_out ** (len(levels) - 1) < max_group_size:
        levels.append(
            materialize(_with_siblings(_compute_parents(levels[-1], fan_out), fan_out))
        )

    empty_proof = f"CAST(array() AS {PROOF_TYPE})"
    proofs = levels[-1].selectExpr("*", "node AS top", f"{empty_proof} AS proof")
    roots = levels[-1].select("tree", "node")
    for level in reversed(levels[:-1]):
        parents = proofs.selectExpr("tree", "place AS run", "top", "proof")
        # Use a left join because the root of a shallower tree has no parent.
        proofs = level.join(parents, ["tree", "run"], "left").selectExpr(
            *level.columns,
            "coalesce(top, node) AS top",
            f"coalesce(array_prepend(proof, (before, after)), {empty_proof}) AS proof",
        )
        roots = roots.union(level.filter("group_size = 1").select("tree", "node"))
    return proofs, roots


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add each node's ``run`` and ``slot``, and the siblings ``before`` and ``after`` it."""
    window = "OVER (PARTITION BY tree, block ORDER BY place)"
    offsets = range(1, fan_out)
    lags = (f"if(slot >= {i}, lag(node, {i}) {window}, '')" for i in reversed(offsets))
    leads = (
        f"if(slot + {i} < run_length, lead(node, {i}) {window}, '')" for i in offsets
    )
    return nodes.selectExpr(
        "*",
        f"place div {fan_out} AS run",
        f"place % {fan_out} AS slot",
        f"place div {fan_out * _RUNS_PER_WINDOW} AS block",
        f"least(group_size - place + place % {fan_out}, {fan_out}) AS run_length",
    ).selectExpr(
        "* EXCEPT (block, run_length)",
        f"concat({', '.join(lags)}) AS before",
        f"concat({', '.join(leads)}) AS after",
    )


def _compute_parents(level: DataFrame, fan_out: int) -> DataFrame:
    return level.filter("slot = 0 AND group_size > 1").select(
        "tree",
        _digest("node", "after").alias("node"),
        F.col("run").alias("place"),
        F.expr(f"(group_size + {fan_out - 1}) div {fan_out} AS group_size"),
    )


def _digest(*parts: str | Column) -> Column:
    return F.sha2(F.concat(*parts), 256)
