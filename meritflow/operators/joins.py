"""Join a large fact table with potentially skewed join keys to a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from meritflow.errors import require_known
from meritflow.operators.skew import SALT, SaltPlan
from meritflow.settings import BROADCAST_BYTES

# These join types never emit unmatched lookup rows, so lookup rows are safe to replicate.
_JOIN_TYPES = ("inner", "left", "semi", "anti")
_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 8


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    known_bytes: int | None = None,
) -> DataFrame:
    """Join to ``lookup`` with a broadcast join if it is small enough, or a salted join otherwise.

    Measuring its size costs an extra scan, so ``lookup`` should be a stored or materialized table
    unless the caller passes an upper bound on its size as ``known_bytes``.
    """
    lookup_bytes = measure_table_bytes(lookup) if known_bytes is None else known_bytes
    if lookup_bytes <= BROADCAST_BYTES.of(facts.sparkSession):
        return _join_on_keys(facts, F.broadcast(lookup), keys, how, nulls_match)
    # Without the merge hint, Spark would still broadcast a table whose compressed files are small.
    return salted_join(facts, lookup.hint("merge"), keys, how, nulls_match=nulls_match)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    piece_rows: int | None = None,
) -> DataFrame:
    """Join two large tables, salting each skewed key of ``facts`` across several tasks.

    Only the lookup rows for skewed keys are replicated. ``facts`` is sampled first, so it should be
    cheap to scan and contain only the columns that the caller needs.
    """
    salt_plan = SaltPlan.plan(facts, keys, piece_rows)
    if not salt_plan.pieces:
        return _join_on_keys(facts, lookup, keys, how, nulls_match)
    # The partition id spreads out duplicate rows. Unlike a random salt, it does not depend on row
    # order, so a retried task sends every row to the same partition.
    row_hash = F.xxhash64(F.spark_partition_id(), *facts.columns)
    salted = salt_plan.deal(facts, row_hash)
    replicated = salt_plan.replicate(lookup)
    return _join_on_keys(salted, replicated, [*keys, SALT], how, nulls_match).drop(SALT)


def measure_table_bytes(df: DataFrame) -> int:
    """Return a table's in-memory size in bytes, computed from its rows rather than file sizes."""
    return df.selectExpr(f"coalesce(sum({row_size_expr(df)}), 0)").first()[0]


def row_size_expr(df: DataFrame) -> str:
    """Return a SQL expression for a row's in-memory size in bytes."""
    size_exprs = [f"{_BYTES_PER_ROW + _BYTES_PER_VALUE * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(4L * octet_length(to_json({field.name})), 0)")
    return " + ".join(size_exprs)


def _join_on_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    require_known("join type", [how], _JOIN_TYPES)
    aliases = {key: f"_lookup_{key}" for key in keys}
    operator = "<=>" if nulls_match else "="
    condition = F.expr(
        " AND ".join(f"{key} {operator} {alias}" for key, alias in aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
