"""Checksums for testing dataset equality without a row-by-row comparison."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def checksum(columns: Sequence[str], where: str = "true") -> Column:
    """Aggregate row values into a short, order-independent checksum string."""
    return _format_checksum(*_parts(columns, where))


def partial_checksum(columns: Sequence[str], prefix: str) -> dict[str, str]:
    """Return fixed-width partial aggregates for :func:`merged_checksum`, keyed by column name."""
    return dict(
        zip(
            (f"{prefix}_rows", f"{prefix}_xor", f"{prefix}_sum"),
            _parts(columns, "true"),
        )
    )


def merged_checksum(prefix: str) -> Column:
    """Aggregate partial checksums into the :func:`checksum` of all underlying rows."""
    return _format_checksum(
        f"coalesce(sum({prefix}_rows), 0)",
        f"bit_xor({prefix}_xor)",
        f"sum({prefix}_sum)",
    )


def _parts(columns: Sequence[str], where: str) -> tuple[str, str, str]:
    # Spark's hash skips nulls, so add a flag per column to distinguish null positions.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    row_hash = f"if({where}, xxhash64({hash_inputs}), NULL)"
    # Two identical rows cancel out in the XOR, but not in the sum.
    return f"count_if({where})", f"bit_xor({row_hash})", f"sum({row_hash} & 1048575)"


def _format_checksum(row_count: str, hash_xor: str, hash_sum: str) -> Column:
    return F.expr(f"concat_ws('-', {row_count}, hex({hash_xor}), hex({hash_sum}))")
