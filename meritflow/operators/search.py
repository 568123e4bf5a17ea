"""Assign rows to buckets by binary search over sorted boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.functions.constants import constant


def with_bucket_index(
    df: DataFrame, key_col: str, boundaries: Sequence, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the number of sorted ``boundaries`` strictly less than ``key_col``.

    The key may be any orderable type, including a struct, and must not be null. Each projection is
    one binary search step, so the per-row cost is logarithmic and the work stays in generated code.
    """
    key_type = df.schema[key_col].dataType.simpleString()
    # Cast once to match the boundaries' field nullability, avoiding a cast in every comparison.
    bucketed = df.withColumns(
        {key_col: F.col(key_col).cast(key_type), output_col: F.lit(0)}
    )
    for level in reversed(range(len(boundaries).bit_length())):
        step = 2**level
        pivots = constant(boundaries[step - 1 :: 2 * step], f"array<{key_type}>")
        above_pivot = F.when(F.col(key_col) > F.get(pivots, output_col), 1).otherwise(0)
        bucketed = bucketed.withColumn(
            output_col, F.expr(f"2 * {output_col}") + above_pivot
        )
    return bucketed
