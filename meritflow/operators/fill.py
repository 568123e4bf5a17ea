"""Forward fill null values over a numbered sequence of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forward_fill(
    df: DataFrame, group: Sequence[str], position_col: str, columns: Sequence[str]
) -> DataFrame:
    """Fill each null in ``columns`` with the group's last non-null value at or before its position.

    ``position_col`` is 1-based, like a line number, and each column has at most one value per
    position. Rows are chunked by the square root of their position, and each chunk is seeded with
    the last values of the preceding chunks. For a group with ``n`` positions, this bounds both the
    chunk size and the chunk count at about ``2 * sqrt(n)``, without knowing ``n`` in advance.
    """
    keys = ", ".join(group)
    chunked = df.selectExpr("*", f"floor(sqrt({position_col})) AS _chunk")
    last_values = (
        f"max_by({c}, if({c} IS NULL, NULL, {position_col})) AS {c}" for c in columns
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carry_window = f"OVER (PARTITION BY {keys} ORDER BY _chunk {preceding_frame})"
    carry_rows = (
        chunked.groupBy(*group, "_chunk")
        .agg(*map(F.expr, last_values))
        .withColumns(
            {c: F.expr(f"last({c}) IGNORE NULLS {carry_window}") for c in columns}
        )
    )
    # A carry row has a null position, so it sorts first in its chunk.
    fill_window = (
        f"OVER (PARTITION BY {keys}, _chunk ORDER BY {position_col} NULLS FIRST)"
    )
    return (
        chunked.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {c: F.expr(f"last({c}) IGNORE NULLS {fill_window}") for c in columns}
        )
        .filter(f"{position_col} IS NOT NULL")
        .drop("_chunk")
    )
