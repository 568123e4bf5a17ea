"""Compute running maxima within groups that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.operators.skew import IS_CUT, SLICE, TASK, SlicePlan


def with_preceding_max(
    df: DataFrame, max_exprs: Mapping[str, str], *, group: Sequence[str], order: str
) -> DataFrame:
    """Add a column for each named expression with its maximum over the group's preceding rows.

    ``order`` sorts ascending and must be unique within a group. Skewed groups are split into
    slices, each starting with a carry row that holds the maxima of the preceding slices. ``df`` is
    scanned more than once, so it should be a stored or materialized table.
    """
    slice_plan = SlicePlan.plan(df, group, [order])
    keys = ", ".join(group)
    value_cols = {name: F.expr(expr) for name, expr in max_exprs.items()}
    sliced = (
        slice_plan.apply(df).withColumns(value_cols).withColumn("_is_real", F.lit(True))
    )

    def build_max_columns(window_spec: str) -> dict:
        bounds = "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return {
            name: F.expr(f"max({name}) OVER ({window_spec} {bounds})")
            for name in max_exprs
        }

    carry_rows = (
        sliced.filter(IS_CUT)
        .groupBy(*group, SLICE, TASK)
        .agg(*(F.max(name).alias(name) for name in max_exprs))
        .withColumns(build_max_columns(f"PARTITION BY {keys} ORDER BY {SLICE} RANGE"))
    )
    window = f"PARTITION BY {SLICE}, {TASK}, {keys} ORDER BY _is_real NULLS FIRST, {order} ROWS"
    return (
        slice_plan.shuffle(sliced.unionByName(carry_rows, allowMissingColumns=True))
        .withColumns(build_max_columns(window))
        .filter("_is_real")
        .select(*df.columns, *max_exprs)
    )
