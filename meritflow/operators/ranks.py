"""Compute exact ranks and running totals without sending a large group to a single task.

A window partitioned by stream would sort two fifths of a national cohort on one core. Instead,
large groups are range-partitioned into slices, and each slice is windowed independently. A slice's
offset, the number of rows before it, is supplied by an extra *carry row* in the same shuffle. The
table is therefore shuffled once, with no joins or broadcasts.

The input is scanned more than once, so it should be a stored or materialized table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.operators.joins import lookup_join
from meritflow.operators.skew import IS_CUT, SLICE, TASK, SlicePlan
from meritflow.storage.scratch import materialize

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_ranks(
    rows: DataFrame,
    ranks: Mapping[str, Sequence[str]],
    *,
    group: Sequence[str],
    order: Sequence[str],
    spread: str,
    sizes: Mapping[str, str] | None = None,
    total_rows: int | None = None,
    piece_rows: int | None = None,
) -> DataFrame:
    """Add rank columns: 1 plus the number of rows in the group that sort strictly earlier.

    Args:
        ranks: maps each output column to its partition columns in addition to ``group``. All ranks
            are computed in one shuffle. Null is treated as an ordinary group value.
        order: SQL expressions sorted ascending; negate a number to sort it descending. If they
            identify rows uniquely, ranks are row numbers.
        spread: columns that distinguish tied rows, used to distribute large ties across tasks.
        sizes: maps selected ``ranks`` to an additional output column for the group size.
        total_rows, piece_rows: see :meth:`SlicePlan.plan`.
    """
    slice_plan = SlicePlan.plan(
        rows, group, order, total_rows=total_rows, piece_rows=piece_rows
    )
    columns = []
    for level, (name, subgroup_cols) in enumerate(ranks.items()):
        window = _slice_window(slice_plan, subgroup_cols)
        full_window = f"OVER ({window} {_UNBOUNDED_FRAME})"
        offset = f"coalesce(max(if(_level = {level}, _before, NULL)) {full_window}, 0)"
        columns.append(f"{offset} + rank() OVER ({window}) AS {name}")
        if sizes and name in sizes:
            group_size = f"max(if(_level = {level}, _overall, NULL)) {full_window}"
            columns.append(
                f"coalesce({group_size}, count(1) {full_window}) AS {sizes[name]}"
            )
    sliced = _with_carry_rows(
        slice_plan.apply(rows, spread), slice_plan, list(ranks.values()), "1"
    )
    return _drop_carry_rows(sliced.selectExpr("*", *columns))


def with_running_count(
    counts: DataFrame,
    count_col: str,
    *,
    group: Sequence[str],
    order: Sequence[str],
    piece_rows: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``count_col`` as ``running`` and its group total as ``overall``.

    ``counts`` must have one row per group and value of ``order``.
    """
    slice_plan = SlicePlan.plan(counts, group, order, piece_rows=piece_rows)
    window = _slice_window(slice_plan, [])
    full_window = f"OVER ({window} {_UNBOUNDED_FRAME})"
    totals = _with_carry_rows(
        slice_plan.apply(counts), slice_plan, [[]], count_col
    ).selectExpr(
        "*",
        f"coalesce(max(_before) {full_window}, 0) + sum({count_col}) OVER ({window}) AS running",
        f"coalesce(max(_overall) {full_window}, sum({count_col}) {full_window}) AS overall",
    )
    return _drop_carry_rows(totals)


def top_n_with_ties(
    rows: DataFrame, group: Sequence[str], score_col: str, limit: int, rank_col: str
) -> DataFrame:
    """Add ``rank_col`` by descending, non-null ``score_col`` and keep ranks up to ``limit``.

    Each task shuffles only its top ``limit`` scores per group, which determine the qualifying
    scores. A second scan selects the matching rows, so a large tie never ends up in one task. Spark
    applies this window group limit only up to a threshold; above it, all rows are ranked in slices.
    """
    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit > int(threshold):
        spread = ", ".join(rows.columns)
        ranked = with_ranks(
            rows, {rank_col: []}, group=group, order=[f"-{score_col}"], spread=spread
        )
        return ranked.filter(F.col(rank_col) <= limit)
    window = f"OVER (PARTITION BY {', '.join(group)} ORDER BY {score_col} DESC)"
    top_scores = (
        rows.selectExpr(*group, score_col, f"row_number() {window} AS _place")
        .filter(F.col("_place") <= limit)
        .groupBy(*group, score_col)
        .agg(F.expr(f"bigint(min(_place)) AS {rank_col}"))
    )
    return lookup_join(
        rows, materialize(top_scores), [*group, score_col], nulls_match=True
    )


def _slice_window(slice_plan: SlicePlan, subgroup_cols: Sequence[str]) -> str:
    """Build the window spec for a group's slice. Carry rows sort last to leave ranks unaffected."""
    partition = ", ".join([SLICE, TASK, *slice_plan.group, *subgroup_cols])
    return f"PARTITION BY {partition} ORDER BY _level NULLS FIRST, {', '.join(slice_plan.order)}"


def _with_carry_rows(
    sliced: DataFrame,
    slice_plan: SlicePlan,
    levels: Sequence[Sequence[str]],
    weight_expr: str,
) -> DataFrame:
    """Add carry rows with the preceding and total weight for each slice and subgroup, then shuffle.

    ``_level`` is a carry row's index into ``levels``, and is null for data rows.
    """
    subgroup_cols = list(
        dict.fromkeys(col for level_cols in levels for col in level_cols)
    )
    subgroups = []
    for level, level_cols in enumerate(levels):
        fields = (
            f"{col if col in level_cols else 'NULL'} AS {col}" for col in subgroup_cols
        )
        subgroups.append(f"struct({', '.join([f'{level} AS _level', *fields])})")
    keys = ["_level", *slice_plan.group, *subgroup_cols]
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {SLICE}"
    preceding_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carry_rows = (
        sliced.filter(IS_CUT)
        .selectExpr(
            *slice_plan.group,
            SLICE,
            TASK,
            f"{weight_expr} AS _weight",
            f"inline(array({', '.join(subgroups)}))",
        )
        .groupBy(*keys, SLICE, TASK)
        .agg(F.expr("sum(_weight) AS _weight"))
        .selectExpr(
            "* EXCEPT (_weight)",
            f"sum(_weight) OVER ({window} {preceding_frame}) AS _before",
            f"sum(_weight) OVER ({window} {_UNBOUNDED_FRAME}) AS _overall",
        )
    )
    return slice_plan.shuffle(sliced.unionByName(carry_rows, allowMissingColumns=True))


def _drop_carry_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("_level IS NULL").drop(
        SLICE, TASK, IS_CUT, "_level", "_before", "_overall"
    )
