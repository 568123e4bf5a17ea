"""Build a change history (SCD Type 2) with validity intervals from timestamped observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.operators.joins import lookup_join
from meritflow.operators.skew import SLICE, TASK, SlicePlan
from meritflow.storage.scratch import materialize


def build_change_history(
    df: DataFrame,
    key_cols: Sequence[str],
    *,
    value: str,
    time: str,
    tiebreak: str,
    piece_rows: int | None = None,
) -> DataFrame:
    """Keep each key's first row and those that change ``value``; add ``version`` and ``valid_to``.

    Rows are ordered by ``time`` and ``tiebreak``, and rows tied on both must be duplicates. Key and
    time must not be null. ``valid_to`` is the time of the next version, or null for the latest.

    Skewed keys with too many rows for one task are split into time slices. Changes are detected
    within each slice, then reconciled across slice boundaries using one summary row per slice.
    """
    slice_plan = SlicePlan.plan(df, key_cols, [time, tiebreak], piece_rows=piece_rows)
    history_df = _changes(
        df.filter(~slice_plan.is_cut()), key_cols, slice_plan.order, value
    )
    if slice_plan.cuts:
        # Duplicates never count as changes. Deduplicate only here, where they could skew a slice.
        sliced_df = slice_plan.shuffle(
            slice_plan.apply(df.filter(slice_plan.is_cut()).distinct())
        )
        changes_df = materialize(
            _changes(sliced_df, [SLICE, TASK, *key_cols], slice_plan.order, value)
        )
        reconciled_df = (
            lookup_join(
                changes_df,
                materialize(
                    _compute_slice_boundaries(changes_df, key_cols, value, time)
                ),
                [*key_cols, SLICE],
            )
            .filter("version > 1 OR NOT _continues")
            .withColumn("version", F.expr("int(version + _shift)"))
            .withColumn("valid_to", F.coalesce("valid_to", "_next_change"))
        )
        history_df = history_df.union(reconciled_df.select(*history_df.columns))
    return history_df


def _changes(
    df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str], value: str
) -> DataFrame:
    over_clause = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)})"
    # Wrap the value in a struct to distinguish a null value from a missing previous row.
    is_unchanged = f"lag(struct({value})) {over_clause} <=> struct({value})"
    return (
        df.withColumn("_repeats", F.expr(is_unchanged))
        .filter("NOT _repeats")
        .selectExpr(
            "* EXCEPT (_repeats)",
            f"row_number() {over_clause} AS version",
            f"lead({order_cols[0]}) {over_clause} AS valid_to",
        )
    )


def _compute_slice_boundaries(
    changes_df: DataFrame, key_cols: Sequence[str], value: str, time: str
) -> DataFrame:
    """Compute the per-slice metadata needed to reconcile changes across slices.

    ``_continues`` flags a slice that starts with the previous slice's last value, ``_shift`` is its
    version offset, and ``_next_change`` is the time of the first change after it.
    """
    window_spec = f"PARTITION BY {', '.join(key_cols)} ORDER BY {SLICE}"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        changes_df.groupBy(*key_cols, SLICE)
        .agg(
            F.expr("count(1) AS found"),
            F.expr(f"min_by(struct({value}), version) AS opening"),
            F.expr(f"max_by(struct({value}), version) AS closing"),
            F.expr(f"min({time}) AS first_time"),
            F.expr("min(valid_to) AS second_time"),
        )
        .selectExpr("*", f"lag(closing) OVER ({window_spec}) <=> opening AS _continues")
        .selectExpr(
            *key_cols,
            SLICE,
            "_continues",
            f"sum(found - int(_continues)) OVER ({window_spec}) - found AS _shift",
            f"min(if(_continues, second_time, first_time)) OVER ({window_spec} DESC {preceding_frame})"
            " AS _next_change",
        )
    )
