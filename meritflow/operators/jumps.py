"""Find pairs of observations that are close in time but far apart in value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.functions.clock import period_number
from meritflow.operators.joins import lookup_join, measure_table_bytes
from meritflow.operators.skew import SALT, SaltPlan
from meritflow.storage.scratch import materialize

_PERIODS_PER_WINDOW = 4
_BANDS_PER_JUMP = 10

# Target number of cells per lane (salt bucket) for each key and period in the cell self-join.
_CELLS_PER_LANE = 32


def find_jump_pairs(
    rows: DataFrame,
    key: Sequence[str],
    *,
    value: str,
    time: str,
    is_new: str,
    jump: float,
    window_minutes: int,
    piece_rows: int | None = None,
) -> DataFrame:
    """Return all same-key row pairs within the time window that differ by at least ``jump``.

    Each pair has structs ``low`` and ``high``. Column ``is_new`` must be true for at least one.

    A self-join on the key would compare every pair of rows of a hot key, even if few qualify.
    Instead, rows are binned into a grid of time periods and value bands. Cell pairs are pruned by
    their min/max bounds, and rows are joined only for the remaining pairs, so the work scales with
    the output size. Oversized cells are salted, as are periods with many cells.
    ``rows`` is scanned more than once.
    """
    period_minutes = -(-window_minutes // _PERIODS_PER_WINDOW)
    window = f"INTERVAL {window_minutes} MINUTES"
    binned = rows.select(
        F.struct(*rows.columns).alias("member"),
        F.struct(*key).alias("key"),
        period_number(time, period_minutes).alias("period"),
        F.expr(f"floor({value} * {_BANDS_PER_JUMP} / {jump}D) AS band"),
    )
    salt_plan = SaltPlan.plan(binned, ["key", "period", "band"], piece_rows=piece_rows)
    cell_rows = salt_plan.deal(binned, F.xxhash64("member")).selectExpr(
        f"struct(key, period, band, {SALT}) AS cell", "member"
    )
    cell_stats = cell_rows.groupBy("cell").agg(
        F.expr(f"min(member.{value}) AS least"),
        F.expr(f"max(member.{value}) AS most"),
        F.expr(f"min(member.{time}) AS first"),
        F.expr(f"max(member.{time}) AS last"),
        F.expr(f"bool_or(member.{is_new}) AS has_new"),
    )
    cell_pairs = (
        _join_nearby_cells(materialize(cell_stats))
        .filter(f"b.most - a.least >= {jump}D AND (a.has_new OR b.has_new)")
        .filter(f"b.first <= a.last + {window} AND a.first <= b.last + {window}")
        .selectExpr("a.cell AS low_cell", "b.cell AS high_cell")
    )
    # Use the cell pair as the join key to avoid skew when many large cells match one small cell.
    low_rows = cell_pairs.join(cell_rows.toDF("low_cell", "low"), "low_cell")
    high_rows = cell_pairs.join(cell_rows.toDF("high_cell", "high"), "high_cell")
    return (
        low_rows.join(high_rows, ["low_cell", "high_cell"])
        .filter(
            f"high.{value} - low.{value} >= {jump}D AND (low.{is_new} OR high.{is_new})"
        )
        .filter(
            f"high.{time} <= low.{time} + {window} AND low.{time} <= high.{time} + {window}"
        )
        .select("low", "high")
    )


def _join_nearby_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell ``a`` with every same-key cell ``b`` whose period is at most one window away.

    Cells in a skewed period are salted into *lanes*, and the other side is replicated to each lane.
    """
    periods = f"sequence(cell.period - {_PERIODS_PER_WINDOW}, cell.period + {_PERIODS_PER_WINDOW})"
    low_cells = cells.selectExpr("cell.key", "cell.period", "struct(*) AS a")
    high_cells = cells.selectExpr(
        "cell.key", f"explode({periods}) AS period", "struct(*) AS b"
    )
    keys = ["key", "period"]
    lanes = low_cells.groupBy(*keys).agg(
        F.expr(f"1 + count(1) div {_CELLS_PER_LANE} AS lanes")
    )
    skewed = materialize(lanes.filter("lanes > 1"))
    size_bytes = measure_table_bytes(skewed)

    def with_lane(df: DataFrame, lane_expr: str) -> DataFrame:
        joined = lookup_join(df, skewed, keys, "left", known_bytes=size_bytes).fillna(
            1, ["lanes"]
        )
        return joined.withColumn("lane", F.expr(lane_expr)).drop("lanes")

    replicated = with_lane(high_cells, "explode(sequence(0, lanes - 1))")
    return with_lane(low_cells, "pmod(xxhash64(a.cell), lanes)").join(
        replicated, [*keys, "lane"]
    )
