"""Sessionize events by inactivity gap.

Both functions return *spans*: rows with the key, ``started_at``, ``ended_at`` and ``entries``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.functions.clock import period_number


def preaggregate_spans(
    events: DataFrame, key_col: str, time_col: str, gap_minutes: int
) -> DataFrame:
    """Aggregate events into one span per key and tumbling window of ``gap_minutes``.

    A key's events within one window always belong to the same session. Partial aggregation runs
    before the shuffle, and even a hot key produces only one row per window.
    """
    return (
        events.groupBy(key_col, period_number(time_col, gap_minutes).alias("_period"))
        .agg(
            F.expr(f"min({time_col}) AS started_at"),
            F.expr(f"max({time_col}) AS ended_at"),
            F.expr("count(1) AS entries"),
        )
        .drop("_period")
    )


def merge_spans(spans: DataFrame, key_col: str, gap_minutes: int) -> DataFrame:
    """Merge spans with the same key that overlap or are at most ``gap_minutes`` apart."""
    window = f"PARTITION BY {key_col} ORDER BY started_at"
    prev_max_end = f"max(ended_at) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    gap = f"INTERVAL {gap_minutes} MINUTES"
    return (
        spans.selectExpr("*", f"started_at > {prev_max_end} + {gap} AS _opens")
        .selectExpr("*", f"count_if(_opens) OVER ({window}) AS _session")
        .groupBy(key_col, "_session")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(entries) AS entries"),
        )
        .drop("_session")
    )
