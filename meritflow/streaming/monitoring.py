"""Mark entry monitoring: volume per centre, clerk sessions, and candidate completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.errors import require_positive
from meritflow.exam import Exam, ExamSource
from meritflow.functions.clock import hour_start
from meritflow.operators.joins import lookup_join
from meritflow.operators.sessions import merge_spans, preaggregate_spans
from meritflow.plans.marks import slot_subjects
from meritflow.plans.scoring import exam_candidates
from meritflow.schemas import SLOT_PAPERS, mark_column
from meritflow.storage.scratch import materialize
from meritflow.streaming.feed import Feed, TriggerConfig
from meritflow.streaming.tables import REMOVED, UpsertTable

_RATE_SCHEMA = """
    centre_id bigint, hour_start timestamp_ntz, entries bigint, cleared bigint, late bigint
"""
_SESSION_SCHEMA = """
    clerk_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, entries bigint
"""

# For each of the six papers: whether its mark was initially missing, and when it was received.
_PROGRESS_SCHEMA = (
    "index_no bigint, was_missing array<boolean>, supplied_at array<timestamp_ntz>"
)


def streaming_entry_rate(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Maintain entry counts per centre and event-time hour in ``entry_rate/hourly``.

    ``cleared`` counts entries with a null mark; ``late`` counts those delayed by over an hour.
    """
    feed = Feed(spark, source, output, "entry_rate", pace)
    key = ["centre_id", "hour_start"]
    hourly = UpsertTable(spark, f"{feed.folder}/hourly", _RATE_SCHEMA, key)
    metrics = {
        "entries": "count(1)",
        "cleared": "count_if(mark IS NULL)",
        "late": "count_if(received_at > entered_at + INTERVAL 1 HOUR)",
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_hour = batch_df.groupBy(
            "centre_id", hour_start("entered_at").alias("hour_start")
        )
        counts_df = by_hour.agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items())
        )
        new_df = materialize(counts_df, session=spark)
        existing_df = lookup_join(
            hourly.read(before=batch_id), new_df, key, "semi", nulls_match=True
        )
        totals_df = (
            new_df.union(existing_df)
            .groupBy(*key)
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )
        hourly.upsert(totals_df, batch_id)

    feed.run(
        feed.distinct_entries("centre_id", "mark", "entered_at", "received_at"),
        process_batch,
    )
    return hourly.read()


def streaming_clerk_sessions(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    pace: TriggerConfig | None = None,
    pause_minutes: int = 15,
) -> DataFrame:
    """Sessionize each clerk's entries into ``clerk_sessions/sessions``.

    A gap of more than ``pause_minutes`` ends a session. A late entry may bridge two existing
    sessions, which are then merged. Spark's built-in session windows cannot do that without
    rewriting every session in every batch.
    """
    require_positive(pause_minutes=pause_minutes)
    feed = Feed(spark, source, output, "clerk_sessions", pace)
    key = ["clerk_id", "started_at"]
    sessions = UpsertTable(spark, f"{feed.folder}/sessions", _SESSION_SCHEMA, key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = preaggregate_spans(batch_df, "clerk_id", "entered_at", pause_minutes)
        new_df = materialize(spans_df, session=spark)
        existing_df = materialize(
            sessions.read(before=batch_id).join(new_df, "clerk_id", "semi")
        )
        merged_df = materialize(
            merge_spans(new_df.unionByName(existing_df), "clerk_id", pause_minutes)
        )
        changed_df = merged_df.join(existing_df, merged_df.columns, "anti")
        tombstones_df = existing_df.join(merged_df, key, "anti").selectExpr(
            "*", f"true AS {REMOVED}"
        )
        sessions.upsert(
            changed_df.unionByName(tombstones_df, allowMissingColumns=True), batch_id
        )

    feed.run(feed.distinct_entries("clerk_id", "entered_at").dropna(), process_batch)
    return sessions.read()


def streaming_candidate_completion(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Track candidates with outstanding papers in ``candidate_completion/progress``.

    A missing paper counts as supplied once its first non-null mark is received, even if that mark
    is later cleared. ``completed_at`` is when the candidate's last missing paper was supplied.
    """
    feed = Feed(spark, source, output, "candidate_completion", pace)
    progress = UpsertTable(
        spark, f"{feed.folder}/progress", _PROGRESS_SCHEMA, ["index_no"]
    )
    if not progress.is_seeded():
        progress.seed(_outstanding_papers(feed.exam))
    first_arrivals_sql = ", ".join(
        f"min(received_at) FILTER (WHERE slot = {slot} AND paper = {paper})"
        for slot, paper in SLOT_PAPERS
    )
    supplied_at_sql = """transform(was_missing, (missing, i) ->
                            if(missing, least(supplied_at[i], arrived[i]), NULL))"""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = batch_df.groupBy("index_no").agg(
            F.expr(f"array({first_arrivals_sql}) AS arrived")
        )
        updated_df = (
            progress.read(before=batch_id)
            .join(materialize(arrivals_df, session=spark), "index_no")
            .filter(f"NOT supplied_at <=> {supplied_at_sql}")
            .selectExpr("index_no", "was_missing", f"{supplied_at_sql} AS supplied_at")
        )
        progress.upsert(updated_df, batch_id)

    feed.run(feed.entries().filter("mark IS NOT NULL"), process_batch)
    return progress.read().selectExpr(
        "index_no",
        "size(array_remove(was_missing, false)) AS missing_before",
        "size(filter(was_missing, (was, i) -> was AND supplied_at[i] IS NULL)) AS missing_now",
        "if(missing_now = 0, array_max(supplied_at), NULL) AS completed_at",
    )


def _outstanding_papers(exam: Exam) -> DataFrame:
    is_missing_sql = ", ".join(
        f"taken[{slot - 1}] IS NOT NULL AND {mark_column(slot, paper)} IS NULL"
        for slot, paper in SLOT_PAPERS
    )
    return (
        exam_candidates(exam)
        .withColumn("taken", slot_subjects(exam.curriculum))
        .selectExpr(
            "index_no",
            f"array({is_missing_sql}) AS was_missing",
            "CAST(NULL AS array<timestamp_ntz>) AS supplied_at",
        )
        .filter("array_contains(was_missing, true)")
    )
