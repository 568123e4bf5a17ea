"""Entry ingestion: validation, upserts of each paper's current mark, and correction alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.errors import require_positive
from meritflow.exam import ExamSource
from meritflow.functions.marks import in_range, is_known_paper
from meritflow.operators.joins import lookup_join, salted_join
from meritflow.operators.jumps import find_jump_pairs
from meritflow.plans.entries import PAPER_KEY
from meritflow.plans.marks import slot_subjects
from meritflow.schemas import TABLES, schema_ddl
from meritflow.storage.scratch import materialize
from meritflow.streaming.feed import Feed, TriggerConfig
from meritflow.streaming.tables import AppendTable, UpsertTable

ACCEPTED = "accepted"

_KEYED_COLUMNS = (*PAPER_KEY, "mark", "entered_at", "entry_id")
_KEYED_SCHEMA = ", ".join(
    f"{name} {TABLES['mark_entries'][name]}" for name in _KEYED_COLUMNS
)
_ALERT_SCHEMA = """
    first_entry_id bigint, second_entry_id bigint, index_no bigint, slot int, paper int,
    mark_change double
"""


def streaming_marks_upsert(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Upsert the latest mark for each paper into ``marks_upsert/current``.

    Entries are ordered by event time (``entered_at``), so a late arrival never overwrites a newer
    mark. Entries for unknown papers go to ``marks_upsert/quarantine``. A batch's cost depends only
    on its own size, and the stream keeps no state outside the tables.
    """
    feed = Feed(spark, source, output, "marks_upsert", pace)
    order_by = ("entered_at", "entry_id")
    current = UpsertTable(
        spark, f"{feed.folder}/current", _KEYED_SCHEMA, PAPER_KEY, order_by
    )
    quarantine = UpsertTable(
        spark, f"{feed.folder}/quarantine", schema_ddl("mark_entries"), ["entry_id"]
    )
    latest_entry = F.expr(f"max(({', '.join(order_by)}, mark)) AS last")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        marks_df = (
            batch_df.filter(is_known_paper()).groupBy(*PAPER_KEY).agg(latest_entry)
        )
        current.upsert(marks_df.select(*PAPER_KEY, "last.*"), batch_id)
        quarantine.upsert(batch_df.filter(~is_known_paper()).distinct(), batch_id)

    feed.run(feed.entries(), process_batch)
    return current.read()


def streaming_entry_validation(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Validate each entry against the roster, and accept or quarantine it.

    ``status`` reports the first failed check: unknown paper, unknown student, student not enrolled
    in the subject, mark out of range, or wrong centre. Clearing a mark is valid. Entries are
    written to ``entry_validation/accepted`` or ``entry_validation/quarantine``.
    """
    feed = Feed(spark, source, output, "entry_validation", pace)
    schema = f"{schema_ddl('mark_entries')}, subject string, status string"
    accepted = AppendTable(spark, f"{feed.folder}/accepted", schema)
    quarantine = AppendTable(spark, f"{feed.folder}/quarantine", schema)
    roster_df = feed.exam.roster.selectExpr(
        "index_no", "stream", "centre_id AS own_centre", "true AS registered"
    )
    subject = F.get(
        slot_subjects(feed.exam.curriculum), F.expr("try_subtract(slot, 1)")
    )
    status = (
        F.when(~is_known_paper(), "bad_paper")
        .when(F.isnull("registered"), "unknown_student")
        .when(F.isnull("subject"), "not_enrolled")
        .when(~in_range("mark"), "out_of_range")
        .when(F.expr("centre_id != own_centre"), "wrong_centre")
        .otherwise(ACCEPTED)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = materialize(batch_df, session=spark)
        # Filter to the batch's students first so a small batch does not shuffle the whole roster.
        students_df = lookup_join(
            roster_df, entries_df.select("index_no").distinct(), ["index_no"]
        )
        validated_df = materialize(
            salted_join(entries_df, students_df, ["index_no"], "left")
            .withColumn("subject", subject)
            .select(*batch_df.columns, "subject", status.alias("status"))
        )
        accepted.append(validated_df.filter(F.col("status") == ACCEPTED), batch_id)
        quarantine.append(validated_df.filter(F.col("status") != ACCEPTED), batch_id)

    feed.run(feed.distinct_entries(), process_batch)
    result_df = accepted.read().union(quarantine.read())
    return result_df.select("entry_id", "index_no", "subject", "status")


def streaming_correction_alerts(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    pace: TriggerConfig | None = None,
    min_change: float = 10,
    within_hours: int = 24,
) -> DataFrame:
    """Emit an alert for each pair of a paper's entries with a large mark change in a short time.

    Each alert is written to ``correction_alerts/alerts`` once, by the batch that completes the
    pair. ``mark_change`` is the later mark minus the earlier one, ordered by event time.
    """
    require_positive(min_change=min_change, within_hours=within_hours)
    feed = Feed(spark, source, output, "correction_alerts", pace)
    history = AppendTable(spark, f"{feed.folder}/entries", _KEYED_SCHEMA)
    alerts = AppendTable(spark, f"{feed.folder}/alerts", _ALERT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = history.append(batch_df, batch_id)
        suspect_df = _find_suspect_entries(
            new_df, history.read(before=batch_id), min_change, within_hours
        )
        pairs_df = find_jump_pairs(
            suspect_df,
            PAPER_KEY,
            value="mark",
            time="entered_at",
            is_new="is_new",
            jump=min_change,
            window_minutes=60 * within_hours,
        )
        alerts.append(_pairs_to_alerts(pairs_df), batch_id)

    entries_df = feed.distinct_entries(*_KEYED_COLUMNS)
    feed.run(entries_df.filter(is_known_paper() & F.isnotnull("mark")), process_batch)
    return alerts.read()


def _find_suspect_entries(
    new_df: DataFrame, history_df: DataFrame, min_change: float, within_hours: int
) -> DataFrame:
    """Return in-window entries for papers with a new entry and a mark range >= ``min_change``."""
    window = f"INTERVAL {within_hours} HOURS"
    bounds = new_df.selectExpr(
        f"string(min(entered_at) - {window})", f"string(max(entered_at) + {window})"
    ).first()
    # Literal bounds allow predicate pushdown, so the scan can skip files from old batches.
    in_window = F.col("entered_at").between(
        *(F.lit(ts).cast("timestamp_ntz") for ts in bounds)
    )
    entries_df = new_df.selectExpr("*", "true AS is_new").union(
        history_df.filter(in_window).selectExpr("*", "false")
    )
    papers_df = (
        entries_df.groupBy(*PAPER_KEY)
        .agg(
            F.expr(
                f"bool_or(is_new) AND max(mark) - min(mark) >= {min_change}D AS suspect"
            )
        )
        .filter("suspect")
    )
    return materialize(
        lookup_join(entries_df, materialize(papers_df), PAPER_KEY, "semi")
    )


def _pairs_to_alerts(pairs_df: DataFrame) -> DataFrame:
    is_increase = "(low.entered_at, low.entry_id) < (high.entered_at, high.entry_id)"
    ordered_df = pairs_df.selectExpr(
        f"if({is_increase}, low, high) AS a", f"if({is_increase}, high, low) AS b"
    )
    return ordered_df.selectExpr(
        "a.entry_id AS first_entry_id",
        "b.entry_id AS second_entry_id",
        *(f"a.{column}" for column in PAPER_KEY),
        "b.mark - a.mark AS mark_change",
    )
