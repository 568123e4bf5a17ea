"""Mark entry audits: change history, clerk accuracy and point-in-time results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.errors import InputError
from meritflow.exam import Exam, ExamSource
from meritflow.functions.marks import is_known_paper
from meritflow.operators.changes import build_change_history
from meritflow.operators.joins import salted_join
from meritflow.plans.entries import PAPER_KEY
from meritflow.plans.marks import deduplicate_marks
from meritflow.plans.scoring import Scoring
from meritflow.schemas import MARK_COLUMNS, PAPERS, RESULT_COLUMNS, TIME_COLUMNS
from meritflow.storage.scratch import materialize, resolve_output_folder
from meritflow.storage.versions import replace_table


def results_as_of(
    spark: SparkSession,
    source: ExamSource,
    *,
    moment: datetime = datetime(2025, 3, 11, 18),
) -> DataFrame:
    """Return the provisional results as of ``moment``, a local timestamp during mark entry.

    Marks entered later are treated as missing. Marks with no entry timestamp are always included.
    """
    if moment.tzinfo is not None:
        raise InputError("entry times are local, so the moment must have no time zone")
    exam = Exam.open(spark, source)
    as_of_cols = {
        mark_col: F.expr(
            f"if({time_col} > TIMESTAMP_NTZ '{moment.isoformat()}', NULL, {mark_col})"
        )
        for mark_col, time_col in zip(MARK_COLUMNS, TIME_COLUMNS)
    }
    marks = exam.table("marks").withColumns(as_of_cols)
    scoring = Scoring.of(exam.with_table("marks", marks), "district_id_ranking")
    return scoring.results().selectExpr(*RESULT_COLUMNS)


def mark_history(
    spark: SparkSession, source: ExamSource, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each paper's mark from the entry feed.

    Each version records the mark, the clerk who entered it and its validity interval. Re-entering
    the same value does not create a new version. The table is written to ``<output>/mark_history``.
    """
    entries = (
        Exam.open(spark, source)
        .table("mark_entries")
        .filter(is_known_paper())
        .selectExpr(
            *PAPER_KEY, "mark", "entry_id", "clerk_id", "entered_at AS valid_from"
        )
    )
    history = build_change_history(
        entries, PAPER_KEY, value="mark", time="valid_from", tiebreak="entry_id"
    ).select(
        *PAPER_KEY, "version", "mark", "entry_id", "clerk_id", "valid_from", "valid_to"
    )
    return replace_table(
        history, f"{resolve_output_folder(spark, output)}/mark_history"
    )


def rekeying_mismatches(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Compute each clerk's mismatch rate and maximum difference between entered and stored marks.

    An entry is compared only when both the entered mark and the stored mark are non-null.
    """
    exam = Exam.open(spark, source)
    entries = exam.table("mark_entries").filter(is_known_paper())
    distinct_entries = materialize(
        entries.select("entry_id", *PAPER_KEY, "mark", "clerk_id").distinct()
    )
    marks = deduplicate_marks(exam.table("marks")).select("index_no", *MARK_COLUMNS)
    stored_mark = f"element_at(array({', '.join(MARK_COLUMNS)}), (slot - 1) * {len(PAPERS)} + paper)"
    return (
        salted_join(distinct_entries, marks, ["index_no"], "left")
        .selectExpr("clerk_id", f"abs(mark - {stored_mark}) AS difference")
        .groupBy("clerk_id")
        .agg(
            F.expr("count(1) AS entries"),
            F.expr("count(difference) AS compared"),
            F.expr("count_if(difference > 0) AS mismatches"),
            F.expr(
                "try_divide(count_if(difference > 0), count(difference)) AS mismatch_rate"
            ),
            F.expr("max(difference) AS max_difference"),
        )
    )
