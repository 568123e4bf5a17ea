"""Standalone ranking stages, computed without persisting a ranking run."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.exam import Exam, ExamSource
from meritflow.functions.cells import rank_text
from meritflow.functions.constants import lookup
from meritflow.operators.ranks import with_ranks
from meritflow.plans.marks import candidate_marks, conflicting_rows, with_totals
from meritflow.plans.scoring import (
    Scoring,
    exam_subject_marks,
    subject_norms,
    with_slot_grades,
)
from meritflow.plans.summaries import fill_missing_subjects
from meritflow.ranking.run import STAGE_COLUMNS
from meritflow.storage.scratch import materialize, resolve_output_folder
from meritflow.storage.versions import replace_table


def final_marks(
    spark: SparkSession, source: ExamSource, output: str | None = None
) -> DataFrame:
    """Return the three slot totals and six marks for every student and for orphaned marks rows.

    Values are not rounded, and out-of-range marks are used as is. A candidate with missing or
    conflicting marks rows gets null marks and totals. Conflicting rows are quarantined in
    ``<output>/conflicting_marks``.
    """
    exam = Exam.open(spark, source)
    exam.prefetch("students", "marks")
    marks_df = exam.table("marks")
    candidates_df = materialize(candidate_marks(exam.roster, marks_df, orphans=True))
    quarantine_path = f"{resolve_output_folder(spark, output)}/conflicting_marks"
    replace_table(conflicting_rows(marks_df, candidates_df), quarantine_path)
    return with_totals(candidates_df).selectExpr(*STAGE_COLUMNS["final_marks"])


def subject_marks(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Return each student's two paper marks and total for every subject in their stream."""
    return exam_subject_marks(Exam.open(spark, source)).selectExpr(
        *STAGE_COLUMNS["subject_marks"]
    )


def subject_stats(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Return each subject's mean and population standard deviation, pooled across streams."""
    exam = Exam.open(spark, source)
    norms_df = subject_norms(exam_subject_marks(exam))
    return fill_missing_subjects(norms_df, exam.scheme, counts=["enrolled", "sat"])


def subject_scores(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Return each student's z-score and grade for every subject taken.

    The grade depends only on the total, so a total below the lowest cut-off is graded AB but still
    has a z-score. Z-scores are null for a subject whose totals have zero variance.
    """
    scores_df = Scoring.of(Exam.open(spark, source)).subject_scores
    return scores_df.selectExpr(*STAGE_COLUMNS["subject_scores"])


def stream_scores(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Return each candidate's composite z-score and grades, skipping the expensive ranking step."""
    scoring = Scoring.of(Exam.open(spark, source))
    graded_df = with_slot_grades(scoring.composites, scoring.scheme)
    return graded_df.selectExpr(*STAGE_COLUMNS["stream_scores"])


def stream_ranks(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Return each candidate's national and district rank within their stream; null if unranked."""
    scoring = Scoring.of(Exam.open(spark, source), "district_id_ranking")
    return scoring.results().selectExpr(*STAGE_COLUMNS["stream_ranks"])


def merit_list_order(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Assign merit list row numbers to the whole cohort, ordered by stream, rank and index number.

    ``list_no`` is the global row number and ``stream_no`` is the row number within the stream.
    Unranked candidates sort last in their stream, with a dash as ``rank_text``.
    """
    results_df = Scoring.of(Exam.open(spark, source)).results(["island_rank"])
    ranks_df = materialize(results_df.select("index_no", "stream", "island_rank"))
    stream_counts = dict(sorted(ranks_df.groupBy("stream").count().collect()))
    stream_offsets = dict(
        zip(stream_counts, accumulate(stream_counts.values(), initial=0))
    )
    numbered_df = with_ranks(
        ranks_df,
        {"stream_no": []},
        group=["stream"],
        order=["island_rank IS NULL", "island_rank", "index_no"],
        spread="index_no",
        total_rows=sum(stream_counts.values()),
    )
    return numbered_df.select(
        "index_no",
        "stream",
        (lookup("stream", stream_offsets, "bigint") + F.col("stream_no")).alias(
            "list_no"
        ),
        "stream_no",
        rank_text("island_rank").alias("rank_text"),
    )
