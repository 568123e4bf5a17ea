"""Totals, scores and ranks computed under alternative scoring rules."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.concurrency import run_concurrently
from meritflow.exam import Exam, ExamSource
from meritflow.functions.marks import total
from meritflow.functions.statistics import zscore
from meritflow.functions.text import school_key
from meritflow.operators.joins import lookup_join
from meritflow.operators.ranks import with_ranks
from meritflow.plans.marks import deduplicate_marks, with_totals
from meritflow.plans.scoring import (
    Scoring,
    compute_norms,
    exam_subject_marks,
    subject_norms,
    with_subject_zscore,
)
from meritflow.schemas import SLOTS, TOTAL_COLUMNS, mark_column
from meritflow.storage.scratch import materialize


def total_division_modes(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Compute each slot's total with the division semantics of float, integer and decimal columns.

    This shows which totals depend on the column type when results are migrated between databases.
    """
    stack_args = ", ".join(
        f"{slot}, {mark_column(slot, 1)}, {mark_column(slot, 2)}" for slot in SLOTS
    )
    return (
        deduplicate_marks(Exam.open(spark, source).table("marks"))
        .selectExpr(
            "index_no", f"stack({len(SLOTS)}, {stack_args}) AS (slot, part1, part2)"
        )
        .filter("part1 IS NOT NULL OR part2 IS NOT NULL")
        .select(
            "index_no",
            "slot",
            total("part1", "part2", "real").alias("total_real"),
            total("part1", "part2", "integer")
            .try_cast("bigint")
            .alias("total_integer"),
            total("part1", "part2", "per_value").alias("total_per_value"),
        )
    )


def complete_cases(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Return the totals of marks rows with a total in all three slots, regardless of the roster."""
    totals_df = with_totals(deduplicate_marks(Exam.open(spark, source).table("marks")))
    return totals_df.select("index_no", *TOTAL_COLUMNS).dropna(
        subset=list(TOTAL_COLUMNS)
    )


def rank_shift_by_truncation(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Compute each ranked candidate's change in rank if totals were truncated to integers.

    A positive ``shift`` means the rank improves.
    """
    baseline_scoring = Scoring.of(Exam.open(spark, source))
    baseline_df, truncated_df = run_concurrently(
        spark,
        lambda: baseline_scoring.ranked("island_rank"),
        lambda: replace(baseline_scoring, division="integer").ranked("island_rank"),
    )
    truncated_ranks_df = truncated_df.selectExpr(
        "index_no", "zscore AS truncated_zscore", "island_rank AS truncated_rank"
    )
    return (
        baseline_df.select("index_no", "island_rank")
        .join(truncated_ranks_df, "index_no", "left")
        .selectExpr("*", "island_rank - truncated_rank AS shift")
    )


def strict_subject_scores(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Compute subject z-scores using only candidates with marks for both papers."""
    complete_df = materialize(
        exam_subject_marks(Exam.open(spark, source))
        .filter("part1 IS NOT NULL AND part2 IS NOT NULL")
        .select("index_no", "subject", "total")
    )
    return with_subject_zscore(complete_df, compute_norms(complete_df))


def zscore_within_school(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Standardise and rank each subject total within the candidate's school.

    School names are normalised for case and whitespace, but different spellings remain distinct.
    Candidates without a school are excluded.
    """
    marks_df = exam_subject_marks(
        Exam.open(spark, source), school_key("school").alias("school_key")
    )
    totals_df = materialize(
        marks_df.select("index_no", "subject", "school_key", "total")
    ).dropna()
    keys = ["subject", "school_key"]
    norms_df = materialize(subject_norms(totals_df, ["school_key"]).drop("enrolled"))
    scored_df = lookup_join(totals_df, norms_df, keys).select(
        *totals_df.columns,
        F.expr("sat AS group_size"),
        zscore("total", "mean", "sd").alias("zscore"),
    )
    return with_ranks(
        materialize(scored_df),
        {"school_rank": []},
        group=keys,
        order=["-total"],
        spread="index_no",
    )
