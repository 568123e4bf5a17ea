"""Per-subject mark distributions, borderline candidates, prize winners and grade cut-offs."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.exam import Exam, ExamSource
from meritflow.functions.constants import constant_table, lookup
from meritflow.functions.marks import HIGHEST_MARK, LOWEST_MARK
from meritflow.functions.statistics import SKETCH_ACCURACY
from meritflow.operators.ranks import top_n_with_ties
from meritflow.plans.scoring import (
    exam_subject_marks,
    subject_cutoffs,
    with_subject_grade,
)
from meritflow.schemas import MEDIUMS
from meritflow.scheme import GRADES, PASS_GRADES
from meritflow.storage.scratch import materialize


def mark_distribution(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Build a histogram of each subject's totals, with cumulative counts, for setting cut-offs.

    Every integer mark from 0 to 100 has a row. Totals are rounded down and clamped to that range.
    """
    exam = Exam.open(spark, source)
    mark_bucket = f"int(least(greatest(total, {LOWEST_MARK}), {HIGHEST_MARK}))"
    totals = exam_subject_marks(exam).filter("total IS NOT NULL")
    subjects = constant_table(
        spark, [{"subject": c} for c in exam.scheme.codes], "subject string"
    )
    zero_counts = subjects.selectExpr(
        "subject", f"explode(sequence({LOWEST_MARK}, {HIGHEST_MARK}))", "0"
    )
    cumulative_count = "sum(candidates) OVER (PARTITION BY subject ORDER BY mark DESC)"
    total_count = "sum(candidates) OVER (PARTITION BY subject)"
    return (
        totals.selectExpr("subject", f"{mark_bucket} AS mark", "1 AS candidates")
        .union(zero_counts)
        .groupBy("subject", "mark")
        .agg(F.expr("sum(candidates) AS candidates"))
        .selectExpr(
            "*",
            f"{cumulative_count} AS at_or_above",
            f"try_divide(100D * {cumulative_count}, {total_count}) AS percent_at_or_above",
        )
    )


def borderline_candidates(
    spark: SparkSession, source: ExamSource, *, margin: float = 1
) -> DataFrame:
    """Return exam scripts at most ``margin`` below the next grade's cut-off, for re-marking."""
    exam = Exam.open(spark, source)
    graded = with_subject_grade(exam_subject_marks(exam, "centre_id"), exam.scheme)
    next_grade_cases = " ".join(
        f"WHEN '{lower}' THEN ('{higher}' AS next_result, cutoffs.{higher} - total AS shortfall)"
        for higher, lower in pairwise(GRADES)
    )
    return (
        graded.withColumn("cutoffs", subject_cutoffs(exam.scheme))
        .selectExpr(
            *("index_no", "subject", "centre_id", "total", "result"),
            f"inline(array(CASE result {next_grade_cases} END))",
        )
        .filter(F.col("shortfall") <= margin)
    )


def subject_prize_winners(
    spark: SparkSession, source: ExamSource, *, places: int = 3
) -> DataFrame:
    """Return the top totals per subject, district and medium across streams, including ties."""
    group_cols = ["subject", "district_id_ranking", "medium"]
    eligible = (
        exam_subject_marks(Exam.open(spark, source), "district_id_ranking", "medium")
        .filter(f"total IS NOT NULL AND medium IN {MEDIUMS}")
        .select(*group_cols, "index_no", "total")
    )
    return top_n_with_ties(
        materialize(eligible), group_cols, "total", places, "prize_rank"
    )


def approx_quota_cutoffs(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Estimate, in one pass, the cut-offs that the grade quotas would imply in each district.

    Each cut-off is an observed total in the district. Its rank error is at most 0.1% of the
    district's candidate count, plus one.
    """
    exam = Exam.open(spark, source)
    subjects = exam.scheme.subjects
    shares = sorted({share for subject in subjects for share in subject.shares})
    quantile_indices = {
        subject.code: [
            {"grade": grade, "pick": shares.index(share)}
            for grade, share in zip(PASS_GRADES, subject.shares)
        ]
        for subject in subjects
    }
    negated_quantiles = F.percentile_approx(
        -F.col("total"), [s / 100 for s in shares], SKETCH_ACCURACY
    )
    return (
        exam_subject_marks(exam, "district_id_ranking")
        .filter("total IS NOT NULL")
        .groupBy("subject", "district_id_ranking")
        .agg(F.expr("count(1) AS sat"), negated_quantiles.alias("negated"))
        .select(
            "*",
            F.inline(
                lookup(
                    "subject", quantile_indices, "array<struct<grade string, pick int>>"
                )
            ),
        )
        .selectExpr(
            "subject",
            "district_id_ranking",
            "grade",
            "sat",
            "0 - negated[pick] AS cutoff",
        )
    )
