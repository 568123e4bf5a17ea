"""Quota-based grading, using fixed shares of the cohort instead of mark cut-offs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.exam import Exam, ExamSource
from meritflow.functions.marks import grade_by_share
from meritflow.functions.statistics import tile
from meritflow.operators.ranks import with_ranks, with_running_count
from meritflow.plans.scoring import (
    exam_subject_marks,
    subject_shares,
    with_subject_grade,
)
from meritflow.plans.summaries import count_by_subject_total
from meritflow.scheme import PASS_GRADES, Scheme
from meritflow.storage.scratch import materialize

PERCENTILES = 100


def grade_by_quota(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Grade each subject by quota: bucket its totals into 100 tiles and assign grades by tile.

    Tile 1 holds the highest totals. Ties are broken by index number, so equal totals may fall on
    either side of a boundary. Candidates without a total get a null tile and the grade AB.
    """
    exam = Exam.open(spark, source)
    totals = materialize(
        exam_subject_marks(exam).select("index_no", "subject", "total")
    )
    ranked = with_ranks(
        totals.filter("total IS NOT NULL"),
        {"place": []},
        group=["subject"],
        order=["-total", "index_no"],
        spread="index_no",
        sizes={"place": "sat"},
    )
    tiled = ranked.select(
        *totals.columns, tile("place", "sat", PERCENTILES).alias("tile")
    )
    all_candidates = tiled.unionByName(
        totals.filter("total IS NULL"), allowMissingColumns=True
    )
    return _with_quota_grade(all_candidates, exam.scheme, "result")


def cutoffs_from_quotas(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Compute the exact cut-off for each pass grade's quota and count the candidates who reach it.

    All candidates tied at a cut-off are counted, so ``reached`` can exceed the quota.
    """
    exam = Exam.open(spark, source)
    histogram = _cumulative_counts_desc(
        materialize(count_by_subject_total(exam_subject_marks(exam)))
    )
    stack_args = ", ".join(f"'{grade}', _shares.{grade}" for grade in PASS_GRADES)
    return (
        histogram.withColumn("_shares", subject_shares(exam.scheme))
        .selectExpr("*", f"stack({len(PASS_GRADES)}, {stack_args}) AS (grade, share)")
        .selectExpr(
            "*", "ceil(overall * CAST(share AS decimal(12, 9)) * 0.01) AS last_place"
        )
        .filter("running - candidates < last_place AND last_place <= running")
        .selectExpr(
            "subject",
            "grade",
            "share",
            "overall AS sat",
            "total AS cutoff",
            "running AS reached",
        )
    )


def cutoff_versus_quota(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Cross-tabulate cut-off grades against quota grades to show the impact of switching methods.

    Only the number of candidates per total and tile matters, not their identities, so the job
    works on a histogram of totals and avoids sorting the cohort.
    """
    exam = Exam.open(spark, source)
    histogram = materialize(count_by_subject_total(exam_subject_marks(exam)))
    absent = histogram.filter("total IS NULL")
    tiled = _split_across_tiles(_cumulative_counts_desc(histogram)).unionByName(
        absent, allowMissingColumns=True
    )
    graded = _with_quota_grade(
        with_subject_grade(tiled, exam.scheme), exam.scheme, "quota_result"
    )
    return graded.groupBy(
        "subject", F.expr("result AS cutoff_result"), "quota_result"
    ).agg(
        F.expr("sum(candidates) AS candidates"),
        F.expr("min(total) AS min_total"),
        F.expr("max(total) AS max_total"),
    )


def _cumulative_counts_desc(histogram: DataFrame) -> DataFrame:
    """Count candidates at or above each non-null total (``running``) and per subject (``overall``)."""
    present = histogram.filter("total IS NOT NULL")
    return with_running_count(
        present, "candidates", group=["subject"], order=["-total"]
    )


def _split_across_tiles(histogram: DataFrame) -> DataFrame:
    """Split each total's candidate count across the tiles that its rank positions span."""

    def build_tile_end_expr(tile_expr: str) -> str:
        return f"({tile_expr}) * (overall div {PERCENTILES}) + least({tile_expr}, overall % {PERCENTILES})"

    first_tile = tile("(running - candidates + 1)", "overall", PERCENTILES)
    last_tile = tile("running", "overall", PERCENTILES)
    return histogram.withColumn(
        "tile", F.explode(F.sequence(first_tile, last_tile))
    ).selectExpr(
        "subject",
        "total",
        "tile",
        f"""least(running, {build_tile_end_expr("tile")})
            - greatest(running - candidates, {build_tile_end_expr("tile - 1")}) AS candidates""",
    )


def _with_quota_grade(tiled: DataFrame, scheme: Scheme, output_col: str) -> DataFrame:
    return (
        tiled.withColumn("_shares", subject_shares(scheme))
        .withColumn(output_col, grade_by_share("tile", "_shares"))
        .drop("_shares")
    )
