"""Equipercentile equating of scores across exam sittings of differing difficulty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.concurrency import run_concurrently
from meritflow.dumps.sittings import load_dump_candidates
from meritflow.exam import Exam, ExamSource
from meritflow.operators.fill import forward_fill
from meritflow.operators.joins import lookup_join
from meritflow.operators.ranks import with_running_count
from meritflow.plans.marks import explode_subjects, with_totals
from meritflow.plans.scoring import exam_subject_marks, with_subject_grade
from meritflow.storage.scratch import materialize

_SCALE_KEY = ("dump_file", "subject", "total")


def equate_sittings(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Convert the subject totals of each sitting in the dumps to the current exam's scale.

    ``percentile`` is a total's mid-rank percentile within its own sitting, counting all lower
    totals and half of the ties. ``equated_total`` is the current exam's total at that percentile,
    and ``equated_result`` is its grade; both are null for subjects nobody took in the current exam.
    The conversion is computed from histograms of totals, which avoids sorting candidates.
    """
    exam = Exam.open(spark, source)

    def load_historical_totals() -> DataFrame:
        marks = explode_subjects(
            with_totals(load_dump_candidates(exam)), exam.curriculum
        )
        return materialize(
            marks.select("index_no", *_SCALE_KEY).filter("total IS NOT NULL")
        )

    historical_totals, current_counts = run_concurrently(
        spark,
        load_historical_totals,
        lambda: _cumulative_counts(exam_subject_marks(exam), ["subject"]),
    )
    conversion_table = _build_conversion_table(
        _cumulative_counts(historical_totals, ["dump_file", "subject"]),
        current_counts,
        exam,
    )
    return lookup_join(
        historical_totals, materialize(conversion_table), _SCALE_KEY
    ).select(
        "dump_file",
        "index_no",
        "subject",
        "total",
        "percentile",
        "equated_total",
        "equated_result",
    )


def _cumulative_counts(marks: DataFrame, group_cols: list[str]) -> DataFrame:
    histogram = materialize(
        marks.filter("total IS NOT NULL").groupBy(*group_cols, "total").count()
    )
    return materialize(
        with_running_count(histogram, "count", group=group_cols, order=["total"])
    )


def _build_conversion_table(
    historical_counts: DataFrame, current_counts: DataFrame, exam: Exam
) -> DataFrame:
    """Map each historical total to its percentile and the equivalent current total and grade."""
    subject_sizes = current_counts.groupBy("subject").agg(
        F.expr("max(overall) AS sat_now")
    )
    # Double the mid-rank and use decimal arithmetic so that the ceiling division is exact.
    doubled_midrank = "(2 * running - count)"
    target_rank = f"(CAST(sat_now AS decimal(18, 0)) * {doubled_midrank} + 2 * overall - 1) div (2 * overall)"
    targets = lookup_join(
        historical_counts, subject_sizes, ["subject"], "left"
    ).selectExpr(
        *_SCALE_KEY,
        f"50D * {doubled_midrank} / overall AS percentile",
        f"coalesce({target_rank}, 1) AS place",
    )
    # As-of join: key each current total by the first rank it occupies, then forward-fill.
    reference = with_subject_grade(current_counts, exam.scheme).selectExpr(
        "subject",
        "running - count + 1 AS place",
        "total AS equated_total",
        "result AS equated_result",
    )
    combined = targets.unionByName(reference, allowMissingColumns=True)
    filled = forward_fill(
        combined, ["subject"], "place", ["equated_total", "equated_result"]
    )
    return filled.filter("total IS NOT NULL")
