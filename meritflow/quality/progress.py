"""Mark entry progress reports, used to follow up with exam centres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.exam import Exam, ExamSource
from meritflow.plans.marks import slot_subjects
from meritflow.schemas import SLOT_PAPERS, mark_column, time_column

# HyperLogLog sketches use 2**14 registers, for a standard error of about 0.8 percent.
SKETCH_BITS = 14


def students_without_marks(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Return students with no marks row. Empty and conflicting rows count as present."""
    exam = Exam.open(spark, source)
    marks_keys = exam.table("marks").select("index_no").distinct()
    students = exam.roster.select("index_no", "name", "stream", "centre_id")
    return students.join(marks_keys, "index_no", "anti")


def centre_entry_progress(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Report expected and entered mark counts and first and last entry times per centre and paper.

    A mark counts as entered if any of the student's marks rows has it, conflicting or not.
    """
    exam = Exam.open(spark, source)
    agg_exprs, stack_rows = [], []
    for slot, paper in SLOT_PAPERS:
        mark = mark_column(slot, paper)
        entry_time = f"if({mark} IS NULL, NULL, {time_column(slot, paper)})"
        agg_exprs += [
            f"count({mark}) > 0 AS {mark}_entered",
            f"min({entry_time}) AS {mark}_first",
            f"max({entry_time}) AS {mark}_last",
        ]
        stack_rows.append(
            f"subjects[{slot - 1}], {paper}, {mark}_entered, {mark}_first, {mark}_last"
        )
    per_candidate = exam.table("marks").groupBy("index_no").agg(*map(F.expr, agg_exprs))
    return (
        exam.roster.join(per_candidate, "index_no", "left")
        .withColumn("subjects", slot_subjects(exam.curriculum))
        .selectExpr(
            "centre_id",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (subject, paper, entered, first, last)",
        )
        .filter("subject IS NOT NULL")
        .groupBy("centre_id", "subject", "paper")
        .agg(
            F.expr("count(1) AS expected"),
            F.expr("count_if(entered) AS entered"),
            F.expr("min(first) AS first_entered_on"),
            F.expr("max(last) AS last_entered_on"),
        )
    )


def approx_candidates_entered(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Estimate daily and cumulative distinct counts of candidates with marks entered, per centre.

    Builds a fixed-size HyperLogLog sketch per day and merges the sketches for the cumulative count,
    so the feed is scanned once and no index numbers are shuffled.
    """
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY centre_id ORDER BY entry_day)"
    )
    return (
        Exam.open(spark, source)
        .table("mark_entries")
        .groupBy("centre_id", F.expr("CAST(entered_at AS date) AS entry_day"))
        .agg(F.expr(f"hll_sketch_agg(index_no, {SKETCH_BITS}) AS sketch"))
        .selectExpr(
            "centre_id",
            "entry_day",
            "hll_sketch_estimate(sketch) AS candidates_on_day",
            f"hll_sketch_estimate({cumulative_sketch}) AS candidates_to_date",
        )
    )
