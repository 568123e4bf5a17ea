"""Validate the roster and marks to catch errors that would otherwise silently affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.exam import Exam, ExamSource
from meritflow.functions.marks import HIGHEST_MARK, LOWEST_MARK
from meritflow.operators.joins import lookup_join, salted_join
from meritflow.plans.marks import deduplicate_marks, slot_subjects
from meritflow.schemas import (
    MEDIUMS,
    SLOT_PAPERS,
    other_paper_column,
    mark_column,
    time_column,
)
from meritflow.storage.scratch import resolve_output_folder
from meritflow.storage.versions import replace_table


def validate_roster(
    spark: SparkSession, source: ExamSource, output: str | None = None
) -> DataFrame:
    """Find roster errors that would drop or misclassify a candidate in results or reports.

    Strings must match exactly, as they must downstream. Findings are written to
    ``<output>/roster_findings``, each with the student's full row.
    """
    exam = Exam.open(spark, source)
    students = exam.table("students")
    districts = (
        exam.table("exam_districts")
        .groupBy("district_id")
        .agg(F.expr("collect_set(district) AS spellings"))
    )
    centres = (
        exam.table("exam_centres")
        .join(districts, "district_id", "left")
        .selectExpr("centre_id", "spellings IS NOT NULL AS centre_has_district")
    )
    ranking_districts = districts.withColumnRenamed(
        "district_id", "district_id_ranking"
    )
    enriched = lookup_join(students, centres, ["centre_id"], "left")
    enriched = lookup_join(enriched, ranking_districts, ["district_id_ranking"], "left")
    checks = {
        "unknown_stream": "stream_is_known IS NOT TRUE",
        "unknown_medium": f"(medium IN {MEDIUMS}) IS NOT TRUE",
        "unknown_centre": "centre_has_district IS NULL",
        "centre_without_district": "NOT centre_has_district",
        "unknown_district": "spellings IS NULL",
        "district_name_mismatch": (
            "spellings IS NOT NULL AND array_contains(spellings, district_ranking) IS NOT TRUE"
        ),
    }
    stream_is_known = F.col("subject_group_id").isin(exam.curriculum.names)
    findings = _explode_findings(
        enriched.withColumn("stream_is_known", stream_is_known), checks
    )
    report_path = f"{resolve_output_folder(spark, output)}/roster_findings"
    stored = replace_table(
        findings.selectExpr("finding AS problem", *students.columns), report_path
    )
    return stored.select("index_no", "problem")


def validate_marks(
    spark: SparkSession, source: ExamSource, output: str | None = None
) -> DataFrame:
    """Find errors in the raw marks, by candidate and column.

    All rows are checked, including conflicting ones. Findings are written to
    ``<output>/marks_findings``, each with the marks rows that failed the check.
    """
    exam = Exam.open(spark, source)
    marks = exam.table("marks")
    students = exam.roster.selectExpr("index_no", "stream", "true AS registered")
    conflict_flags = deduplicate_marks(marks).select("index_no", "conflicting")
    candidates = conflict_flags.join(students, "index_no", "left")
    enriched = salted_join(marks, candidates, ["index_no"]).withColumn(
        "subjects", slot_subjects(exam.curriculum)
    )
    findings = _explode_findings(enriched, _build_mark_checks()).selectExpr(
        "split_part(finding, ':', 1) AS column_name",
        "split_part(finding, ':', 2) AS problem",
        *marks.columns,
    )
    stored = replace_table(
        findings.distinct(), f"{resolve_output_folder(spark, output)}/marks_findings"
    )
    return stored.select("index_no", "column_name", "problem").distinct()


def _build_mark_checks() -> dict[str, str]:
    """Map each ``<column>:<problem>`` to the SQL predicate that detects it."""
    checks = {
        "index_no:orphan": "registered IS NULL",
        "index_no:conflict": "conflicting",
    }
    for slot, paper in SLOT_PAPERS:
        mark = mark_column(slot, paper)
        column_checks = {
            "out_of_range": f"({mark} < {LOWEST_MARK} OR {mark} > {HIGHEST_MARK})",
            "no_entry_time": f"{time_column(slot, paper)} IS NULL",
            "lone_paper": f"{other_paper_column(slot, paper)} IS NULL",
            "unused_slot": f"subjects IS NOT NULL AND subjects[{slot - 1}] IS NULL",
        }
        for problem, predicate in column_checks.items():
            checks[f"{mark}:{problem}"] = f"{mark} IS NOT NULL AND {predicate}"
    return checks


def _explode_findings(df: DataFrame, checks: dict[str, str]) -> DataFrame:
    """Emit each row once per check predicate it matches, with the check's name as ``finding``."""
    exprs = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in checks.items()
    )
    return df.selectExpr(
        "*", f"explode(split(concat_ws(',', {exprs}), ',')) AS finding"
    ).filter("finding != ''")
