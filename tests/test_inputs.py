"""Reading tables and rules from each source type, and rejecting invalid input."""

from dataclasses import replace

import pytest

from meritflow import (
    STANDARD_SCHEME,
    Curriculum,
    Exam,
    InputError,
    Scheme,
    Stream,
    jobs,
)
from meritflow.schemas import TABLES
from meritflow.settings import MAX_RULES
from tests.compare import assert_matches_reference
from tests.exams import tuples_to_rows, write_exam


@pytest.mark.parametrize("location", ["", None, "catalog:"])
def test_missing_location_is_rejected(spark, location):
    with pytest.raises(InputError, match="no input location"):
        jobs.scan_tables(spark, location)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    for source in (tmp_path, "catalog:default", {}):
        with pytest.raises(InputError, match="no table 'marks'"):
            Exam(spark, source).table("marks")


def test_missing_column_and_type_mismatch_errors_include_column_name(
    spark, golden_exam
):
    marks_df = Exam(spark, golden_exam).table("marks")
    with pytest.raises(InputError, match="lacks the columns.*subject2_part1"):
        Exam(spark, {"marks": marks_df.drop("subject2_part1")}).table("marks")
    string_marks_df = marks_df.withColumn(
        "subject1_part1", marks_df.subject1_part1.cast("string")
    )
    with pytest.raises(InputError, match="marks.subject1_part1 is string"):
        Exam(spark, {"marks": string_marks_df}).table("marks")


@pytest.mark.parametrize("kind", ["smallint", "decimal(5,1)", "float"])
def test_marks_of_any_numeric_type_are_accepted(spark, golden_exam, kind):
    marks_df = Exam(spark, golden_exam).table("marks")
    input_df = marks_df.withColumn("subject1_part1", marks_df.subject1_part1.cast(kind))
    actual_df = Exam(spark, {"marks": input_df}).table("marks")
    assert actual_df.dtypes == list(TABLES["marks"].items())
    assert actual_df.collect() == marks_df.collect()


def test_tables_can_be_read_from_catalog(spark, golden_exam):
    spark.sql("CREATE DATABASE office")
    for table in ("students", "marks", "exam_centres", "exam_districts"):
        spark.catalog.createTable(f"office.{table}", f"{golden_exam}/{table}.parquet")
    assert_matches_reference(
        jobs.scan_tables(spark, "catalog:office"), golden_exam, "scan_tables"
    )


def test_standard_scheme_matches_sample_exam_rules(spark, sample_exam):
    scheme = Exam(spark, sample_exam).scheme
    assert set(scheme.curriculum.streams) == set(STANDARD_SCHEME.curriculum.streams)
    assert scheme.subjects == STANDARD_SCHEME.subjects


def test_rules_with_unknown_subject_are_rejected(spark, tmp_path):
    rules = tuples_to_rows("stream_rules", ("ARTS", "music", None, None, True, False))
    with pytest.raises(InputError, match="unknown subject.*music"):
        jobs.final_results(spark, write_exam(tmp_path, stream_rules=rules))


@pytest.mark.parametrize(
    ("build", "complaint"),
    [
        (lambda: Stream("S", (None, None, None)), "missing a subject"),
        (lambda: Stream("S", ("bio", None, "ict"), ranked=True), "missing a subject"),
        (lambda: Stream("S", ("bio", "bio", None)), "twice"),
        (
            lambda: Stream("S", ("a", "b", "c"), has_result=False, ranked=True),
            "no result",
        ),
        (lambda: Curriculum((Stream("S", ("bio", None, None)),) * 2), "more than once"),
        (
            lambda: replace(STANDARD_SCHEME.subjects[0], cutoffs=(1, 2, 3, 4, 5)),
            "must fall",
        ),
        (
            lambda: replace(STANDARD_SCHEME.subjects[0], quotas=(50, 50, 1, 1)),
            "percentages",
        ),
        (lambda: replace(STANDARD_SCHEME.subjects[0], quotas=(1, None, 1, 1)), "lacks"),
        (
            lambda: Scheme(STANDARD_SCHEME.curriculum, STANDARD_SCHEME.subjects[1:]),
            "bio",
        ),
    ],
)
def test_inconsistent_rules_are_rejected(build, complaint):
    with pytest.raises(InputError, match=complaint):
        build()


@pytest.mark.parametrize(
    "job",
    [
        jobs.export_results_csv,
        jobs.import_sql_dump,
        jobs.linked_registrations,
        jobs.subject_difficulty,
        jobs.predict_fail_risk,
    ],
)
def test_empty_exam_returns_no_rows(spark, empty_exam, job):
    assert job(spark, empty_exam).collect() == []


def test_rule_table_exceeding_max_rules_is_rejected(spark, golden_exam):
    session = spark.newSession()
    session.conf.set(MAX_RULES.key, 7)
    with pytest.raises(InputError, match=MAX_RULES.key):
        jobs.subject_marks(session, golden_exam)
