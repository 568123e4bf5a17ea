"""Tests for scores, grades and ranks, using cohorts small enough to verify by hand."""

import pytest
from pyspark.sql.types import DecimalType, FloatType, ShortType

from meritflow import STANDARD_SCHEME, jobs
from meritflow.functions.marks import get_division_mode, total
from meritflow.functions.statistics import population_stddev, tile
from meritflow.plans.scoring import with_subject_grade
from tests.compare import assert_same_rows
from tests.exams import tuples_to_rows, write_exam


def create_maths_exam(exam_dir, *marks: tuple) -> str:
    """Write an exam with one maths student (null district) per index number in ``marks``."""
    index_numbers = sorted({row[0] for row in marks})
    students = tuples_to_rows(
        "students", *((index_no, None, "MATHS") for index_no in index_numbers)
    )
    return write_exam(
        exam_dir, students=students, marks=tuples_to_rows("marks", *marks)
    )


def test_subject_statistics_pool_streams_and_ignore_orphans_and_unused_slots(
    spark, golden_exam
):
    assert sorted(jobs.subject_stats(spark, golden_exam).collect()) == [
        ("bio", 5, 5, 50, 20),
        ("chemistry", 10, 8, 50, 20),
        ("ict", 4, 4, 55, 10),
        ("maths", 7, 6, 50, 20),
        ("physics", 10, 8, 50, 20),
    ]


def test_final_results_of_the_golden_cohort(spark, golden_exam):
    results_df = jobs.final_results(spark, golden_exam)
    assert_same_rows(
        results_df.drop("subject1", "subject2", "subject3").collect(),
        [
            (1, 1.0, "A", "A", "A", 1, 1),
            (2, 1.0, "A", "A", "A", 1, 1),
            (3, -1 / 3, "W", "A", "S", 3, 1),
            (4, -1.0, "W", "S", "S", 4, 3),
            (5, None, "A", "AB", "S", None, None),
            (6, None, "AB", "AB", "AB", None, None),
            (7, 5 / 6, "B", "A", "A", 1, 1),
            (8, -4 / 3, "W", "S", "S", 2, 1),
            (9, -1 / 3, "W", "S", "A", 1, 1),
            (10, 0.75, "B", None, "A", None, None),
            (11, None, "B", None, "AB", None, None),
            (12, -0.5, "B", "S", "C", None, None),
            (13, -1.0, None, None, "C", None, None),
        ],
    )
    labels_df = results_df.filter("index_no = 10").select(
        "subject1", "subject2", "subject3"
    )
    assert labels_df.first() == ("Biology", None, "Chemistry")


def test_zero_variance_subject_yields_grades_but_no_scores_or_ranks(spark, tmp_path):
    exam = create_maths_exam(
        tmp_path, *((i, 70.1, 70.1, 10 * i, 10 * i, i, i) for i in (1, 2, 3))
    )
    results_df = jobs.final_results(spark, exam).select(
        "zscore", "subject1_result", "island_rank"
    )
    assert results_df.collect() == [(None, "A", None)] * 3


def test_negative_total_is_graded_absent_but_ranked_within_null_district(
    spark, tmp_path
):
    exam = create_maths_exam(
        tmp_path, (1, -1, -1, 30, 30, 30, 30), (2, 0, None, 70, 70, 70, 70)
    )
    results_df = jobs.final_results(spark, exam)
    actual = results_df.select(
        "index_no", "zscore", "subject1_result", "district_rank"
    ).collect()
    assert sorted(actual) == [(1, -1.0, "AB", 2), (2, 1.0, "W", 1)]


def test_rank_shift_is_null_when_truncation_removes_all_variance(spark, tmp_path):
    exam = create_maths_exam(
        tmp_path, (1, 50, 50, 30, 30, 30, 30), (2, 50, 51, 70, 70, 70, 70)
    )
    assert sorted(jobs.rank_shift_by_truncation(spark, exam).collect()) == [
        (1, 2, None, None, None),
        (2, 1, None, None, None),
    ]


@pytest.mark.parametrize(
    ("division", "expected"),
    [
        ("real", [66.5, 66.5, -0.5, 0, None]),
        ("integer", [66, 66, 0, 0, None]),
        ("per_value", [66, 66.5, 0, 0, None]),
    ],
)
def test_total_applies_division_mode(spark, division, expected):
    papers_df = spark.sql(
        "VALUES (66D, 67D), (66.5, 66.5), (-1, NULL), (NULL, 0), (NULL, NULL)"
    )
    assert [
        row[0] for row in papers_df.select(total("col1", "col2", division)).collect()
    ] == expected


def test_division_mode_is_inferred_from_mark_column_type():
    data_types = (FloatType(), ShortType(), DecimalType(5, 1))
    assert [get_division_mode(data_type) for data_type in data_types] == [
        "real",
        "integer",
        "per_value",
    ]


def test_grade_cutoffs_are_inclusive(spark):
    totals = "array(67, 66.5, 57, 56.5, 45, 44.5, 30, 29.5, 0, -0.5, 120, NULL)"
    marks_df = spark.sql(f"SELECT 'bio' AS subject, explode({totals}) AS total")
    grades = [
        row.result for row in with_subject_grade(marks_df, STANDARD_SCHEME).collect()
    ]
    assert grades == ["A", "B", "B", "C", "C", "S", "S", "W", "W", "AB", "A", "AB"]


def test_tile_from_row_number_matches_ntile(spark):
    positions_df = spark.sql(
        """SELECT size, place, ntile(100) OVER (PARTITION BY size ORDER BY place) AS expected
           FROM (SELECT explode(array(1, 5, 99, 100, 101, 250, 1000, 1099)) AS size)
           LATERAL VIEW explode(sequence(1, size)) AS place"""
    )
    assert positions_df.filter(
        ~tile("place", "size", 100).eqNullSafe(positions_df.expected)
    ).isEmpty()


def test_quota_grade_distribution_for_100_candidates(spark, tmp_path):
    exam = create_maths_exam(tmp_path, *((i, i, i) for i in range(100)))
    grade_counts_df = (
        jobs.grade_by_quota(spark, exam)
        .filter("subject = 'maths'")
        .groupBy("result")
        .count()
    )
    assert dict(grade_counts_df.collect()) == {
        "A": 5,
        "B": 10,
        "C": 22,
        "S": 32,
        "W": 31,
    }


def test_stddev_is_bitwise_identical_across_partition_counts(spark):
    stddevs = {
        spark.range(0, 50_000, 1, num_partitions)
        .selectExpr("pmod(xxhash64(id), 401) / 4 AS total")
        .agg(population_stddev("total"))
        .first()[0]
        for num_partitions in (1, 7, 31)
    }
    assert len(stddevs) == 1


def test_stddev_is_numerically_stable_with_large_mean(spark):
    totals_df = spark.sql("VALUES (1e12 - 1), (1e12 + 1) AS t(total)")
    assert totals_df.agg(population_stddev("total")).first()[0] == pytest.approx(1)
