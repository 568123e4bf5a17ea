"""Tests against hand-calculated results, mostly for boundary cases. All test data is synthetic."""

from datetime import datetime, timedelta
from hashlib import sha256
from math import sqrt

import pytest

from meritflow import jobs
from meritflow.streaming.tables import read_stream_table
from tests.compare import assert_same_rows
from tests.exams import START, golden_tables, tuples_to_rows, write_exam

NO_MARKS = (None,) * 6


@pytest.fixture
def exam_of(tmp_path):
    """Return a factory that writes exam tables from tuples, using golden data for omitted tables."""

    def write_tables(**tables: list[tuple]) -> str:
        overrides = {
            table: tuples_to_rows(table, *rows) for table, rows in tables.items()
        }
        return write_exam(tmp_path / "exam", **golden_tables() | overrides)

    return write_tables


def assert_result_rows(result_df, *expected: tuple) -> None:
    assert_same_rows(result_df.collect(), expected)


def timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def student(
    number, stream="ICT ONLY", *, district=5, centre=1, medium="tamil", school=None
):
    return (
        number,
        f"Pupil {number}",
        stream,
        district,
        "Capital",
        5,
        centre,
        medium,
        school,
    )


def make_ict_row(
    number: int, paper1_mark: float | None, paper2_mark: float | None
) -> tuple:
    return (number, None, None, None, None, paper1_mark, paper2_mark)


def make_uniform_marks_row(number: int, mark: float) -> tuple:
    return (number, *[mark] * 6)


def make_entry_row(
    entry_id, number, slot, paper, mark, *, centre=5, clerk=7, keyed=0.0, received=0
):
    return (
        entry_id,
        number,
        slot,
        paper,
        mark,
        centre,
        clerk,
        timestamp_at(keyed),
        timestamp_at(received),
    )


def test_merit_list_orders_by_stream_with_unranked_last(spark, golden_exam):
    rows = jobs.merit_list_order(spark, golden_exam).orderBy("list_no").collect()
    assert [row.list_no for row in rows] == list(range(1, 14))
    assert [row.index_no for row in rows] == [10, 7, 8, 11, 12, 9, 13, 1, 2, 3, 4, 5, 6]
    assert [row.stream_no for row in rows] == [1, 1, 2, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6]
    assert "".join(row.rank_text for row in rows) == "-12--1-1134--"


def test_quota_cutoffs_round_position_up_and_include_ties(spark, golden_exam):
    assert_result_rows(
        jobs.cutoffs_from_quotas(spark, golden_exam).filter("subject = 'maths'"),
        ("maths", "A", 5.5, 6, 70, 3),
        ("maths", "B", 15.5, 6, 70, 3),
        ("maths", "C", 37.5, 6, 70, 3),
        ("maths", "S", 69.5, 6, 30, 6),
    )


def test_tied_totals_share_cutoff_grade_but_may_differ_in_quota_grade(
    spark, golden_exam
):
    assert_result_rows(
        jobs.cutoff_versus_quota(spark, golden_exam).filter("subject = 'maths'"),
        ("maths", "A", "A", 3, 70, 70),
        ("maths", "W", "A", 2, 30, 30),
        ("maths", "W", "B", 1, 30, 30),
        ("maths", "AB", "AB", 1, None, None),
    )


def test_strict_scores_exclude_single_paper_candidates_from_statistics(
    spark, golden_exam
):
    assert_result_rows(
        jobs.strict_subject_scores(spark, golden_exam).filter("subject = 'maths'"),
        *((number, "maths", 70, 16 / sqrt(384)) for number in (1, 2, 5)),
        *((number, "maths", 30, -24 / sqrt(384)) for number in (3, 9)),
    )


def test_complete_cases_require_one_paper_per_slot_but_not_a_student_record(
    spark, exam_of
):
    sparse_row = (99, 0, None, None, -1, 3, 4)
    empty_slot_row = (1, 5, 5, None, None, 5, 5)
    exam = exam_of(
        marks=[
            sparse_row,
            sparse_row,
            empty_slot_row,
            make_uniform_marks_row(2, 50),
            make_uniform_marks_row(2, 51),
        ]
    )
    assert_result_rows(jobs.complete_cases(spark, exam), (99, 0, -0.5, 3.5))


def test_school_grouping_normalises_case_and_whitespace_but_not_spelling(
    spark, exam_of
):
    schools = [" Hill\tSCHOOL ", "hill school", "Hil School", " ", "Hill School"]
    exam = exam_of(
        students=[
            student(number, school=school) for number, school in enumerate(schools)
        ],
        marks=[
            make_ict_row(0, 40, 40),
            make_ict_row(1, 50, 70),
            make_ict_row(2, 100, None),
            make_ict_row(3, 10, 10),
        ],
    )
    assert_result_rows(
        jobs.zscore_within_school(spark, exam),
        (0, "ict", "hill school", 40, 2, -1, 2),
        (1, "ict", "hill school", 60, 2, 1, 1),
        (2, "ict", "hil school", 50, 1, None, 1),
    )


def test_result_export_omits_unused_slots(spark, golden_exam):
    maths_subjects = ["Combined Mathematics", "Physics", "Chemistry"]
    assert_result_rows(
        jobs.export_stage_json(spark, golden_exam).filter("index_no IN (4, 5, 10, 14)"),
        (4, "Pupil 4", "MATHS", -1, maths_subjects, ["W", "S", "S"], 4, 3),
        (5, "Pupil 5", "MATHS", None, maths_subjects, ["A", "AB", "S"], None, None),
        (
            10,
            "Pupil 10",
            "Agri (BIO)",
            0.75,
            ["Biology", "Chemistry"],
            ["B", "A"],
            None,
            None,
        ),
    )


def test_unique_key_check_counts_rows_and_distinct_versions_per_duplicate_key(
    spark, exam_of
):
    exam = exam_of(
        marks=[(1, 5, None), (1, 5, None), (1, None, 5), (2, 5)],
        exam_districts=[
            (5, "Capital"),
            (5, "Capital"),
            (None, "Abroad"),
            (None, "Abroad"),
        ],
    )
    assert_result_rows(
        jobs.check_unique_keys(spark, exam),
        ("marks", 1, 3, 2),
        ("exam_districts", 5, 2, 1),
    )


def test_students_without_marks_excludes_students_with_any_marks_row(spark, exam_of):
    exam = exam_of(
        students=[student(1), student(2), student(3, None, centre=None)],
        marks=[(1, *NO_MARKS), make_ict_row(2, 1, 1), make_ict_row(2, 2, 2)],
    )
    assert_result_rows(
        jobs.students_without_marks(spark, exam), (3, "Pupil 3", None, None)
    )


def test_entry_progress_counts_distinct_students_and_ignores_null_mark_timestamps(
    spark, exam_of
):
    null_timestamps = (None,) * 4
    exam = exam_of(
        students=[student(1), student(2), student(3, centre=None)],
        marks=[
            (
                *make_ict_row(1, 40, None),
                *null_timestamps,
                timestamp_at(5),
                timestamp_at(1),
            ),
            (*make_ict_row(1, 41, None), *null_timestamps, timestamp_at(9)),
        ],
    )
    assert_result_rows(
        jobs.centre_entry_progress(spark, exam),
        (1, "ict", 1, 2, 1, timestamp_at(5), timestamp_at(9)),
        (1, "ict", 2, 2, 0, None, None),
        (None, "ict", 1, 1, 0, None, None),
        (None, "ict", 2, 1, 0, None, None),
    )


def test_mark_history_skips_unchanged_marks_and_records_cleared_marks(spark, exam_of):
    updates = [
        (1, 50, 0),
        (2, 50, 1),
        (4, 60, 2),
        (3, None, 2),
        (3, None, 2),
        (5, 60, 3),
    ]
    entries = [
        make_entry_row(entry_id, 1, 1, 2, mark, keyed=minute)
        for entry_id, mark, minute in updates
    ]
    assert_result_rows(
        jobs.mark_history(
            spark, exam_of(mark_entries=[*entries, make_entry_row(6, 1, 4, 1, 9)])
        ),
        (1, 1, 2, 1, 50, 1, 7, timestamp_at(0), timestamp_at(2)),
        (1, 1, 2, 2, None, 3, 7, timestamp_at(2), timestamp_at(2)),
        (1, 1, 2, 3, 60, 4, 7, timestamp_at(2), None),
    )


def test_rekeying_compares_only_where_both_marks_exist(spark, exam_of):
    entries = [
        *(
            make_entry_row(1, 1, 1, 1, 80),
            make_entry_row(2, 1, 1, 2, 57.5),
            make_entry_row(2, 1, 1, 2, 57.5),
        ),
        *(
            make_entry_row(3, 1, 2, 1, None),
            make_entry_row(4, 1, 1, 3, 0),
            make_entry_row(5, 5, 2, 1, 9, clerk=None),
        ),
    ]
    assert_result_rows(
        jobs.rekeying_mismatches(spark, exam_of(mark_entries=entries)),
        (7, 3, 2, 1, 0.5, 2.5),
        (None, 1, 0, 0, None, None),
    )


def test_entry_validation_classifies_entries_by_first_failed_check(
    spark, exam_of, output
):
    entries = [
        *(
            make_entry_row(1, 1, 1, 1, 100),
            make_entry_row(1, 1, 1, 1, 100),
            make_entry_row(2, 1, 2, 2, None, centre=None),
        ),
        *(
            make_entry_row(3, 99, 1, 3, 50),
            make_entry_row(4, 99, 1, 1, -1),
            make_entry_row(5, 13, 1, 1, 101),
        ),
        *(
            make_entry_row(6, 1, 3, 1, 100.5, centre=9),
            make_entry_row(7, 1, 1, 1, 0, centre=9),
        ),
    ]
    assert_result_rows(
        jobs.streaming_entry_validation(spark, exam_of(mark_entries=entries), output),
        (1, 1, "maths", "accepted"),
        (2, 1, "physics", "accepted"),
        (3, 99, None, "bad_paper"),
        (4, 99, None, "unknown_student"),
        (5, 13, None, "not_enrolled"),
        (6, 1, "chemistry", "out_of_range"),
        (7, 1, "maths", "wrong_centre"),
    )
    for table, expected_rows in (
        ("accepted", entries[1:3]),
        ("quarantine", entries[3:]),
    ):
        stored_df = read_stream_table(spark, f"{output}/entry_validation/{table}")
        assert_result_rows(stored_df.drop("subject", "status"), *expected_rows)


def test_gap_of_exactly_fifteen_minutes_extends_session(spark, exam_of):
    minute_after_timeout = 45 + 1 / 60
    minutes = [0, 30, 15, minute_after_timeout]
    entries = [
        make_entry_row(i, 1, 9, 1, 5, keyed=minute) for i, minute in enumerate(minutes)
    ]
    exam = exam_of(
        mark_entries=[*entries, entries[0], make_entry_row(9, 1, 1, 1, 5, clerk=None)]
    )
    assert_result_rows(
        jobs.streaming_clerk_sessions(spark, exam),
        (7, timestamp_at(0), timestamp_at(30), 3),
        (7, timestamp_at(minute_after_timeout), timestamp_at(minute_after_timeout), 1),
    )


def test_candidate_completion_uses_earliest_received_mark_per_paper(spark, exam_of):
    entries = [
        *(
            make_entry_row(1, 5, 2, 1, 40, received=9),
            make_entry_row(2, 5, 2, 1, 41, received=4),
        ),
        *(
            make_entry_row(3, 5, 2, 2, 40, received=2),
            make_entry_row(4, 5, 2, 2, None, keyed=5, received=6),
        ),
        *(
            make_entry_row(5, 4, 1, 2, 40),
            make_entry_row(6, 4, 2, 1, None),
            make_entry_row(7, 1, 1, 1, 40),
        ),
    ]
    assert_result_rows(
        jobs.streaming_candidate_completion(spark, exam_of(mark_entries=entries)),
        (4, 2, 1, None),
        (5, 2, 0, timestamp_at(4)),
        (6, 6, 6, None),
        (11, 2, 2, None),
    )


def test_mark_correction_updates_other_candidates_scores(spark, exam_of):
    # Maths totals change from 40, 40, 60, 60 to 40, 40, 60, 20: mean 40, stddev sqrt(200).
    exam = exam_of(
        students=[student(number, "MATHS") for number in range(4)],
        marks=[
            make_uniform_marks_row(number, mark)
            for number, mark in enumerate([40, 40, 60, 60])
        ],
        mark_entries=[make_entry_row(1, 3, 1, 1, 20), make_entry_row(2, 3, 1, 2, 20)],
    )
    assert_result_rows(
        jobs.streaming_top_national(spark, exam, limit=3),
        ("MATHS", 2, (2 + sqrt(2)) / 3, 1),
        ("MATHS", 3, (2 - sqrt(2)) / 3, 2),
        ("MATHS", 0, -2 / 3, 3),
        ("MATHS", 1, -2 / 3, 3),
    )


def test_mark_distribution_floors_and_clamps_totals(spark, exam_of):
    marks = [
        make_ict_row(0, -1, None),
        make_ict_row(1, 49, 50),
        make_ict_row(2, 49, 49),
        make_ict_row(3, 125, 100),
    ]
    exam = exam_of(students=list(map(student, range(5))), marks=marks)
    distribution_df = jobs.mark_distribution(spark, exam)
    assert distribution_df.count() == 5 * 101
    assert_result_rows(
        distribution_df.filter(
            "subject = 'ict' AND mark IN (0, 49, 50, 100) OR subject = 'bio' AND mark = 0"
        ),
        ("ict", 0, 1, 4, 100),
        ("ict", 49, 2, 3, 75),
        ("ict", 50, 0, 1, 25),
        ("ict", 100, 1, 1, 25),
        ("bio", 0, 0, 0, None),
    )


def test_borderline_margin_is_inclusive(spark, exam_of):
    marks = [
        make_ict_row(0, 64, 64),
        make_ict_row(1, 63.5, 64),
        make_ict_row(2, 55, 55),
        make_ict_row(3, 35.5, 36),
        make_ict_row(4, -1, 0),
    ]
    exam = exam_of(students=list(map(student, range(5))), marks=marks)
    assert_result_rows(
        jobs.borderline_candidates(spark, exam),
        (0, "ict", 1, 64, "B", "A", 1),
        (3, "ict", 1, 35.75, "W", "S", 0.25),
    )


def test_prize_winners_include_ties_and_rank_null_district_separately(spark, exam_of):
    exam = exam_of(
        students=[
            *map(student, range(5)),
            student(5, district=None),
            student(6, medium="Tamil"),
        ],
        marks=[
            make_ict_row(number, mark, mark)
            for number, mark in enumerate([120, 80, 70, 70, 60, 5, 99])
        ],
    )
    assert_result_rows(
        jobs.subject_prize_winners(spark, exam),
        ("ict", 5, "tamil", 0, 120, 1),
        ("ict", 5, "tamil", 1, 80, 2),
        ("ict", 5, "tamil", 2, 70, 3),
        ("ict", 5, "tamil", 3, 70, 3),
        ("ict", None, "tamil", 5, 5, 1),
    )


def test_league_table_requires_three_ranked_candidates_per_school(spark, exam_of):
    # Marks have mean 50 and standard deviation 30.
    school_marks = [("Hill", 80), ("hill ", 80), ("HILL", 20), ("Duo", 80), ("Duo", 80)]
    school_marks += [("Vale", 20)] * 3
    exam = exam_of(
        students=[
            student(i, "BIO", school=school)
            for i, (school, _) in enumerate(school_marks)
        ],
        marks=[
            make_uniform_marks_row(i, mark) for i, (_, mark) in enumerate(school_marks)
        ],
    )
    assert_result_rows(
        jobs.school_league_table(spark, exam),
        ("BIO", "hill", 3, 1 / 3, 2, 1, 1),
        ("BIO", "vale", 3, -1, 0, 5, 2),
    )


def test_grade_profiles_sort_grades_from_a_to_absent(spark, golden_exam):
    assert_result_rows(
        jobs.grade_profiles(spark, golden_exam).filter(
            "stream IN ('MATHS', 'Agri (BIO)')"
        ),
        ("MATHS", "A,A,A", 2, 1, 1),
        ("MATHS", "A,S,W", 1, 3, 3),
        ("MATHS", "S,S,W", 1, 4, 4),
        ("MATHS", "A,S,AB", 1, None, None),
        ("MATHS", "AB,AB,AB", 1, None, None),
        ("Agri (BIO)", "A,B", 1, None, None),
    )


def test_pass_rates_exclude_candidates_absent_from_any_subject(spark, golden_exam):
    level_filter = "level IN (6, 7) OR level = 1 AND stream = 'MATHS'"
    assert_result_rows(
        jobs.pass_rate_cube(spark, golden_exam).filter(level_filter),
        (1, "MATHS", 5, None, 5, 3, 2, 2 / 3),
        (1, "MATHS", 9, None, 1, 1, 0, 0),
        (6, None, None, "English", 1, 0, 0, None),
        (6, None, None, "english", 4, 4, 2, 0.5),
        (6, None, None, "tamil", 8, 6, 4, 2 / 3),
        (7, None, None, None, 13, 10, 6, 0.6),
    )


def test_district_quantiles_round_position_up(spark, exam_of):
    # Marks have mean 50 and standard deviation 20.
    marks = [20, 30, 40, 60, 70, 80, 50]
    exam = exam_of(
        students=[student(i, "BIO", district=5 if i < 6 else None) for i in range(7)],
        marks=[make_uniform_marks_row(i, mark) for i, mark in enumerate(marks)],
    )
    assert_result_rows(
        jobs.district_zscore_quantiles(spark, exam),
        ("BIO", 5, 6, -1, -0.5, 1, 1.5),
        ("BIO", None, 1, 0, 0, 0, 0),
    )


def test_paper_correlations_use_pairwise_complete_marks(spark, exam_of):
    exam = exam_of(
        students=[student(number, "Agri (BIO)") for number in range(4)],
        marks=[(0, 10, 10, 7, 7, 50), (1, 20, 30, 8, 8, 50), (2, 30, 20), (3, 101, 90)],
    )
    assert_result_rows(
        jobs.paper_correlations(spark, exam),
        ("bio-1", "bio-2", 3, 0.5),
        ("bio-1", "chemistry-1", 2, None),
        ("bio-2", "chemistry-1", 2, None),
    )


@pytest.mark.parametrize(("others", "flagged"), [(9, False), (16, True)])
def test_centre_is_flagged_only_beyond_three_standard_errors(
    spark, exam_of, others, flagged
):
    # The difference between papers is others + 1 for one student and 0 for the rest,
    # so the mean is 1 and the variance equals `others`.
    exam = exam_of(
        students=[student(0, centre=None), *map(student, range(1, others + 1))],
        marks=[
            make_ict_row(0, 40, 41 + others),
            *(make_ict_row(i, 40, 40) for i in range(1, others + 1)),
        ],
    )
    assert_result_rows(
        jobs.centre_mark_outliers(spark, exam),
        ("ict", None, 1, others + 1, 1, sqrt(others), flagged),
        ("ict", 1, others, 0, 1, -1, False),
    )


def test_recheck_samples_one_in_fifty_scripts_rounded_up_by_lowest_hash(spark, exam_of):
    def select_by_lowest_hash(numbers: range, sample_size: int) -> list[int]:
        return sorted(numbers, key=lambda n: sha256(b"audit:%d:ict:1" % n).hexdigest())[
            :sample_size
        ]

    exam = exam_of(
        students=[
            student(number, centre=1 if number < 50 else None) for number in range(101)
        ],
        marks=[make_ict_row(number, number, None) for number in range(101)],
    )
    assert_result_rows(
        jobs.recheck_sample(spark, exam),
        *(
            ("ict", 1, 1, number, number, 50)
            for number in select_by_lowest_hash(range(50), 1)
        ),
        *(
            ("ict", 1, None, number, number, 51)
            for number in select_by_lowest_hash(range(50, 101), 2)
        ),
    )
