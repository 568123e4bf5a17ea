"""Compare iterative and approximate statistics with exact computations in plain Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from meritflow import STANDARD_SCHEME, jobs
from meritflow.scheme import PASS_GRADES
from tests.compare import assert_same_rows, connect, get_reference_rows
from tests.exams import START, tuples_to_rows, write_exam


@pytest.fixture(params=["sample_exam", "awkward_exam"])
def exam(request) -> str:
    return request.getfixturevalue(request.param)


def group_totals_by(exam: str, key_fn) -> dict:
    grouped = defaultdict(list)
    for row in get_reference_rows(exam, "subject_marks"):
        if row["total"] is not None:
            grouped[key_fn(row)].append(row["total"])
    return grouped


@pytest.mark.parametrize("width", [2.5, 1.5])
def test_sigma_clipping_matches_iterative_outlier_removal(spark, exam, width):
    expected = []
    for subject, totals in group_totals_by(exam, lambda row: row["subject"]).items():
        inliers, iterations = np.array(totals), 0
        while (
            is_outlier := abs(inliers - inliers.mean()) > width * inliers.std()
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        n_removed = len(totals) - len(inliers)
        expected.append(
            (
                subject,
                iterations,
                len(inliers),
                n_removed,
                inliers.mean(),
                inliers.std(),
            )
        )
    assert_same_rows(
        jobs.clipped_subject_stats(spark, exam, width=width).collect(), expected
    )


def test_leniency_matches_alternating_least_squares(spark, exam):
    totals_by_student = group_totals_by(exam, lambda row: row["index_no"])
    rows = [
        r for r in get_reference_rows(exam, "subject_marks") if r["total"] is not None
    ]
    rows = [row for row in rows if len(totals_by_student[row["index_no"]]) >= 2]
    codes, subject_idx = np.unique(
        [row["subject"] for row in rows], return_inverse=True
    )
    _, student_idx = np.unique([row["index_no"] for row in rows], return_inverse=True)
    totals = np.array([row["total"] for row in rows])
    counts = np.bincount(subject_idx)
    leniency = np.zeros(len(codes))
    for _ in range(2000):
        ability = np.bincount(
            student_idx, totals - leniency[subject_idx]
        ) / np.bincount(student_idx)
        leniency = np.bincount(subject_idx, totals - ability[student_idx]) / counts
    leniency -= np.average(leniency, weights=counts)
    means = np.bincount(subject_idx, totals) / counts
    expected = list(zip(codes, counts, means, leniency, means - leniency))
    assert_same_rows(jobs.subject_difficulty(spark, exam).collect(), expected)


def test_disconnected_subject_groups_are_centred_independently(spark, tmp_path):
    students = tuples_to_rows(
        "students", (1, "", "Agri (BIO)"), (2, "", "ICT (MATHS)"), (3, "", "BIO")
    )
    marks = tuples_to_rows(
        "marks", (1, 90, 90, 1, 1, 70, 70), (2, 10, 10, 16, 16), (3, 5, 5)
    )
    exam = write_exam(tmp_path, students=students, marks=marks)
    leniency = dict(
        jobs.subject_difficulty(spark, exam).select("subject", "leniency").collect()
    )
    assert leniency == pytest.approx(
        {"bio": 10, "chemistry": -10, "maths": -3, "physics": 3}
    )


def test_approx_cutoffs_are_within_rank_tolerance(spark, exam):
    roster = connect(exam).sql("SELECT index_no, district_id_ranking FROM students")
    district_by_student = dict(roster.fetchall())
    totals = group_totals_by(
        exam, lambda row: (row["subject"], district_by_student[row["index_no"]])
    )
    share_by_grade = dict(zip(PASS_GRADES, STANDARD_SCHEME.subjects[0].shares))
    actual = jobs.approx_quota_cutoffs(spark, exam).collect()
    assert len(actual) == len(PASS_GRADES) * len(totals)
    for subject, district_id, grade, n_candidates, cutoff in actual:
        group_totals = np.array(totals[subject, district_id])
        target_rank = n_candidates * share_by_grade[grade] / 100
        tolerance = 0.001 * n_candidates + 1
        assert n_candidates == len(group_totals) and cutoff in group_totals
        assert (group_totals > cutoff).sum() + 1 <= target_rank + tolerance
        assert (group_totals >= cutoff).sum() >= target_rank - tolerance


def test_approx_percentiles_are_within_half_a_point_and_monotonic(spark, exam):
    standings_by_stream = defaultdict(list)
    for row in jobs.approx_national_standing(spark, exam).collect():
        standings_by_stream[row.stream].append((-row.zscore, row.top_percent))
    ranked = [
        row for row in get_reference_rows(exam, "stream_ranks") if row["island_rank"]
    ]
    assert sum(map(len, standings_by_stream.values())) == len(ranked)
    for standings in standings_by_stream.values():
        scores, percents = zip(*sorted(standings))
        assert list(percents) == sorted(percents) and len(set(standings)) == len(
            set(scores)
        )
        for score, percent in standings:
            low = 100 * bisect_left(scores, score) / len(scores)
            high = 100 * bisect_right(scores, score) / len(scores)
            assert max(low - 0.5, 0) <= percent <= min(high + 0.5, 100)


def test_approx_distinct_candidate_counts_are_within_five_percent(spark, tmp_path):
    candidates_by_day = {
        0: range(1),
        1: range(60_000),
        2: range(50_000, 90_000),
        9: range(30),
    }
    entries = [
        (0, index_no, 1, 1, None, centre, None, START + timedelta(days=day))
        for day, index_numbers in candidates_by_day.items()
        for index_no in index_numbers
        for centre in (None, 5)
    ]
    exam = write_exam(tmp_path, mark_entries=tuples_to_rows("mark_entries", *entries))
    actual = (
        jobs.approx_candidates_entered(spark, exam)
        .orderBy("centre_id", "entry_day")
        .collect()
    )
    _, _, daily_counts, cumulative_counts = zip(*actual)
    assert daily_counts == pytest.approx((1, 60_000, 40_000, 30) * 2, rel=0.05)
    assert cumulative_counts == pytest.approx((1, 60_000, 90_000, 90_000) * 2, rel=0.05)
