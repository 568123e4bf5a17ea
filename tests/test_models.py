"""Check the ML models for held-out prediction quality and target leakage."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from meritflow import Exam, jobs
from meritflow.storage.versions import read_current_table
from tests.compare import get_reference_rows
from tests.exams import tuples_to_rows, write_exam


def read_model_log(output: str, label: str) -> dict:
    (log_path,) = Path(output, "logs").glob(f"{label}-*.json")
    return json.loads(log_path.read_text())


def is_valid(mark) -> bool:
    return mark is not None and 0 <= mark <= 100


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    negatives = np.sort(scores[~labels])
    negatives_below = (
        sum(
            np.searchsorted(negatives, scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negatives)


def test_missing_paper_estimates_outperform_linear_baseline(spark, sample_exam, output):
    other_paper_marks = {
        (row["index_no"], row["subject"], paper): row[f"part{3 - paper}"]
        for row in get_reference_rows(sample_exam, "subject_marks")
        for paper in (1, 2)
        if is_valid(row[f"part{3 - paper}"])
    }
    predictions = jobs.estimate_missing_paper(spark, sample_exam, output).collect()
    assert sorted(row[:3] for row in predictions) == sorted(other_paper_marks)
    assert all(is_valid(row.estimate) for row in predictions)

    labelled_rows = [row for row in predictions if row.actual is not None]
    errors = np.array([row.estimate - row.actual for row in labelled_rows])
    baseline_errors = []
    for paper in {row[1:3] for row in labelled_rows}:
        paper_rows = (row for row in labelled_rows if row[1:3] == paper)
        x, y = np.array(
            [(other_paper_marks[row[:3]], row.actual) for row in paper_rows]
        ).T
        baseline_errors.extend(np.polyval(np.polyfit(x, y, 1), x) - y)
    rmse = np.sqrt(np.mean(errors**2))
    assert abs(errors.mean()) < 0.2
    assert rmse < np.sqrt(np.mean(np.square(baseline_errors)))
    assert read_model_log(output, "missing-paper")["held_out_error"]["all"][
        "rmse"
    ] == pytest.approx(rmse)


def test_mark_estimate_and_fail_risk_have_no_target_leakage(spark, awkward_exam):
    exam = Exam(spark, awkward_exam)
    is_student = F.col("index_no") == 2**33 + 3
    zeroed_mark = F.when(is_student, 0.0).otherwise(F.col("subject1_part2"))
    modified_exam = exam.with_table(
        "marks", exam.table("marks").withColumn("subject1_part2", zeroed_mark)
    )
    is_second_paper = is_student & F.expr("subject IN ('maths', 'bio') AND paper = 2")
    before, after = (
        jobs.estimate_missing_paper(spark, source).filter(is_second_paper).first()
        for source in (exam, modified_exam)
    )
    assert (before.actual, after.actual) == (70, 0)
    assert after.estimate == pytest.approx(before.estimate, abs=1e-9)

    failing_mark = F.when(is_student, -40.0).otherwise(F.col("subject1_part2"))
    modified_exam = exam.with_table(
        "marks", exam.table("marks").withColumn("subject1_part2", failing_mark)
    )
    before, after = (
        jobs.predict_fail_risk(spark, source).filter(is_student).first()
        for source in (exam, modified_exam)
    )
    assert (before.failed, after.failed) == (False, True)
    assert after.risk == pytest.approx(before.risk, abs=1e-6)


def test_fail_risk_is_calibrated_and_outperforms_mark_sum_baseline(
    spark, sample_exam, output
):
    first_paper_marks = {
        row["index_no"]: [row[f"subject{slot}_part1"] for slot in (1, 2, 3)]
        for row in get_reference_rows(sample_exam, "final_marks")
    }
    labels = {
        row["index_no"]: "W" in row["grades"]
        for row in get_reference_rows(sample_exam, "student_results")
        if row["island_rank"] and all(map(is_valid, first_paper_marks[row["index_no"]]))
    }
    predictions = jobs.predict_fail_risk(spark, sample_exam, output).collect()
    assert sorted((row.index_no, row.failed) for row in predictions) == sorted(
        labels.items()
    )

    failed = np.array([row.failed for row in predictions])
    risk = np.array([row.risk for row in predictions])
    baseline_scores = np.array(
        [-sum(first_paper_marks[row.index_no]) for row in predictions]
    )
    auc = area_under_roc(risk, failed)
    assert risk.mean() == pytest.approx(failed.mean(), abs=0.01)
    assert auc > area_under_roc(baseline_scores, failed)
    logged_metrics = read_model_log(output, "fail-risk")["held_out"]
    assert logged_metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)


@pytest.mark.parametrize("exam", ["sample_exam", "awkward_exam"])
def test_clusters_converge_with_lower_inertia_than_rank_quartiles(
    spark, request, exam, output
):
    assignments = jobs.candidate_profile_clusters(
        spark, request.getfixturevalue(exam), output
    ).collect()
    profiles_df = read_current_table(spark, f"{output}/profile_clusters")
    saved_profiles = {row[:2]: row[2:] for row in profiles_df.collect()}
    for stream in ("MATHS", "BIO"):
        points = np.array([row[2:5] for row in assignments if row.stream == stream])
        labels = np.array([row.cluster for row in assignments if row.stream == stream])
        assert set(labels) == {0, 1, 2, 3}
        centroids = np.array(
            [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        quartiles = np.array_split(points[np.argsort(points.sum(axis=1))], 4)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.98
        quartile_inertia = sum(
            len(quartile) * quartile.var(axis=0).sum() for quartile in quartiles
        )
        assert np.choose(labels, distances.T).sum() < quartile_inertia
        assert saved_profiles[stream, 0] == pytest.approx(
            ((labels == 0).sum(), *centroids[0])
        )


def test_tie_spanning_quartiles_still_yields_four_clusters(spark, tmp_path):
    marks = [(i, *[50 if i > 3 else 10 * i] * 6) for i in range(40)]
    students = [(i, "", "MATHS") for i in range(40)]
    exam = write_exam(
        tmp_path,
        students=tuples_to_rows("students", *students),
        marks=tuples_to_rows("marks", *marks),
    )
    clusters_df = jobs.candidate_profile_clusters(spark, exam)
    assert clusters_df.select("cluster").distinct().count() == 4
    assert clusters_df.filter("index_no > 3").select("cluster").distinct().count() == 1
