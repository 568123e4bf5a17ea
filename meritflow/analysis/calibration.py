"""Subject statistics adjusted for data entry errors and subject selection bias."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.errors import InputError
from meritflow.exam import Exam, ExamSource
from meritflow.functions.constants import constant_table, lookup
from meritflow.functions.statistics import weighted_stddev, weighted_mean
from meritflow.plans.marks import slot_subjects, with_totals
from meritflow.plans.scoring import exam_candidates, exam_subject_marks
from meritflow.plans.summaries import count_by_subject_total
from meritflow.schemas import TOTAL_COLUMNS
from meritflow.storage.scratch import materialize, scratch_scope


def clipped_subject_stats(
    spark: SparkSession, source: ExamSource, *, width: float = 2.5
) -> DataFrame:
    """Compute each subject's sigma-clipped mean and standard deviation.

    To exclude data entry errors, totals more than ``width`` standard deviations from the mean are
    removed iteratively until no outliers remain. ``rounds`` counts the iterations that removed a
    total. The cohort is scanned once; iterations run on the histogram of totals.
    """
    if width <= 1:
        raise InputError("a width of 1 or less could remove every total")
    with scratch_scope(spark):
        histogram = materialize(
            count_by_subject_total(exam_subject_marks(Exam.open(spark, source)))
        ).dropna()
        initial = _compute_moments(histogram.selectExpr("*", "0D AS pivot"))
        stats = {subject: {**row, "rounds": 0} for subject, row in initial.items()}
        bounds = {
            subject: (row["least"], row["most"]) for subject, row in initial.items()
        }
        while new_bounds := _tighten_outlier_bounds(bounds, stats, width):
            bounds |= {
                subject: (low, high) for subject, (low, high, _) in new_bounds.items()
            }
            inliers = (
                histogram.withColumn(
                    "limits", lookup("subject", new_bounds, "array<double>")
                )
                .filter("total >= limits[0] AND total <= limits[1]")
                .selectExpr("*", "limits[2] AS pivot")
            )
            for subject, row in _compute_moments(inliers).items():
                stats[subject] = {**row, "rounds": stats[subject]["rounds"] + 1}
    rows = [
        {**row, "removed": initial[code]["kept"] - row["kept"]}
        for code, row in stats.items()
    ]
    schema = "subject string, rounds int, kept bigint, removed bigint, mean double, sd double"
    return constant_table(spark, rows, schema)


def subject_difficulty(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Estimate each subject's marking leniency, controlling for candidate ability.

    Fits total = student ability + subject leniency by least squares. The ability terms can be
    eliminated exactly, leaving one linear equation per subject, built from sums over each
    combination of subjects taken. A single aggregation therefore gives the converged solution.
    Within each set of subjects connected by shared students, the candidate-weighted mean leniency
    is 0.
    """
    exam = Exam.open(spark, source)
    subjects_sql = ", ".join(
        f"nvl2({total}, taken[{i}], NULL)" for i, total in enumerate(TOTAL_COLUMNS)
    )
    combinations = (
        with_totals(exam_candidates(exam))
        .withColumn("taken", slot_subjects(exam.curriculum))
        .groupBy(F.expr(f"array({subjects_sql}) AS subjects"))
        .agg(
            F.expr("count(1) AS students"),
            F.array(*map(F.sum, TOTAL_COLUMNS)).alias("sums"),
        )
        .filter("size(array_compact(subjects)) >= 2")
        .collect()
    )
    codes = sorted(
        {code for row in combinations for code in row.subjects if code is not None}
    )
    counts, sums, centered_sums = np.zeros((3, len(codes)))
    coefficients = np.zeros((len(codes), len(codes)))
    for row in combinations:
        sums_by_code = {
            code: total
            for code, total in zip(row.subjects, row.sums)
            if code is not None
        }
        idx = [codes.index(code) for code in sums_by_code]
        totals = np.array(list(sums_by_code.values()))
        counts[idx] += row.students
        sums[idx] += totals
        centered_sums[idx] += totals - totals.mean()
        coefficients[np.ix_(idx, idx)] += row.students * (
            np.eye(len(idx)) - 1 / len(idx)
        )
    # The equations only determine differences between connected subjects; constraining the
    # weighted sums to zero makes the solution unique.
    leniencies = np.linalg.solve(
        coefficients + _transitive_closure(coefficients != 0) * counts, centered_sums
    )
    rows = [
        {
            "subject": code,
            "candidates": int(count),
            "mean_total": total / count,
            "leniency": leniency,
        }
        for code, count, total, leniency in zip(codes, counts, sums, leniencies)
    ]
    return constant_table(
        spark,
        rows,
        "subject string, candidates bigint, mean_total double, leniency double",
    ).selectExpr("*", "mean_total - leniency AS adjusted_mean")


def _compute_moments(histogram: DataFrame) -> dict[str, dict]:
    """Compute subject statistics, shifting by a ``pivot`` near the mean for numerical stability."""
    stats = histogram.groupBy("subject").agg(
        F.expr("sum(candidates) AS kept"),
        (F.min("pivot") + weighted_mean("(total - pivot)", "candidates")).alias("mean"),
        weighted_stddev("(total - pivot)", "candidates").alias("sd"),
        F.expr("min(total) AS least"),
        F.expr("max(total) AS most"),
    )
    return {row.subject: row.asDict() for row in stats.collect()}


def _tighten_outlier_bounds(
    bounds: dict, stats: dict[str, dict], width: float
) -> dict[str, tuple]:
    """Return the new lower bound, upper bound and pivot of each subject that still has outliers."""
    new_bounds = {}
    for subject, (low, high) in bounds.items():
        row = stats[subject]
        clip_low = row["mean"] - width * row["sd"]
        clip_high = row["mean"] + width * row["sd"]
        if row["sd"] > 0 and (row["least"] < clip_low or row["most"] > clip_high):
            new_bounds[subject] = (
                max(low, clip_low),
                min(high, clip_high),
                round(row["mean"]),
            )
    return new_bounds


def _transitive_closure(adjacency: np.ndarray) -> np.ndarray:
    """Return the transitive closure of a symmetric, reflexive adjacency matrix."""
    for _ in range(len(adjacency).bit_length()):
        adjacency = adjacency @ adjacency
    return adjacency
