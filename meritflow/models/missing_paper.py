"""Estimate a paper's mark from the candidate's other marks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.exam import Exam, ExamSource
from meritflow.functions.constants import constant, lookup
from meritflow.functions.marks import HIGHEST_MARK, LOWEST_MARK, in_range
from meritflow.models.folds import student_fold
from meritflow.plans.scoring import exam_candidates
from meritflow.schemas import (
    MARK_COLUMNS,
    PAPERS,
    SLOT_PAPERS,
    SLOTS,
    other_paper_column,
    mark_column,
)
from meritflow.sinks.documents import write_log
from meritflow.storage.scratch import materialize, resolve_output_folder

NUM_FOLDS = 10

# Regression features, scaled to similar magnitudes. ``other`` is the mark on the subject's other
# paper and ``elsewhere`` is the mean of the student's valid marks in other subjects.
_FEATURE_EXPRS = {
    "constant": "1D",
    "other_paper": "(other - 50) / 10",
    "other_subjects": "coalesce(elsewhere - other, 0) / 10",
    "has_other_subjects": "double(elsewhere IS NOT NULL)",
}

# Ridge prior, weighted as one observation. With no data, it predicts the other paper's mark.
_PRIOR = np.array([[50.0], [10.0], [0.0], [0.0]])


def estimate_missing_paper(
    spark: SparkSession, source: ExamSource, output: str | None = None
) -> DataFrame:
    """Estimate each mark whose paired paper is valid, for imputation and to detect entry errors.

    Fits a linear model per paper and fold. Each student is scored by a model trained on the other
    folds, so a mistyped mark cannot influence its own estimate. All models are fitted from a
    single aggregation. Out-of-fold errors are written to ``<output>/logs``.
    """
    exam = Exam.open(spark, source)
    paper_names = [
        f"{subject}-{paper}" for subject in exam.curriculum.subjects for paper in PAPERS
    ]
    examples = _build_examples(exam)
    weights_type = (
        f"array<struct<{', '.join(f'{feature} double' for feature in _FEATURE_EXPRS)}>>"
    )
    all_weights = constant(_fit_models(examples, len(paper_names)), weights_type)
    linear_expr = " + ".join(
        f"weights.{feature} * {feature}" for feature in _FEATURE_EXPRS
    )
    estimates_df = examples.withColumn(
        "weights", F.element_at(all_weights, F.expr(f"model * {NUM_FOLDS} + fold + 1"))
    ).selectExpr(
        "*",
        f"least(greatest({linear_expr}, {LOWEST_MARK}), {HIGHEST_MARK}) AS estimate",
    )
    metrics = {"held_out_error": _compute_errors(estimates_df, paper_names)}
    write_log(spark, resolve_output_folder(spark, output), "missing-paper", metrics)
    return estimates_df.select("index_no", "subject", "paper", "actual", "estimate")


def _build_examples(exam: Exam) -> DataFrame:
    """Build one row per mark to estimate, with ``model``, ``actual`` (if valid) and features."""
    subjects = exam.curriculum.subjects
    subject_indices = {
        stream.name: [
            None if code is None else subjects.index(code) for code in stream.slots
        ]
        for stream in exam.curriculum.streams
    }
    valid_marks = {
        mark: F.when(
            in_range(mark) & F.expr(f"taken[{slot - 1}] IS NOT NULL"), F.col(mark)
        )
        for mark, (slot, _) in zip(MARK_COLUMNS, SLOT_PAPERS)
    }
    candidates = materialize(
        exam_candidates(exam)
        .withColumn("taken", lookup("stream", subject_indices, "array<int>"))
        .withColumns({**valid_marks, "fold": student_fold(NUM_FOLDS)})
        .withColumns({f"outside{slot}": _mean_of_other_slots(slot) for slot in SLOTS})
    )
    stack_args = ", ".join(
        f"taken[{slot - 1}], {paper}, {mark_column(slot, paper)}, "
        f"{other_paper_column(slot, paper)}, outside{slot}"
        for slot, paper in SLOT_PAPERS
    )
    unpivot_expr = f"stack({len(SLOT_PAPERS)}, {stack_args}) AS (number, paper, actual, other, elsewhere)"
    return (
        candidates.selectExpr("index_no", "fold", unpivot_expr)
        .filter("other IS NOT NULL")
        .withColumn("subject", F.get(constant(subjects, "array<string>"), "number"))
        .selectExpr(
            "*",
            f"number * {len(PAPERS)} + paper - 1 AS model",
            *(f"{expr} AS {feature}" for feature, expr in _FEATURE_EXPRS.items()),
        )
    )


def _mean_of_other_slots(slot: int) -> Column:
    """Return the mean of the non-null marks in the other slots, or null if there are none."""
    mark_cols = [
        mark_column(other, paper) for other, paper in SLOT_PAPERS if other != slot
    ]
    sum_expr = " + ".join(f"coalesce({col}, 0)" for col in mark_cols)
    count_expr = " + ".join(f"int({col} IS NOT NULL)" for col in mark_cols)
    return F.expr(f"try_divide({sum_expr}, {count_expr})")


def _fit_models(examples: DataFrame, n_models: int) -> list[dict[str, float]]:
    """Fit out-of-fold ridge regression weights, ordered by model and then by fold."""
    sum_exprs = ", ".join(
        f"sum({a} * {b})" for a in _FEATURE_EXPRS for b in (*_FEATURE_EXPRS, "actual")
    )
    train_df = examples.filter("actual IS NOT NULL")
    fold_sums = np.zeros(
        (n_models, NUM_FOLDS, len(_FEATURE_EXPRS), len(_FEATURE_EXPRS) + 1)
    )
    for row in (
        train_df.groupBy("model", "fold")
        .agg(F.expr(f"array({sum_exprs}) AS sums"))
        .collect()
    ):
        fold_sums[row.model, row.fold].flat = row.sums
    train_sums = fold_sums.sum(axis=1, keepdims=True) - fold_sums
    weights = np.linalg.solve(
        train_sums[..., :-1] + np.eye(len(_FEATURE_EXPRS)),
        train_sums[..., -1:] + _PRIOR,
    )
    return [
        dict(zip(_FEATURE_EXPRS, row))
        for row in weights.reshape(-1, len(_FEATURE_EXPRS)).tolist()
    ]


def _compute_errors(estimates_df: DataFrame, paper_names: list[str]) -> dict[str, dict]:
    """Compute the count, mean error and RMSE of the estimates, per paper and overall."""
    error_sums_df = (
        estimates_df.filter("actual IS NOT NULL")
        .selectExpr("model", "estimate - actual AS error")
        .groupBy("model")
        .agg(F.expr("array(count(1), sum(error), sum(error * error))"))
    )
    totals = {
        paper_names[model]: sums for model, sums in sorted(error_sums_df.collect())
    }
    if totals:
        totals["all"] = np.sum(list(totals.values()), axis=0).tolist()
    return {
        paper: {
            "scripts": int(n),
            "mean_error": sum_errors / n,
            "rmse": (sum_squares / n) ** 0.5,
        }
        for paper, (n, sum_errors, sum_squares) in totals.items()
    }
