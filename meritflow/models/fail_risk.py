"""Predict failure risk from first-paper marks, before second papers are marked."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.concurrency import run_concurrently
from meritflow.exam import Exam, ExamSource
from meritflow.functions.constants import constant, lookup
from meritflow.functions.marks import has_grade, in_range
from meritflow.models.folds import student_fold
from meritflow.plans.scoring import Scoring, with_slot_grades
from meritflow.schemas import SLOTS, mark_column
from meritflow.scheme import FAIL, PASS_GRADES
from meritflow.sinks.documents import write_log
from meritflow.storage.scratch import materialize, resolve_output_folder

NUM_FOLDS = 3

# Just enough regularisation to keep the weights finite when a small cohort is perfectly separable.
_REGULARISATION = 1e-4


def predict_fail_risk(
    spark: SparkSession, source: ExamSource, output: str | None = None
) -> DataFrame:
    """Predict each ranked candidate's probability of failing a subject from three first papers.

    Fits a logistic regression on each first paper's margin over the subject's pass mark, with the
    weakest mattering most. Each student is scored by a model trained on the other folds.
    Out-of-fold metrics are written to ``<output>/logs``.
    """
    scoring = Scoring.of(Exam.open(spark, source))
    examples = materialize(_build_examples(scoring))
    counts = examples.groupBy("fold", "failed").count().collect()
    models = run_concurrently(
        spark,
        *(partial(_fit_fold, examples, counts, fold) for fold in range(NUM_FOLDS)),
    )
    models_by_fold = constant(
        models, "array<struct<intercept double, weights array<double>>>"
    )
    log_odds = """aggregate(zip_with(features, model.weights, (x, w) -> x * coalesce(w, 0)),
                            model.intercept, (so_far, term) -> so_far + term)"""
    scored_df = examples.withColumn("model", models_by_fold[F.col("fold")]).selectExpr(
        "index_no", "stream", "failed", f"1 / (1 + exp(-{log_odds})) AS risk"
    )
    write_log(
        spark,
        resolve_output_folder(spark, output),
        "fail-risk",
        {"held_out": _compute_metrics(scored_df)},
    )
    return scored_df


def _build_examples(scoring: Scoring) -> DataFrame:
    scheme = scoring.scheme
    first_paper_cols = [mark_column(slot, 1) for slot in SLOTS]
    subject_cutoffs = {s.code: s.cutoffs[len(PASS_GRADES) - 1] for s in scheme.subjects}
    stream_cutoffs = {
        s.name: list(map(subject_cutoffs.get, s.slots))
        for s in scheme.curriculum.streams
    }
    pass_marks = lookup("stream", stream_cutoffs, "array<double>")
    margins = [
        F.col(mark_col) - pass_marks[i] for i, mark_col in enumerate(first_paper_cols)
    ]
    stream_dummies = [
        (F.col("stream") == name).cast("double")
        for name in scheme.curriculum.ranked[1:]
    ]
    candidates = with_slot_grades(scoring.rankable, scheme)
    for mark_col in first_paper_cols:
        candidates = candidates.filter(in_range(mark_col))
    return candidates.select(
        "index_no",
        "stream",
        has_grade(FAIL).alias("failed"),
        student_fold(NUM_FOLDS).alias("fold"),
        F.array(
            *margins, F.least(*margins), F.greatest(*margins), *stream_dummies
        ).alias("features"),
    )


def _fit_fold(examples: DataFrame, counts: list, held_out: int) -> dict:
    """Fit on all folds but ``held_out``, falling back to smoothed log-odds if a class is absent."""
    n_failed, n_passed = (
        sum(
            count
            for fold, label, count in counts
            if fold != held_out and label == outcome
        )
        for outcome in (True, False)
    )
    if not n_failed or not n_passed:
        return {"intercept": math.log((n_failed + 1) / (n_passed + 1)), "weights": []}
    train_df = examples.filter(F.col("fold") != held_out).select(
        F.expr("double(failed) AS label"),
        array_to_vector(F.col("features")).alias("features"),
    )
    model = LogisticRegression(regParam=_REGULARISATION, tol=1e-5).fit(train_df)
    return {
        "intercept": model.intercept,
        "weights": model.coefficients.toArray().tolist(),
    }


def _compute_metrics(scored_df: DataFrame) -> dict:
    labelled_df = scored_df.selectExpr("risk", "double(failed) AS label")
    metrics = labelled_df.selectExpr(
        "count(1) AS candidates",
        "avg(label) AS share_failed",
        "avg(risk) AS mean_risk",
        "avg(pow(risk - label, 2)) AS brier_score",
    ).first()
    if metrics.share_failed in (None, 0, 1):
        return metrics.asDict()
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled_df)
    return {**metrics.asDict(), "area_under_roc": auc}
