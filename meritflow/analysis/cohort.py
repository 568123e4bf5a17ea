"""Results aggregated by school, district, stream and grade combination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.exam import Exam, ExamSource
from meritflow.functions.constants import lookup
from meritflow.functions.marks import grades_earned, has_grade
from meritflow.functions.statistics import SKETCH_ACCURACY, deterministic_mean
from meritflow.functions.text import school_key
from meritflow.operators.ranks import with_ranks
from meritflow.operators.search import with_bucket_index
from meritflow.plans.marks import with_totals
from meritflow.plans.scoring import Scoring, exam_candidates, with_slot_grades
from meritflow.scheme import ABSENT, FAIL, GRADES
from meritflow.storage.scratch import materialize

QUANTILE_PERCENTS = (25, 50, 75, 90)

# Number of quantile buckets per stream. A candidate's approximate standing is the bucket midpoint.
STANDING_BANDS = 400


def school_league_table(
    spark: SparkSession, source: ExamSource, *, min_candidates: int = 3
) -> DataFrame:
    """Rank schools within each stream by the mean composite score of their ranked candidates.

    Schools with fewer than ``min_candidates`` in a stream are excluded from that stream.
    """
    scoring = Scoring.of(Exam.open(spark, source), "school")
    school_stats = (
        with_slot_grades(scoring.ranked("island_rank"), scoring.scheme)
        .groupBy("stream", school_key("school").alias("school_key"))
        .agg(
            F.expr("count(1) AS candidates"),
            deterministic_mean("zscore").alias("mean_zscore"),
            F.count_if(~has_grade(FAIL, ABSENT)).alias("all_passed"),
            F.expr("min(island_rank) AS best_island_rank"),
        )
        .filter(
            F.col("school_key").isNotNull() & (F.col("candidates") >= min_candidates)
        )
    )
    return with_ranks(
        materialize(school_stats),
        {"league_rank": []},
        group=["stream"],
        order=["-mean_zscore"],
        spread="school_key",
    )


def grade_profiles(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Return the candidate count and rank range for each grade combination, such as ``A,A,C``."""
    grade_order = f"array{(*GRADES, ABSENT)}"
    comparator = f"(a, b) -> int(array_position({grade_order}, a) - array_position({grade_order}, b))"
    return (
        Scoring.of(Exam.open(spark, source))
        .results(["island_rank"])
        .withColumn("grades", grades_earned())
        .groupBy(
            "stream",
            F.expr(f"array_join(array_sort(grades, {comparator}), ',') AS profile"),
        )
        .agg(
            F.expr("count(1) AS candidates"),
            F.expr("min(island_rank) AS best_rank"),
            F.expr("max(island_rank) AS worst_rank"),
        )
    )


def pass_rate_cube(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Compute attendance and pass rates by stream, district and medium, with all subtotals.

    ``level`` is the grouping ID, which distinguishes subtotals from nulls in the data. Bit values
    4, 2 and 1 are set when stream, district and medium, respectively, are rolled up.
    """
    exam = Exam.open(spark, source)
    dimensions = ["district_id_ranking", "medium"]
    totals = with_totals(exam_candidates(exam, *dimensions))
    counts = {
        "candidates": F.count(F.lit(1)),
        "sat_all": F.count_if(~has_grade(ABSENT)),
        "passed_all": F.count_if(~has_grade(FAIL, ABSENT)),
    }
    # The cube expands each input row eightfold, so pre-aggregate at the finest grain first.
    return (
        with_slot_grades(totals, exam.scheme)
        .groupBy("stream", *dimensions)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .cube("stream", *dimensions)
        .agg(
            F.expr("int(grouping_id()) AS level"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .selectExpr(
            "level", "* EXCEPT (level)", "try_divide(passed_all, sat_all) AS pass_rate"
        )
    )


def district_zscore_quantiles(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Compute exact quartiles and the 90th percentile of composite scores per stream and district.

    Uses the nearest-rank method, so each quantile is an observed score: the lowest one whose
    district rank is at most the quantile's position in descending order.
    """
    scoring = Scoring.of(Exam.open(spark, source), "district_id_ranking")
    quantile_exprs = (
        f"min(zscore) FILTER (WHERE district_rank <= size + 1 - (size * {percent} + 99) div 100)"
        f" AS p{percent}"
        for percent in QUANTILE_PERCENTS
    )
    return (
        scoring.ranked("district_rank", sizes={"district_rank": "size"})
        .groupBy("stream", "district_id_ranking")
        .agg(F.expr("count(1) AS candidates"), *map(F.expr, quantile_exprs))
    )


def approx_national_standing(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Estimate each candidate's top-percent rank in their stream, to within 0.5 percentage points.

    Candidates are bucketed using per-stream boundaries from a quantile sketch, which avoids sorting
    the cohort.
    """
    candidates = Scoring.of(Exam.open(spark, source)).rankable.selectExpr(
        "index_no", "stream", "zscore", "struct(stream, -zscore AS negated) AS standing"
    )
    fractions = ", ".join(
        f"{bucket / STANDING_BANDS}D" for bucket in range(1, STANDING_BANDS)
    )
    quantiles = candidates.groupBy("stream").agg(
        F.expr(
            f"percentile_approx(-zscore, array({fractions}), {SKETCH_ACCURACY}) AS limits"
        )
    )
    boundaries = [
        {"stream": stream, "negated": boundary}
        for stream, stream_boundaries in sorted(quantiles.collect())
        for boundary in stream_boundaries
    ]
    streams = sorted({boundary["stream"] for boundary in boundaries})
    stream_offsets = {
        stream: i * (STANDING_BANDS - 1) for i, stream in enumerate(streams)
    }
    bucket = F.col("limits_passed") - lookup("stream", stream_offsets, "int")
    return with_bucket_index(
        candidates, "standing", boundaries, "limits_passed"
    ).select(
        "index_no",
        "stream",
        "zscore",
        ((bucket + 0.5) * 100 / STANDING_BANDS).alias("top_percent"),
    )
