"""Marking quality checks: paper correlations, outlier centres and audit sampling."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.errors import require_positive
from meritflow.exam import Exam, ExamSource
from meritflow.functions.constants import lookup
from meritflow.functions.marks import in_range
from meritflow.functions.statistics import population_stddev
from meritflow.operators.joins import lookup_join
from meritflow.operators.ranks import with_ranks
from meritflow.plans.marks import valid_papers
from meritflow.plans.scoring import exam_candidates, exam_subject_marks
from meritflow.schemas import MARK_COLUMNS, SLOT_PAPERS
from meritflow.scheme import Stream
from meritflow.storage.scratch import materialize


def paper_correlations(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Compute pairwise paper correlations over students with a valid mark in both papers.

    Each student's marks are in a single row, so generating the pairs (at most 15) needs no join.
    """
    exam = Exam.open(spark, source)
    pairs_by_stream = {
        stream.name: _paper_pairs(stream) for stream in exam.curriculum.streams
    }
    pair_type = (
        "array<struct<paper_a string, paper_b string, place_a int, place_b int>>"
    )
    correlation = F.try_divide(
        F.covar_pop("a", "b"), population_stddev("a") * population_stddev("b")
    )
    return (
        exam_candidates(exam)
        .select(F.array(*MARK_COLUMNS).alias("marks"), "stream")
        .select("marks", F.inline(lookup("stream", pairs_by_stream, pair_type)))
        .selectExpr("paper_a", "paper_b", "marks[place_a] AS a", "marks[place_b] AS b")
        .filter(in_range("a") & in_range("b"))
        .groupBy("paper_a", "paper_b")
        .agg(F.expr("count(1) AS candidates"), correlation.alias("correlation"))
    )


def centre_mark_outliers(
    spark: SparkSession, source: ExamSource, *, threshold: float = 3
) -> DataFrame:
    """Flag centres whose paper 2 marks are unusually high or low relative to paper 1.

    ``score`` is the centre's mean gap minus the subject's mean gap, in standard errors.
    """
    gaps = (
        exam_subject_marks(Exam.open(spark, source), "centre_id")
        .filter(in_range("part1") & in_range("part2"))
        .selectExpr("subject", "centre_id", "part2 - part1 AS gap")
    )
    gap_stats = materialize(
        gaps.groupingSets(
            [["subject", "centre_id"], ["subject"]], "subject", "centre_id"
        ).agg(
            F.expr("grouping(centre_id) = 1 AS is_subject"),
            F.expr("count(1) AS candidates"),
            F.expr("avg(gap) AS mean_gap"),
            population_stddev("gap").alias("sd"),
        )
    )
    # Safe to broadcast: one row per subject, so the exam rules bound its size.
    subject_stats = gap_stats.filter("is_subject").selectExpr(
        "subject", "mean_gap AS subject_gap", "sd"
    )
    return (
        gap_stats.filter("NOT is_subject")
        .drop("is_subject", "sd")
        .join(F.broadcast(subject_stats), "subject")
        .withColumn(
            "score",
            F.expr("try_divide((mean_gap - subject_gap) * sqrt(candidates), sd)"),
        )
        .withColumn("flagged", F.coalesce(F.abs("score") > threshold, F.lit(False)))
        .drop("sd")
    )


def recheck_sample(
    spark: SparkSession, source: ExamSource, *, draw: str = "audit", one_in: int = 50
) -> DataFrame:
    """Select a deterministic sample of exam scripts, stratified by centre and paper.

    Samples one in ``one_in`` scripts, and at least one per stratum. The scripts with the lowest
    SHA-256 hashes of ``<draw>:<index_no>:<subject>:<paper>`` are selected, so an auditor can
    reproduce the sample with any tool. Counts by first hash byte are used to prefilter the scripts,
    so only a few percent need sorting.
    """
    require_positive(one_in=one_in)
    group_cols = ["subject", "paper", "centre_id"]
    sample_hash = F.sha2(
        F.concat_ws(":", F.lit(draw), "index_no", "subject", "paper"), 256
    )
    sample_size = f"(scripts + {one_in - 1}) div {one_in}"
    scripts = materialize(
        valid_papers(exam_subject_marks(Exam.open(spark, source), "centre_id")).select(
            *group_cols,
            "index_no",
            "mark",
            F.substring(sample_hash, 1, 2).alias("first_byte"),
        )
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    prefix_cutoffs = (
        scripts.groupBy(*group_cols, "first_byte")
        .agg(F.expr("count(1) AS n"))
        .selectExpr(
            *group_cols,
            "first_byte",
            f"sum(n) OVER ({partition_clause}) AS scripts",
            f"sum(n) OVER ({partition_clause} ORDER BY first_byte) - n AS lower",
        )
        .filter(f"lower < {sample_size}")
        .groupBy(*group_cols, "scripts")
        .agg(F.expr("max(first_byte) AS last_byte"))
    )
    prefiltered = (
        lookup_join(scripts, materialize(prefix_cutoffs), group_cols, nulls_match=True)
        .filter("first_byte <= last_byte")
        .withColumn("ticket", sample_hash)
    )
    ranked = with_ranks(
        materialize(prefiltered),
        {"place": []},
        group=group_cols,
        order=["ticket"],
        spread="index_no",
    )
    return ranked.filter(f"place <= {sample_size}").select(
        *group_cols, "index_no", "mark", "scripts"
    )


def _paper_pairs(stream: Stream) -> list[dict]:
    """Return a stream's paper pairs in name order, with their indices in the six mark columns."""
    papers = sorted(
        (f"{stream.slots[slot - 1]}-{paper}", index)
        for index, (slot, paper) in enumerate(SLOT_PAPERS)
        if stream.slots[slot - 1] is not None
    )
    return [
        {"paper_a": paper_a, "paper_b": paper_b, "place_a": index_a, "place_b": index_b}
        for (paper_a, index_a), (paper_b, index_b) in combinations(papers, 2)
    ]
