"""Cluster each stream's candidates into performance profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.exam import Exam, ExamSource
from meritflow.functions.constants import lookup
from meritflow.plans.scoring import Scoring
from meritflow.schemas import SLOTS
from meritflow.storage.scratch import materialize, resolve_output_folder
from meritflow.storage.versions import replace_table

NUM_CLUSTERS = 4

# K-means has converged once at most this fraction of each stream would be reassigned.
CONVERGENCE_THRESHOLD = 0.01

_FEATURE_COLUMNS = tuple(f"z{slot}" for slot in SLOTS)

# Squared distances this small are floating-point error from averaging identical points.
_DISTANCE_EPSILON = 1e-18

Centres = dict[str, list[list[float] | None]]


def candidate_profile_clusters(
    spark: SparkSession, source: ExamSource, output: str | None = None
) -> DataFrame:
    """Cluster each ranked stream into four profiles using k-means on its three subject z-scores.

    Clusters are initialised from the stream's rank quartiles, so no random seed is needed and the
    fit is at least as good as the quartile split. Each iteration covers all streams in one scan.
    Centroids and cluster sizes are written to ``<output>/profile_clusters``.
    """
    candidates = Scoring.of(Exam.open(spark, source)).rankable
    points = materialize(
        candidates.select("index_no", "stream", *_FEATURE_COLUMNS, "zscore")
    )
    clustered_df = _run_kmeans(points)
    profiles = clustered_df.groupBy("stream", "cluster").agg(
        F.expr("count(1) AS size"), *(F.avg(col).alias(col) for col in _FEATURE_COLUMNS)
    )
    replace_table(profiles, f"{resolve_output_folder(spark, output)}/profile_clusters")
    return clustered_df.select("index_no", "stream", *_FEATURE_COLUMNS, "cluster")


@dataclass(frozen=True)
class _IterationResult:
    """Updated centroids and convergence status after one k-means assignment step."""

    centres: Centres
    settled: bool

    @classmethod
    def over(cls, assigned_df: DataFrame) -> _IterationResult:
        cluster_stats = assigned_df.groupBy("stream", "cluster").agg(
            F.array(*map(F.avg, _FEATURE_COLUMNS)),
            F.expr(
                f"count_if(cluster != previous) - {CONVERGENCE_THRESHOLD}D * count(1)"
            ),
        )
        centroids, excess_reassignments = {}, {}
        for stream, cluster, centroid, excess in cluster_stats.collect():
            centroids.setdefault(stream, [None] * NUM_CLUSTERS)[cluster] = centroid
            excess_reassignments[stream] = excess_reassignments.get(stream, 0) + excess
        return cls(
            centroids, all(excess <= 0 for excess in excess_reassignments.values())
        )


def _run_kmeans(points: DataFrame) -> DataFrame:
    """Add ``cluster`` by reassigning points to their nearest centroid until convergence.

    Every reassignment lowers the squared error, so the loop terminates without an iteration limit.
    """
    clustered_df = points.withColumn("cluster", _stream_quartile(points))
    means = _IterationResult.over(
        clustered_df.selectExpr("*", "cluster AS previous")
    ).centres
    while True:
        centroids = _reseed_empty_clusters(points, means)
        previous_df = clustered_df.withColumnRenamed("cluster", "previous")
        result = _IterationResult.over(_with_nearest_centre(previous_df, centroids))
        if result.settled and centroids == means:
            return clustered_df
        clustered_df = _with_nearest_centre(points, centroids)
        means = result.centres


def _stream_quartile(points: DataFrame) -> Column:
    """Return each candidate's z-score quartile within their stream, where 0 is the highest."""
    fractions = [i / NUM_CLUSTERS for i in range(1, NUM_CLUSTERS)]
    quartiles = points.groupBy("stream").agg(F.percentile_approx("zscore", fractions))
    cutoffs = lookup("stream", dict(quartiles.collect()), "array<double>")
    return F.size(F.filter(cutoffs, lambda cutoff: cutoff > F.col("zscore")))


def _with_nearest_centre(points: DataFrame, centroids: Centres) -> DataFrame:
    """Add the nearest centroid's index as ``cluster``, and the squared ``distance`` to it."""
    distance_exprs = ", ".join(
        " + ".join(
            f"pow({col} - centres[{cluster}][{i}], 2)"
            for i, col in enumerate(_FEATURE_COLUMNS)
        )
        for cluster in range(NUM_CLUSTERS)
    )
    return (
        points.withColumn(
            "centres", lookup("stream", centroids, "array<array<double>>")
        )
        .withColumn("distances", F.expr(f"array({distance_exprs})"))
        .withColumn("distance", F.expr("array_min(distances)"))
        .withColumn("cluster", F.expr("int(array_position(distances, distance)) - 1"))
    )


def _reseed_empty_clusters(points: DataFrame, centroids: Centres) -> Centres:
    """Reseed each empty cluster at the point farthest from its stream's centroids, if any."""
    centroids = {stream: list(vectors) for stream, vectors in centroids.items()}
    while incomplete := {
        stream: vectors for stream, vectors in centroids.items() if None in vectors
    }:
        farthest_points = (
            _with_nearest_centre(points, incomplete)
            .filter(F.col("distance") > _DISTANCE_EPSILON)
            .groupBy("stream")
            .agg(
                F.expr(
                    f"max((distance, array({', '.join(_FEATURE_COLUMNS)}) AS point)).point"
                )
            )
            .collect()
        )
        if not farthest_points:
            break
        for stream, point in farthest_points:
            centroids[stream][centroids[stream].index(None)] = point
    return centroids
