"""Provisional statistics and rankings, updated as marks are entered and corrected.

Both jobs maintain a table of each student's current marks, seeded from the stored marks, and upsert
only the students affected by a batch. Means and standard deviations come from a small frequency
table of totals: each batch decrements the counts of its students' old totals and increments those
of their new ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.exam import ExamSource
from meritflow.functions.statistics import weighted_stddev, weighted_mean
from meritflow.operators.ranks import top_n_with_ties
from meritflow.plans import entries
from meritflow.plans.marks import explode_subjects, deduplicate_marks, with_totals
from meritflow.plans.scoring import Scoring, with_subject_grade
from meritflow.plans.summaries import (
    GRADE_COUNT_COLUMNS,
    fill_missing_subjects,
    count_by_subject_total,
)
from meritflow.reports.results import NATIONAL_TOP
from meritflow.schemas import MARK_COLUMNS
from meritflow.scheme import ABSENT, GRADES, Scheme
from meritflow.storage.scratch import materialize
from meritflow.storage.versions import Versions, read_current_table
from meritflow.streaming.feed import Feed, TriggerConfig
from meritflow.streaming.tables import REMOVED, UpsertTable

# Number of superseded versions of the published results to retain for in-flight readers.
_RETAINED_VERSIONS = 16

_TALLY_SCHEMA = "subject string, total double, candidates bigint"
_TALLY_KEY = ["subject", "total"]


def streaming_subject_stats(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Publish each subject's mean, standard deviation and grade counts after every batch.

    Results are written to ``subject_stats/published``.
    """
    feed = Feed(spark, source, output, "subject_stats", pace)
    scheme = feed.exam.scheme
    live_marks = _LiveMarks(feed)
    return _publish_after_each_batch(
        feed,
        live_marks.update,
        lambda: _compute_subject_stats(live_marks.tally(), scheme),
    )


def streaming_top_national(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    pace: TriggerConfig | None = None,
    limit: int = NATIONAL_TOP,
) -> DataFrame:
    """Publish the provisional top candidates in each ranked exam stream after every batch.

    Results, including ties at ``limit``, are written to ``top_national/published``. One changed
    mark shifts its subject's mean and therefore every z-score, so each ranking is recomputed over
    all candidates. Their rows are read in place and never copied.
    """
    feed = Feed(spark, source, output, "top_national", pace)
    scheme = feed.exam.scheme
    live_marks = _LiveMarks(feed)

    def compute_top_candidates() -> DataFrame:
        subject_stats = _compute_subject_stats(live_marks.tally(), scheme).collect()
        norms = {row.subject: row.asDict() for row in subject_stats}
        scores_df = Scoring(live_marks.current(), scheme, known_norms=norms).rankable
        candidates_df = scores_df.select("stream", "index_no", "zscore")
        return top_n_with_ties(
            candidates_df, ["stream"], "zscore", limit, "island_rank"
        )

    return _publish_after_each_batch(feed, live_marks.update, compute_top_candidates)


class _LiveMarks:
    """Incrementally maintains each student's exam stream and marks, and the counts per total."""

    def __init__(self, feed: Feed) -> None:
        self._spark = feed.spark
        self._curriculum = feed.exam.curriculum
        exam = feed.exam
        cells_ddl = ", ".join(
            f"{column} {entries.CELL_TYPE}" for column in entries.CELL_COLUMNS
        )
        schema = f"index_no bigint, stream string, {cells_ddl}"
        self._table = UpsertTable(
            feed.spark, f"{feed.folder}/marks", schema, ["index_no"]
        )
        if not self._table.is_seeded():
            cells_df = entries.as_cells(
                deduplicate_marks(exam.table("marks")).drop("conflicting")
            )
            students_df = exam.roster.select("index_no", "stream")
            self._table.seed(students_df.join(cells_df, "index_no", "left"))
        self._tally = UpsertTable(
            feed.spark, f"{feed.folder}/tally", _TALLY_SCHEMA, _TALLY_KEY
        )
        if not self._tally.is_seeded():
            self._tally.seed(self._tally_of(self._table.read()))

    def current(self) -> DataFrame:
        return self._as_candidates(self._table.read())

    def tally(self) -> DataFrame:
        return self._tally.read()

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of entries to the marks and frequency tables."""
        latest_df = materialize(entries.latest_entries(batch_df), session=self._spark)
        affected_df = materialize(
            self._table.read(before=batch_id).join(latest_df, "index_no")
        )
        updated_df = entries.with_entries_applied(affected_df)
        self._table.upsert(updated_df, batch_id)
        counts_df = (
            self._tally.read(before=batch_id)
            .union(
                self._tally_of(affected_df).withColumn(
                    "candidates", -F.col("candidates")
                )
            )
            .union(self._tally_of(updated_df))
            .groupBy(*_TALLY_KEY)
            .agg(F.expr("sum(candidates) AS candidates"))
        )
        self._tally.upsert(
            counts_df.withColumn(REMOVED, F.col("candidates") == 0), batch_id
        )

    def _tally_of(self, cells_df: DataFrame) -> DataFrame:
        return count_by_subject_total(
            explode_subjects(
                with_totals(self._as_candidates(cells_df)), self._curriculum
            )
        )

    @staticmethod
    def _as_candidates(cells_df: DataFrame) -> DataFrame:
        return entries.as_marks(cells_df).select("index_no", "stream", *MARK_COLUMNS)


def _compute_subject_stats(counts_df: DataFrame, scheme: Scheme) -> DataFrame:
    grade_by_column = dict(zip(GRADE_COUNT_COLUMNS, GRADES), absent=ABSENT)
    stats_df = (
        with_subject_grade(counts_df, scheme)
        .groupBy("subject")
        .agg(
            F.expr("sum(candidates) FILTER (WHERE total IS NOT NULL) AS sat"),
            weighted_mean("total", "candidates").alias("mean"),
            weighted_stddev("total", "candidates").alias("sd"),
            *(
                F.expr(f"sum(candidates) FILTER (WHERE result = '{grade}') AS {name}")
                for name, grade in grade_by_column.items()
            ),
        )
    )
    return fill_missing_subjects(stats_df, scheme, counts=["sat", *grade_by_column])


def _publish_after_each_batch(
    feed: Feed,
    process_batch: Callable[[DataFrame, int], object],
    compute_result: Callable[[], DataFrame],
) -> DataFrame:
    """Run the feed, publish ``compute_result()`` after each batch, and return the latest result."""
    root = f"{feed.folder}/published"
    version_store = Versions(feed.spark, root)

    def process_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        version = version_store.write(compute_result())
        version_store.discard_before(version.number - _RETAINED_VERSIONS)

    feed.run(feed.entries(), process_and_publish)
    if version_store.latest() is None:
        version_store.write(compute_result())
    return read_current_table(feed.spark, root)
