"""Ad-hoc SQL over the inputs and the scoring stages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.concurrency import run_concurrently
from meritflow.errors import InputError, MissingTableError
from meritflow.exam import Exam, ExamSource
from meritflow.ranking.run import get_or_create_matching_ranking
from meritflow.sinks.sheets import Export
from meritflow.storage.scratch import materialize

INPUT_VIEWS = (
    "students",
    "marks",
    "exam_centres",
    "exam_districts",
    "stream_rules",
    "subject_rules",
)

GRADES_BY_STREAM = """
    SELECT student.subject_group_id AS stream,
           score.result,
           count(*) AS candidates,
           avg(score.total) AS mean_total,
           min(ranked.island_rank) AS best_island_rank
    FROM subject_scores AS score
    JOIN students AS student USING (index_no)
    LEFT JOIN final_results AS ranked USING (index_no)
    WHERE score.subject = :subject
    GROUP BY student.subject_group_id, score.result
"""
DEFAULT_PARAMETERS = {"subject": "physics"}


def sql_over_stages(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    run_id: str | None = None,
    sql: str = GRADES_BY_STREAM,
    parameters: Mapping[str, object] | None = None,
    label: str = "answer",
) -> DataFrame:
    """Run a Spark SQL query and export the result as ``questions/<label>.csv``.

    The query can reference the input tables and the stages ``final_marks``, ``subject_marks``,
    ``subject_scores``, ``stream_scores``, ``stream_ranks`` and ``final_results``. Markers such as
    ``:subject`` are bound to ``parameters``, never interpolated. The CSV preserves the row order.
    The stages always reflect the current input: if no stored ranking matches it, one is computed.
    The default query breaks down one subject's grades by stream.
    """
    exam = Exam.open(spark, source)
    export = Export(spark, output, run_id)
    run_concurrently(
        spark,
        lambda: get_or_create_matching_ranking(exam, export.output).register_stages(),
        *(partial(_register_input_view, exam, name) for name in INPUT_VIEWS),
    )
    result = spark.sql(
        sql, args=dict(DEFAULT_PARAMETERS if parameters is None else parameters)
    )
    if len({name.lower() for name in result.columns}) < len(result.columns):
        raise InputError(
            f"the answer's columns need different names, not {result.columns}"
        )
    headers = {f"column{i}": name for i, name in enumerate(result.columns)}
    stored = materialize(
        result.toDF(*headers).withColumn("place", F.monotonically_increasing_id())
    )
    export.write(
        stored,
        "questions/{label}",
        labels={"label": label},
        columns=list(headers),
        order=["place"],
        headers=headers,
    )
    return stored.drop("place").toDF(*result.columns)


def _register_input_view(exam: Exam, name: str) -> None:
    """Register an input table as a temp view, or drop any stale view if this exam lacks it."""
    try:
        exam.table(name).createOrReplaceTempView(name)
    except MissingTableError:
        exam.spark.catalog.dropTempView(name)
